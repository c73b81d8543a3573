"""Parse quantities in Italian text: "1.000", "2,5", "centottanta", "duemilacinquecento", "mezza dozzina"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.binding import expr_with_bindings
from orderloom.functions.numbers import QUANTITY, parse_quantity

# Components of compound numerals. The tens drop their final vowel before "uno" and "otto".
_UNITS = "due tre quattro cinque sei sette otto nove dieci undici dodici tredici quattordici quindici sedici".split()
_UNITS += ["diciassette", "diciotto", "diciannove"]
_TENS = "venti trenta quaranta cinquanta sessanta settanta ottanta novanta".split()
_PARTS = {
    **dict.fromkeys(("un", "uno", "una"), 1),
    **dict.fromkeys(("mezzo", "mezza"), 0.5),
    **{word: value for value, word in enumerate(_UNITS, start=2)},
    "tré": 3,
    **{ten: 10 * value for value, ten in enumerate(_TENS, start=2)},
    **{ten[:-1] + "uno": 10 * value + 1 for value, ten in enumerate(_TENS, start=2)},
    **{ten[:-1] + "otto": 10 * value + 8 for value, ten in enumerate(_TENS, start=2)},
    "cento": 100,
    "mille": 1000,
    "mila": 1000,
}
# Collective nouns that multiply the preceding number: "due dozzine", "una trentina".
_COLLECTIVES = {
    **dict.fromkeys(("paio", "paia"), 2),
    **dict.fromkeys(("decina", "decine"), 10),
    **dict.fromkeys(("dozzina", "dozzine"), 12),
    "quindicina": 15,
    **{ten[:-1] + "ina": 10 * value for value, ten in enumerate(_TENS, start=2)},
    **dict.fromkeys(("centinaio", "centinaia"), 100),
    **dict.fromkeys(("migliaio", "migliaia"), 1000),
}


def _regex_alternation(words: dict[str, float]) -> str:
    return f"(?:{'|'.join(sorted(words, key=len, reverse=True))})"


def _map_lookup_sql(key_sql: str, mapping: dict[str, float]) -> str:
    return f"try_element_at(map({', '.join(f'{key!r}, {value}D' for key, value in mapping.items())}), {key_sql})"


# "Cento" also drops its final vowel before "otto" and "ottanta".
_PART = f"(?:cent(?=ott)|{_regex_alternation(_PARTS)})"
_THOUSANDS = r"[1-9]\d{0,2}+(?:\.\d{3}(?!\d))++(?:,\d++)?+"

# Matches a complete quantity in digits or words. Contains no capturing groups.
QUANTITY_PATTERN = rf"(?:{_THOUSANDS}|\d++(?:[.,]\d++)?+|{_PART}++)(?: {_regex_alternation(_COLLECTIVES)})?+"


def read_quantity_words(text: Column) -> Column:
    """Parse a quantity, returning null if the text does not match `QUANTITY_PATTERN`.

    A point before three digits is a thousands separator. Approximations such as "una ventina" are treated as exact.
    """
    part_value_sql = _map_lookup_sql("part", _PARTS | {"cent": 100})
    numeral_sql = f"""aggregate(
        transform(regexp_extract_all(get(words, 0), '{_PART}', 0), part -> {part_value_sql}),
        0D,
        (total, part) -> CASE part
            WHEN 1000 THEN greatest(total, 1) * 1000
            WHEN 100 THEN total - total % 10 + greatest(total % 10, 1) * 100
            ELSE total + part END,
        total -> if(total > 0, total, NULL))"""
    multiplier_sql = (
        f"int(coalesce({_map_lookup_sql('get(words, 1)', _COLLECTIVES)}, 1))"
    )
    quantity_sql = f"try_cast(coalesce(digits, try_cast({numeral_sql} AS {QUANTITY})) * {multiplier_sql} AS {QUANTITY})"
    number = F.substring_index(text, " ", 1)
    digits = parse_quantity(
        F.when(
            number.rlike(rf"^{_THOUSANDS}\z"), F.replace(number, F.lit("."))
        ).otherwise(number)
    )
    is_quantity = text.rlike(rf"(?iu)^{QUANTITY_PATTERN}\z")
    return F.when(
        is_quantity,
        expr_with_bindings(
            quantity_sql, words=F.split(F.lower(text), " "), digits=digits
        ),
    )
