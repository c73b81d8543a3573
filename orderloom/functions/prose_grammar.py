"""Extract the requested products and the sender from an Italian business letter.

A *list* of items starts after a lead-in such as "ci servono", or at a quantity. An *item* is a product description
with an optional quantity before or after it. Text is not split into sentences first, because a full stop often marks
an abbreviation; the grammar determines where a description ends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.binding import let
from orderloom.functions.numerals import QUANTITY_PATTERN
from orderloom.functions.text import null_if_empty

# Regex patterns for the vocabulary of Italian business letters.
LEAD_INS = (
    "si tratta di|ordin(?:iamo|are|o)|mett(?:ete|ere) in ordine|(?:acquisto|bisogno|prezzo|scheda|misure) di"
    "|(?:mand|invi)a(?:teci|te|rci|re)|(?:sped|forn)i(?:teci|te|rci|re)|quota(?:teci|rci)|costa(?:no)?|trattate"
    "|serv(?:ono|e|irebbero|irebbe)|occorr(?:ono|e)|(?:vorremmo|gradiremmo)(?: ricevere| ordinare)?"
    "|(?:preventivo|offerta|quotazione) per|informazioni su|aggiungete|non dimenticate|inoltre|e poi|siete, anche"
)
CONNECTORS = "e anche|e poi|e infine|infine|poi|più|oltre a|nonché|anche|ed|e"
UNITS = "pezz[oi]|pz|metr[oi]|mt|m|chil[oi]|kg|litr[oi]|scatol[ae]|confezion[ei]|bobin[ae]|rotol[oi]|kit"
VAGUE_QUANTITIES = "un po'|qualche|alcun[ei]|divers[ei]|parecchie?"
ILLEGIBLE_QUANTITIES = (
    r"\d*+[?\N{REPLACEMENT CHARACTER}]++\d*+|\d++(?-i:O)++\d*+|(?-i:l)\d++"
)
ARTICLES = "il|lo|la|i|gli|le|del|dei|degli|delle|quest[oaie]|quell[oaie]"
# Words that cannot start a product name.
NON_PRODUCT_WORDS = (
    "a|al|all[aeo]|appena|che|ci|come|con|da|dal|dall[aeo]|di|entro|grazie|in|ma|né|non|o|per|pure|quanto|se|subito"
    "|tutt[oaie]|urgente|vi|sapere|avere|quantità|anni|mesi|giorni|ore|settimane|articoli|materiale|merce|prodotti"
    "|roba|voci|ordine|offerta|preventivo|quotazione|prezz[oi]|sched[ae]|misure|informazioni|conferma|fattura"
)
# Words that end a product description and start a remark.
REMARKS = "per (?:il|l[oae]|i|gli|ora|favore|domani)|entro|come|grazie|urgente|possibilmente|ma|perché|al posto|invece"
# Cues that a list is not a request, matched in the preceding clause or the rest of the sentence.
REFUSALS = "non|né|niente|annull\\p{L}+|lasciate perdere|togliete|al posto|invece"
PAST_DELIVERIES = (
    "(?:consegn|arriv|ordin|fattur|mand|invi)at[oaie]|ricevut[oaie]|spedit[oai]"
)
RETRACTIONS = r"non se ne fa|non (?:ci )?(?:serv|occorr|interess)|sono (?:già )?arrivat|già \p{L}+[au]t[oaie]|annull"
INTRODUCTIONS = (
    "siamo la ditta|per conto d(?:i|ella ditta)|ufficio acquisti d(?:i|ella ditta)"
)
CLOSINGS = (
    "cordiali saluti|distinti saluti|saluti|cordialmente|in fede|(?:grazie e )?a presto"
)
STREETS = "via|viale|piazza|corso|strada"

_WORD_START = r"(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d'])"
_LEAD_IN = rf"(?:{LEAD_INS})[:,]?+(?: (?:anche|ancora|più|pure|subito))*+ "
_ITEM_SEPARATOR = rf"\.?+(?:[,;]?+ (?:{CONNECTORS})|[,;]) "
_UNIT = rf"(?: (?:{UNITS}){_WORD_END})"
_AMBIGUOUS_QUANTITY = (
    rf"(?:(?:da|tra) )?{QUANTITY_PATTERN}(?: ?[-–] ?| [oa] ){QUANTITY_PATTERN}|circa {QUANTITY_PATTERN}"
    rf"|tra {QUANTITY_PATTERN} e {QUANTITY_PATTERN}|{QUANTITY_PATTERN}{_UNIT}? e mezz[oa]"
    rf"|{VAGUE_QUANTITIES}|{ILLEGIBLE_QUANTITIES}"
)
_COUNT = rf"(?:n[r°]?+\.?+ ?+)??((?>(?:{_AMBIGUOUS_QUANTITY}|{QUANTITY_PATTERN}){_WORD_END})){_UNIT}?+"
_COUNT_BEFORE = rf"{_COUNT}(?:(?<=pz|mt|kg)\.)?+ "
_DESCRIPTION_BOUNDARY = rf"(?:un')?{_LEAD_IN}|(?:{CONNECTORS}|{REMARKS}|{REFUSALS}|{PAST_DELIVERIES}){_WORD_END}"
# A description may contain a full stop after its first word, inside a word, or before a model number.
_DESCRIPTION = (
    rf"(?!{_DESCRIPTION_BOUNDARY}|(?:(?:{ARTICLES}|un[oa]?) |un')?(?:{NON_PRODUCT_WORDS}){_WORD_END}|{QUANTITY_PATTERN} )"
    rf"(?:i )?\p{{L}}[\p{{L}}']++(?:\.(?= ))?+"
    rf"(?:[^ .,;:!?(|\n]|[.,](?=[\p{{L}}\d])|(?<= mod| art| cod| gr)\.(?= \d)"
    rf"| (?![(|]|{_DESCRIPTION_BOUNDARY}))*+"
)
_COUNT_AFTER = (
    rf"\.?+(?:[,:] | \()(?:(?:quantit[àa]|q\.?t[àa]):? )?{_COUNT}(?!\. (?:di |(?-i:\p{{Ll}})))"
    rf"(?:\)|(?=[.,;!?\n]|\z| \|| (?:{CONNECTORS}|{REMARKS}){_WORD_END}))"
)
_ITEM = rf"(?:{_COUNT_BEFORE}(?:di |d')?+)?+({_DESCRIPTION})(?:{_COUNT_AFTER})?+"
_LIST = (
    rf"(?iu)(?:\G|(?<=[.!?\n]))(?<before>[^.!?\n]*?)"
    rf"(?:{_WORD_START}(?<lead>{_LEAD_IN})|(?<![^ \n])(?={_COUNT_BEFORE}))"
    rf"(?<items>{_ITEM}(?:(?!\. (?-i:E) poi ){_ITEM_SEPARATOR}{_ITEM})*+)(?=(?<after>(?:\.,)?[^.!?\n]*+))"
)


def _extract_match_fields(text: Column, pattern: str, replacement: str) -> Column:
    """Extract the fields of each match using a tab-separated `replacement`. Assumes `text` contains no tabs."""
    records = F.split(F.regexp_replace(text, pattern, f"\n{replacement}\n"), "\n")
    return F.transform(
        F.filter(records, lambda record: record.contains("\t")),
        lambda record: F.split(record, "\t"),
    )


def _unwrap_lines(text: Column) -> Column:
    """Join wrapped lines and separate paragraphs with a single newline."""
    normalized = F.regexp_replace(
        F.regexp_replace(text, r"[^\S\n]++", " "), r" ?\n ?", "\n"
    )
    return F.regexp_replace(
        F.regexp_replace(normalized, r"(?<!\n)\n(?!\n)", " "), r"\n++", "\n"
    )


def _parse_items(found: Column) -> Column:
    before, lead_in, items, after = (found[index] for index in range(4))
    is_refused = before.rlike(rf"(?iu){_WORD_START}(?:{REFUSALS}){_WORD_END}[^,;:]*+$")
    is_past_or_retracted = before.rlike(
        rf"(?iu)(?:{PAST_DELIVERIES}){_WORD_END}"
    ) | after.rlike(f"(?iu){RETRACTIONS}")

    def build_mention(item: Column) -> Column:
        # An article without a quantity is often just a generic reference, as in "ordiniamo il necessario".
        article = f"(?i)^(?:{ARTICLES}) "
        quantity = F.coalesce(null_if_empty(item[0]), null_if_empty(item[2]))
        return F.struct(
            ((lead_in != "") & (quantity.isNotNull() | ~item[1].rlike(article))).alias(
                "announced"
            ),
            quantity.alias("quantity_text"),
            F.trim(F.regexp_replace(item[1], "(?i)^(?:il|lo|la|i|gli|le) ", "")).alias(
                "description_raw"
            ),
        )

    requested = F.when(
        is_refused | ((lead_in == "") & is_past_or_retracted), ""
    ).otherwise(items)
    return F.transform(
        _extract_match_fields(
            requested, rf"(?iu)\G(?:{_ITEM_SEPARATOR})?+{_ITEM}", "$1\t$2\t$3"
        ),
        build_mention,
    )


def mentions(text: Column) -> Column:
    """Extract the items from all lists, excluding lists that are declined or refer to past deliveries.

    Each item has `quantity_text`, `description_raw` and an `announced` flag, set if a lead-in marks it as a product.
    """
    body = _unwrap_lines(
        F.regexp_replace(text, rf"(?imd)^ *(?:{CLOSINGS})[,.]? *$", "")
    )
    return F.flatten(
        F.transform(
            _extract_match_fields(
                body, _LIST, "${before}\t${lead}\t${items}\t${after}"
            ),
            _parse_items,
        )
    )


def sender(text: Column) -> Column:
    """Extract the sender's company name from the introduction, falling back to the letterhead, then the signature."""

    def extract_first_match(letter: Column) -> Column:
        candidates = (
            (
                _unwrap_lines(letter),
                rf"(?iu)(?:{INTRODUCTIONS}) ([^,\n]+?)(?:,|\. |\n|\z)",
            ),
            (letter, rf"(?id)\A\s*+(?:fax .*+\n)?+(.++)\n *+(?:{STREETS}) "),
            (
                letter,
                rf"(?imd)^ *(?:{CLOSINGS})[,.]? *\n++(?:.++\n *+per )?+ *+(?!ufficio )(.++)",
            ),
        )
        return F.coalesce(
            *(
                null_if_empty(F.trim(F.regexp_extract(*candidate, 1)))
                for candidate in candidates
            )
        )

    return let(text, extract_first_match)
