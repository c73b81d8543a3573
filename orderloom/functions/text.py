"""Text normalisation shared by matching, validation and reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.vocabulary import NOT_AVAILABLE, UNKNOWN

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
ACCENTED_VOWELS = "àèéìòù"
PLAIN_VOWELS = "aeeiou"
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def or_unknown(value: Column | str) -> Column:
    """Replace null with the `UNKNOWN` report label."""
    return F.ifnull(value, F.lit(UNKNOWN))


def or_not_available(value: Column) -> Column:
    """Cast a value to string for display, replacing null with the `NOT_AVAILABLE` placeholder."""
    return F.coalesce(value.cast("string"), F.lit(NOT_AVAILABLE))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace; `trim` alone leaves tabs and line breaks."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning null if the result is empty."""
    return null_if_empty(F.trim(F.regexp_replace(text, r"\s+", " ")))


def normalize_identifier(text: Column | str) -> Column:
    """Lowercase a VAT number or e-mail address and remove spaces for comparison, returning null if empty."""
    return null_if_empty(F.lower(F.replace(text, F.lit(" "))))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens with accents removed."""
    normalized = F.translate(F.lower(text), ACCENTED_VOWELS, PLAIN_VOWELS)
    return F.regexp_extract_all(normalized, F.lit("[a-z0-9]+"), 0)


def normalize_phrase(text: Column | str) -> Column:
    """Tokenise text with `words` and join the tokens with single spaces."""
    return F.array_join(words(text), " ")


def trigrams(phrase: Column | str) -> Column:
    """Return the distinct character trigrams of the words in a `normalize_phrase` result, each word with a leading space."""
    ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), phrase), F.lit("(?=(.[^ ]{2}))"), 1
    )
    return F.array_distinct(ngrams)


def escape_html(text: Column) -> Column:
    """Escape `&`, `<` and `>` as HTML entities."""
    for character, entity in HTML_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
