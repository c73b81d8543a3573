"""Rule-based parsing of a document's text layer into its kind, labelled header fields and item lines.

Each step runs in the scan stage, so deduplication only shuffles the small parsed results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import written_date
from orderloom.functions.numbers import ratio, parse_quantity
from orderloom.functions.text import null_if_empty
from orderloom.operators.relational import with_column_computed_once
from orderloom.operators.routing import MIN_CONFIDENCE, apply_confidence_threshold
from orderloom.vocabulary import INFO, ORDER, QUOTE

# Keywords that indicate each kind of request.
CUES = {
    ORDER: ("ordine", "ordiniamo", "confermiamo", "spedire"),
    QUOTE: ("preventivo", "quotazione", "offerta"),
    INFO: ("informazioni", "disponibilità", "scheda"),
}
_HIT_COLUMNS = {ORDER: "order_hits", QUOTE: "quote_hits", INFO: "info_hits"}

# Line prefix that identifies each header field.
LABELS = {
    "customer_raw": "Cliente:",
    "vat_number": "P.IVA:",
    "customer_ref": "Rif:",
    "order_date": "Data:",
    "notes": "Note:",
}

_FIVE_FIELDS = r"^[^|]*+(?:\|[^|]*+){4}\z"
_TABLE_HEADING = r"(?i)^codice *\|"
_COUNTED_BULLET = r"(?s)^([^ ]+) x (.+)\z"


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Drop redelivered documents."""
    return documents.dropDuplicates(["document_id"])


def union_with_letters(documents: DataFrame, letters: DataFrame) -> DataFrame:
    """Union inbox documents with letters, casting `letter_id` to a string `document_id`."""
    columns = ("file_name", "received_at", "body_text")
    return documents.select("document_id", *columns).union(
        letters.selectExpr("string(letter_id)", *columns)
    )


def normalized_body_text() -> Column:
    """Return `body_text` with carriage returns removed."""
    return F.replace("body_text", F.lit("\r"))


def with_kind(
    documents: DataFrame,
    keywords: Mapping[str, Sequence[str]] = CUES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add keyword hit counts per kind, the top kind's share of the hits (`confidence`), and `kind`.

    Tied, contradictory, unreadable and off-topic documents have low confidence and are routed to human review.
    """
    lower_keywords = {
        kind: [keyword.lower() for keyword in keywords[kind]] for kind in _HIT_COLUMNS
    }
    all_keywords = [
        keyword
        for kind_keywords in lower_keywords.values()
        for keyword in kind_keywords
    ]
    words = F.regexp_extract_all(F.ifnull("body_text", F.lit("")), F.lit(r"\p{L}+"), 0)

    def filter_words(candidates: Column | str, allowed: list[str]) -> Column:
        return F.filter(candidates, lambda word: F.lower(word).isin(allowed))

    hits = {
        name: F.size(filter_words("_cues", lower_keywords[kind]))
        for kind, name in _HIT_COLUMNS.items()
    }
    scores = (
        F.struct(F.col(name).alias("hits"), F.lit(kind).alias("kind"))
        for kind, name in _HIT_COLUMNS.items()
    )
    top_score = F.greatest(*scores)
    confidence = F.zeroifnull(ratio(top_score["hits"], F.expr(" + ".join(hits))))
    return (
        with_column_computed_once(documents, "_cues", filter_words(words, all_keywords))
        .withColumns(hits)
        .withColumns(
            {
                "kind": apply_confidence_threshold(
                    top_score["kind"], confidence, min_confidence
                ),
                "confidence": confidence,
            }
        )
        .drop("_cues")
    )


def with_header(documents: DataFrame, labels: Mapping[str, str] = LABELS) -> DataFrame:
    """Add one column per label, extracted from the first line that starts with it. Ambiguous dates become null."""
    text = normalized_body_text()
    values = {
        name: null_if_empty(
            F.trim(F.regexp_extract(text, rf"(?idm)^ *\Q{label}\E(.*)", 1))
        )
        for name, label in labels.items()
    }
    return documents.withColumns(
        {**values, "order_date": written_date(values["order_date"])}
    )


def with_item_texts(documents: DataFrame) -> DataFrame:
    """Add `item_texts`: the table rows (`code | description | quantity | unit | price`) and the bullets."""

    def is_item(line: Column) -> Column:
        return F.when(line.rlike(_FIVE_FIELDS), ~line.rlike(_TABLE_HEADING)).otherwise(
            line.startswith("- ")
        )

    lines = F.transform(
        F.split(normalized_body_text(), "\n"), lambda line: F.trim(line)
    )
    return with_column_computed_once(documents, "item_texts", F.filter(lines, is_item))


def item_lines(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `item_texts` into one parsed row per item. Unparseable quantities become null and are flagged."""
    text = F.col("text")
    is_table_row = text.rlike(_FIVE_FIELDS)
    fields = F.split(text, r"\|")
    bullet = F.trim(F.substr(text, F.lit(3)))

    def extract_field(field_index: int, bullet_value: Column | None) -> Column:
        return null_if_empty(
            F.trim(
                F.when(is_table_row, F.get(fields, field_index)).otherwise(bullet_value)
            )
        )

    raw_quantity = extract_field(2, F.regexp_extract(bullet, _COUNTED_BULLET, 1))
    quantity = parse_quantity(F.col("written_quantity"))
    return (
        documents.selectExpr(
            "document_id",
            *passthrough_cols,
            "posexplode(item_texts) AS (position, text)",
        )
        .withColumn("written_quantity", raw_quantity)
        .select(
            "document_id",
            (F.col("position") + 1).alias("line_number"),
            *passthrough_cols,
            extract_field(0, None).alias("code_raw"),
            extract_field(1, F.regexp_replace(bullet, _COUNTED_BULLET, "$2")).alias(
                "description_raw"
            ),
            quantity.alias("quantity"),
            (F.isnotnull("written_quantity") & quantity.isNull()).alias(
                "quantity_unclear"
            ),
        )
    )
