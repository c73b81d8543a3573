"""Extracts customers, products and quantities from free-text letters and faxes with no table or list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import prose_grammar
from orderloom.functions.numerals import read_quantity_words
from orderloom.functions.text import normalize_phrase
from orderloom.operators import document_text
from orderloom.operators.customer_matching import with_customer
from orderloom.operators.product_matching import MIN_SCORE, with_product_match
from orderloom.operators.relational import (
    lookup,
    with_column_computed_once,
    posexplode_once,
)
from orderloom.sources.storage import checkpointed

# Phrases explicitly introduced as products may contain slang and noise words, so they use a lower match threshold.
MIN_SCORE_IF_ANNOUNCED = 0.5

_LABELS = "|".join(rf"\Q{label}\E" for label in (*document_text.LABELS.values(), "Da:"))
_NOT_PROSE = rf"(?imd)^ *(?:(?:>|- |{_LABELS}).*|[^|\n]*+(?:\|[^|\n]*+){{4}})$"


def with_prose_mentions(
    documents: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Add the product `mentions` and `sender` parsed from prose, optionally only for documents matching `condition`.

    Labelled lines, table rows, bullets and quoted earlier messages are ignored.
    """
    text = F.regexp_replace(document_text.normalized_body_text(), _NOT_PROSE, "")
    text = text if condition is None else F.when(condition, text)
    mentions_df = with_column_computed_once(
        documents, "mentions", prose_grammar.mentions(text)
    )
    return mentions_df.withColumn("sender", prose_grammar.sender(text))


def _normalize_fractions(text: Column | str) -> Column:
    """Rewrite each fraction as one token. Single digits have no trigrams, so 1/8 and 3/8 would otherwise match."""
    return F.regexp_replace(text, r"(?<=\d)/(?=\d)", "su")


def _apply_lexicon(items: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Map the words in `wording` to catalog terms. Each `collect_list` holds the words of only one phrase."""
    words = (
        items.select("wording")
        .distinct()
        .select("wording", F.posexplode(F.split("wording", " ")))
    )
    ordered_words = F.sort_array(
        F.collect_list(
            F.struct("pos", F.coalesce("catalog_word", "word").alias("word"))
        )
    )
    grouped_words = lookup(
        words.withColumnRenamed("col", "word"), lexicon, "word"
    ).groupBy("wording")
    translated_df = lookup(
        items,
        grouped_words.agg(
            F.array_join(ordered_words["word"], " ").alias("translation")
        ),
        "wording",
    )
    return translated_df.withColumn("wording", F.col("translation"))


def extract_prose_lines(
    documents: DataFrame, products: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Explode the `mentions` of materialized documents into line items numbered from 1, keeping the other columns.

    A mention is kept if it resembles a catalog entry or is explicitly introduced as a product, so "due macchine
    ferme" is dropped. Vague, ranged or illegible quantities are null and flagged. An optional `lexicon` mapping `word`
    to `catalog_word`, such as one learned by `ProductMatcher`, translates slang and abbreviations before matching.
    """
    items = posexplode_once(documents, "mentions", "mention").select("*", "mention.*")
    items = items.withColumn(
        "wording", normalize_phrase(_normalize_fractions("description_raw"))
    )
    items = items if lexicon is None else checkpointed(_apply_lexicon(items, lexicon))
    catalog = products.withColumn("description", _normalize_fractions("description"))
    return (
        with_product_match(items, catalog, "wording", MIN_SCORE_IF_ANNOUNCED)
        .filter(f"announced OR score >= {MIN_SCORE}")
        .withColumn("quantity", read_quantity_words(F.col("quantity_text")))
        .select(
            "document_id",
            F.row_number()
            .over(Window.partitionBy("document_id").orderBy("position"))
            .alias("line_number"),
            *documents.drop("document_id", "mentions").columns,
            "quantity_text",
            "quantity",
            F.expr(
                "quantity_text IS NOT NULL AND quantity IS NULL AS quantity_unclear"
            ),
            "description_raw",
            F.col("matched_code").alias("product_code"),
            "score",
        )
    )


def build_prose_requests(
    documents: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Run `extract_prose_lines` and add each document's `kind` and customer (from the header, or else the sender)."""
    mentions_df = with_prose_mentions(documents).filter("size(mentions) > 0")
    parsed_df = document_text.with_header(document_text.with_kind(mentions_df))
    request = F.struct(
        F.coalesce("customer_raw", "sender").alias("customer_raw"), "vat_number"
    ).alias("request")
    deduplicated_df = checkpointed(
        document_text.deduplicate_documents(
            parsed_df.select("document_id", "kind", request, "mentions")
        )
    )
    customer_matches = with_customer(deduplicated_df, customers).select(
        "document_id", "request.customer_raw", "customer.customer_id"
    )
    lines = extract_prose_lines(deduplicated_df.drop("request"), products, lexicon)
    return lines.join(customer_matches, "document_id").select(
        *lines.columns[:3], *customer_matches.columns[1:], *lines.columns[3:]
    )
