"""Learns to match customer product descriptions to catalog products from accepted orders.

The model consists of two tables. The lexicon maps words missing from the catalog, such as slang and
abbreviations, to the catalog word they consistently co-occur with. The entries are the catalog descriptions
weighted by order frequency, which disambiguates descriptions that omit a size or a finish.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_phrase
from orderloom.operators.facts import build_document_lines
from orderloom.operators.relational import lookup
from orderloom.operators.trigram_join import find_top_candidates
from orderloom.sources.storage import checkpointed
from orderloom.sources.tables import FolderTables
from orderloom.vocabulary import NOT_FOUND

# A word mapping must be supported by this many distinct products, and by this fraction of the word's products.
MIN_SUPPORT = 3
MIN_AGREEMENT = 0.8
MIN_SCORE = 0.35

_LEXICON_SCHEMA = "word string, catalog_word string"
_ENTRY_SCHEMA = "entry_phrase string, entry_id string, weight bigint"


def get_accepted_descriptions(
    final_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the Silver final order lines that have a description and a catalog code, with their `landed_at`."""
    lines = build_document_lines(final_orders, carried=["landed_at"]).filter(
        "line_description != ''"
    )
    matched_lines = lookup(
        lines, products.select("product_code"), "product_code", "left_semi"
    )
    return matched_lines.select(
        "line_id", "line_description", "product_code", "landed_at"
    )


def build_lexicon(final_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Map each slang or abbreviated `word` in the Silver final orders to its `catalog_word`."""
    return ProductMatcher.train(
        get_accepted_descriptions(final_orders, products), products
    ).lexicon


def _distinct_words(normalized_col: str) -> Column:
    return F.array_distinct(F.split(normalized_col, " "))


def _mark_word_ends(normalized_col: Column | str) -> Column:
    """Append an end marker to each word so one-character words get a trigram, distinguishing 1/8 from 3/8."""
    return F.regexp_replace(normalized_col, r"\S+", "$0_")


def _learn_lexicon(usage_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    catalog_words = catalog.select(
        "product_code", F.explode(_distinct_words("entry_phrase")).alias("catalog_word")
    )
    words = usage_counts.select(
        "product_code", F.explode(_distinct_words("wording")).alias("word")
    ).distinct()
    unknown_words = lookup(
        words,
        catalog_words.selectExpr("catalog_word AS word").distinct(),
        "word",
        "left_anti",
    )
    # Each product is also counted under a null catalog word, which gives the total number of products per word.
    candidate_word = F.explode(
        F.array_append(_distinct_words("entry_phrase"), F.lit(None))
    ).alias("catalog_word")
    return (
        unknown_words.join(catalog, "product_code")
        .select("word", candidate_word)
        .groupBy("word", "catalog_word")
        .agg(F.count("*").alias("support"))
        .groupBy("word")
        .agg(
            F.max("support").alias("products"),
            F.expr(
                "max(struct(catalog_word IS NOT NULL, support, length(catalog_word), catalog_word)) AS best"
            ),
        )
        .filter(f"best.support >= greatest({MIN_SUPPORT}, {MIN_AGREEMENT} * products)")
        .select("word", "best.catalog_word")
    )


def _build_weighted_entries(usage_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate products by description into weighted entries, keeping the most frequently ordered code."""
    popularity = usage_counts.groupBy("product_code").agg(F.sum("lines").alias("lines"))
    return (
        catalog.join(popularity, "product_code", "left")
        .groupBy(_mark_word_ends("entry_phrase").alias("entry_phrase"))
        .agg(
            F.expr("max(struct(lines, product_code)).product_code AS entry_id"),
            F.expr("1 + zeroifnull(sum(lines)) AS weight"),
        )
    )


@dataclass(frozen=True)
class ProductMatcher:
    lexicon: DataFrame
    entries: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, products: DataFrame) -> Self:
        """Train on order lines that have a `line_description` and its accepted `product_code`."""
        wording = normalize_phrase("line_description").alias("wording")
        usage_counts = checkpointed(
            examples.groupBy(wording, "product_code").agg(F.count("*").alias("lines"))
        )
        catalog = checkpointed(
            products.select(
                "product_code", normalize_phrase("description").alias("entry_phrase")
            )
        )
        return cls(
            _learn_lexicon(usage_counts, catalog),
            _build_weighted_entries(usage_counts, catalog),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        tables = FolderTables(spark, folder)
        return cls(
            tables.read("lexicon", _LEXICON_SCHEMA),
            tables.read("entries", _ENTRY_SCHEMA),
        )

    def save(self, folder: str) -> None:
        tables = FolderTables(self.lexicon.sparkSession, folder)
        tables.replace("lexicon", self.lexicon)
        tables.replace("entries", self.entries)

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add `predicted_code` and `score` for each `line_description`. `lines` is read twice.

        The score is the fraction of the description's trigrams that the product matches, multiplied by the
        product's share of orders among candidates with the same overlap.
        """
        normalized_lines = lines.withColumn(
            "_written", normalize_phrase("line_description")
        )
        translated = checkpointed(
            self._translate(normalized_lines.select("_written").distinct())
        )
        best_matches = (
            find_top_candidates(
                translated.select("wording").distinct(), self.entries, MIN_SCORE
            )
            .groupBy("wording", F.expr("shared / gram_count AS fit"))
            .agg(
                F.expr("max(struct(weight, entry_id)).entry_id AS code"),
                F.expr("max(weight) / sum(weight) AS odds"),
            )
            .groupBy("wording")
            .agg(
                F.expr(
                    "max_by(struct(code AS predicted_code, fit * odds AS score), fit) AS choice"
                )
            )
        )
        predictions = lookup(translated, best_matches, "wording", "inner").select(
            "_written", "choice.*"
        )
        scored_lines = lookup(normalized_lines, predictions, "_written").drop(
            "_written"
        )
        return scored_lines.fillna({"predicted_code": NOT_FOUND, "score": 0.0})

    def _translate(self, phrases: DataFrame) -> DataFrame:
        words = phrases.select(
            "_written", F.explode(_distinct_words("_written")).alias("word")
        )
        translation = F.array_join(
            F.sort_array(F.collect_set(F.coalesce("catalog_word", "word"))), " "
        )
        per_phrase = lookup(words, self.lexicon, "word").groupBy("_written")
        return per_phrase.agg(_mark_word_ends(translation).alias("wording"))
