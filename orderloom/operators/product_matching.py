"""Fuzzy-matches informal product descriptions to catalog codes. Weak or ambiguous matches are rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_phrase
from orderloom.operators.relational import lookup
from orderloom.operators.trigram_join import find_top_candidates
from orderloom.vocabulary import NOT_FOUND

MIN_SCORE = 0.6


def _find_best_matches(
    queries: DataFrame, products: DataFrame, min_score: float
) -> DataFrame:
    """Find the best product for each query, ranking by shared trigram count and then by exact phrase match.

    A match is unique if the minimum and maximum product codes among the top-ranked candidates are equal.
    """
    entries = products.groupBy(
        normalize_phrase("description").alias("entry_phrase")
    ).agg(
        F.min("product_code").alias("entry_id"),
        F.max("product_code").alias("last_code"),
    )
    return (
        find_top_candidates(queries, entries, min_score)
        .selectExpr("*", "2 * shared + int(wording = entry_phrase) AS merit")
        .groupBy("wording")
        .agg(
            F.expr("max(shared / gram_count) AS score"),
            F.expr("min(struct(-merit, entry_id)).entry_id AS lowest"),
            F.expr("max(struct(merit, last_code)).last_code AS highest"),
        )
        .selectExpr(
            "wording AS _wording",
            "if(lowest = highest, lowest, NULL) AS matched_code",
            "score",
        )
    )


def with_product_match(
    df: DataFrame,
    products: DataFrame,
    query_col: Column | str = "description_raw",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `matched_code` and its `score`, the fraction of the query's trigrams found in the catalog description.

    An exact phrase match breaks ties. An unresolved tie yields `NOT_FOUND` with the tied score, and a query with
    no candidates yields `NOT_FOUND` with a null score. The result is equivalent to scoring the whole catalog. Each
    distinct query is matched once; `df` is read twice.
    """
    keyed_df = df.withColumn("_wording", normalize_phrase(query_col))
    matches = _find_best_matches(
        keyed_df.selectExpr("_wording AS wording").distinct(), products, min_score
    )
    return (
        lookup(keyed_df, matches, "_wording")
        .fillna({"matched_code": NOT_FOUND})
        .drop("_wording")
    )
