"""Mixes sources according to target weights, with word-level precision.

Each document gets a hash as its random sort key. Each source is range-partitioned and sorted by that key, then cut off
where the cumulative word count reaches its budget; a budget larger than the source repeats full epochs first. The
result is a plan with one row per source, which can be applied without sorting the texts.

A null source is treated as a separate source, and a null text has no words. Rows with the same `doc_id` and `text` are
all counted and share a key; if the cutoff falls on that key, they split the remaining budget evenly, and the shortfall
in words is less than the number of those rows. Other columns do not affect the mix.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import map_text_chunks
from orderloom.llm.frames import hash_range, range_count, with_prefix_sum
from orderloom.llm.words import Words
from orderloom.operators.relational import lookup
from orderloom.sources.storage import materialize_to_parquet

_WORD_END = r"(?<=\S)(?=\s)"


def _source_join_key() -> Column:
    """Return `source` as a null-safe join key."""
    return F.struct("source").alias("pool")


def _allocate_word_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity.

    Sources saturate in ascending order of capacity per unit weight. The remaining sources get the maximum number of
    words per unit weight left over by any prefix of that order.
    """
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    global_window = Window.partitionBy()
    ordered_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "pool"
    )
    prefix_capacity = F.zeroifnull(
        F.sum(capacity).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    prefix_weight = F.zeroifnull(
        F.sum("weight").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    budget = F.sum("source_size").over(global_window) * F.lit(float(share))
    words_per_weight = F.when(
        F.col("weight") > 0,
        F.try_divide(
            budget - prefix_capacity,
            F.sum("weight").over(global_window) - prefix_weight,
        ),
    )
    target = F.least(
        capacity, F.col("weight") * F.zeroifnull(F.max("level").over(global_window))
    )
    return sources.withColumn("level", words_per_weight).select(
        "pool", "source_size", target.alias("target")
    )


class SourceMix:
    """A sampling plan that mixes `documents` by their `source` column according to `weights` (`source`, `weight`).

    The mix targets `share` times the corpus word count, capped at `max_epochs` passes over each source. Sources without
    a positive weight are excluded. The mix is deterministic for the same documents and `seed`, regardless of
    partitioning. Empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")
        self._documents = documents
        self._key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
        word_count = map_text_chunks(
            lambda texts: pa.array(Words(texts).counts), "long"
        )
        self._sizes = materialize_to_parquet(
            documents.select(
                "doc_id", _source_join_key(), self._key, word_count.alias("size")
            ),
            "mix-sizes",
        )

        positive_weights = (
            weights.filter("weight > 0")
            .groupBy(_source_join_key())
            .agg(F.max("weight").cast("double").alias("weight"))
        )
        sources = self._sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
        targets = _allocate_word_targets(
            sources.join(positive_weights, "pool", "left").fillna({"weight": 0.0}),
            share,
            max_epochs,
        )
        self._plan = materialize_to_parquet(
            self._with_cuts(materialize_to_parquet(targets, "mix-targets")), "mix-plan"
        )

    def _with_cuts(self, targets: DataFrame) -> DataFrame:
        """Add each source's full `epochs`, the cutoff key of its partial epoch, and the words to take at that key."""
        budgets = targets.selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        key_totals = self._sizes.groupBy("pool", "key").agg(
            F.sum("size").alias("words"), F.count("*").alias("copies")
        )
        prefix_sums = with_prefix_sum(
            key_totals,
            ["pool"],
            "key",
            hash_range("key", range_count(key_totals)),
            "words",
        )
        cutoffs = (
            lookup(prefix_sums, budgets.select("pool", "rest"), "pool", "inner")
            .filter("before <= rest AND rest < before + words")
            .selectExpr(
                "pool", "key AS cut_key", "(rest - before) div copies AS cut_words"
            )
        )
        return budgets.join(cutoffs, "pool", "left")

    def allocation(self) -> DataFrame:
        """Return each document's `size` in words, its source's size and `target`, and words `taken` over all epochs."""
        partial_epoch_words = "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN least(cut_words, size) ELSE 0 END"
        return lookup(self._sizes, self._plan, "pool").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"epochs * size + {partial_epoch_words} AS taken",
            "pool.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per document and zero-based `epoch` in which it is sampled.

        The document that exhausts a source's budget is truncated after its last allocated word.
        """
        non_blank = self._documents.filter(F.col("text").rlike(r"\S"))
        with_plan = lookup(
            non_blank.select(F.struct("*").alias("row"), _source_join_key(), self._key),
            self._plan,
            "pool",
        )
        n_epochs = F.expr(
            "int(epochs) + if(key < cut_key OR key = cut_key AND cut_words > 0, 1, 0)"
        )
        exploded = with_plan.withColumn(
            "epoch", F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
        )
        truncated_text = F.array_join(
            F.slice(F.split("row.text", _WORD_END), 1, F.col("cut_words").cast("int")),
            "",
        )
        text = F.when(
            F.expr("epoch = epochs AND key = cut_key"), truncated_text
        ).otherwise(F.col("row.text"))
        row = F.col("row").withField("text", text).withField("epoch", F.col("epoch"))
        return exploded.select(row.alias("row")).select("row.*")
