"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 2_000_000


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def bounded_sample(
    df: DataFrame, size: int, rand: Column, n_rows: int, value: Column
) -> pa.Array:
    """Collect `value` for up to `size` of the `n_rows` rows with the lowest uniform `rand`, ordered by `rand`.

    Filtering first means only about `size` rows are gathered in total, rather than `size` from every task.
    """
    sampled = df.filter(rand <= (1.1 * size + 50) / max(n_rows, 1)).select(
        rand.alias("draw"), value.alias("value")
    )
    return sampled.orderBy("draw").limit(size).toArrow()["value"].combine_chunks()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame of a few numeric columns if its row count allows; otherwise joins shuffle."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_IDS else df


def coalesce_small_partitions(df: DataFrame, min_bytes: int) -> DataFrame:
    """Coalesce partitions, without a shuffle, to average about `min_bytes` based on Spark's size estimate."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.coalesce(min(estimated_bytes // min_bytes + 1, 2**31 - 1))


def range_count(df: DataFrame) -> int:
    """Return the number of sort key ranges needed to spread even a single group across all shuffle partitions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range(key: str, n_ranges: int) -> Column:
    """Map a 64-bit hash to one of at least `n_ranges` ordered, equal-width ranges."""
    return F.shiftright(key, 64 - n_ranges.bit_length())


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    key_range: Column,
    value_col: str,
) -> DataFrame:
    """Add `before`, the sum of `value_col` over rows in the same group with a smaller `key`.

    Keys must be unique within a group, and `key_range` must be non-decreasing in the key. Ranges are sorted in
    parallel and only their subtotals are combined, so no task holds a whole group. Range boundaries are not sampled,
    so a retried task sees the same rows.
    """

    def sum_preceding(
        col_name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(col_name).over(window))

    ranged_df = df.withColumn("_range", key_range)
    range_cols = [*group_cols, "_range"]
    subtotals = ranged_df.groupBy(*range_cols).agg(F.sum(value_col).alias("_subtotal"))
    offsets = subtotals.select(
        *range_cols, sum_preceding("_subtotal", group_cols, "_range").alias("_offset")
    )
    prefix_sum = F.col("_offset") + sum_preceding(value_col, range_cols, key)
    return ranged_df.join(offsets, range_cols).select(
        *df.columns, prefix_sum.alias("before")
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once and replacing columns with the same names."""
    nested_df = df.select(F.struct("*").alias("given"), struct_col.alias("added"))
    field_names = nested_df.schema["added"].dataType.names
    passthrough_cols = [
        F.col("given")[name].alias(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return nested_df.select(*passthrough_cols, "added.*")
