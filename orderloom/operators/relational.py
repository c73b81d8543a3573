"""Relational helpers that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.storage import checkpointed
from orderloom.vocabulary import ALL


def keep_greatest(
    rows: DataFrame, key: Sequence[str], ranked_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by `ranked_by` and then the other columns in order (nulls lowest).

    Uses an aggregate instead of a window, so duplicates are reduced to one row per key and task before the shuffle.
    The first ranking column is aggregated separately, so the others can be pruned when a query needs only that one.
    """
    first_col, *other_cols = [
        *ranked_by,
        *(name for name in rows.columns if name not in (*key, *ranked_by)),
    ]
    max_rows = rows.groupBy(*key).agg(
        F.max(first_col).alias(first_col),
        F.max(F.struct(first_col, *other_cols)).alias("_row"),
    )
    return max_rows.select(
        *(f"_row.{name}" if name in other_cols else name for name in rows.columns)
    )


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` on `key`, adding the non-key columns of `table`.

    No broadcast hint is set: Spark broadcasts `table` if it turns out to be small, and otherwise splits skewed
    partitions. Skew join optimization requires a dedicated shuffle on both sides, so the join keys are wrapped
    in an identity function that prevents the join from reusing the partitioning of an adjacent aggregate.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    condition = " AND ".join(
        f"greatest({a}, {a}) = greatest({b}, {b})" for a, b in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    With a plain `withColumn`, Spark would inline the expression into every downstream filter on the column.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def posexplode_once(rows: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode an expensive array into one row per element, with a zero-based `position`.

    A plain explode makes Spark infer a filter on the array's size, which evaluates the array two more times.
    """
    exploded_df = rows.selectExpr(
        "*", f"posexplode_outer({array_col}) AS (position, {element_col})"
    )
    return exploded_df.filter("position IS NOT NULL").drop(array_col)


def with_grand_total(
    df: DataFrame, label_col: str, maxima: Sequence[str] = ()
) -> DataFrame:
    """Add a total row labelled `ALL`, even for empty input. Columns in `maxima` use max; the rest are summed."""
    expanded_df = df.withColumn(label_col, F.explode(F.array(label_col, F.lit(ALL))))
    total_row = df.sparkSession.range(0, 1, 1, 1).select(F.lit(ALL).alias(label_col))
    aggregates = [
        (F.max(name) if name in maxima else F.zeroifnull(F.sum(name)))
        .cast(dtype)
        .alias(name)
        for name, dtype in df.dtypes
        if name != label_col
    ]
    return (
        expanded_df.unionByName(total_row, allowMissingColumns=True)
        .groupBy(label_col)
        .agg(*aggregates)
    )


def with_running_total(
    rows: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add each row's one-based `position` in a total ordering and the `running_total` of `value_col`.

    Rows are range-partitioned and numbered in parallel; only the per-partition subtotals go through a single task.
    The checkpoint pins the sampled range boundaries so that both passes see the same partitions.
    """
    partitioned_df = checkpointed(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.sum(value_col).alias("subtotal"))
        .select(
            "_range",
            F.zeroifnull(F.sum("size").over(offset_window)).alias("_rows_before"),
            F.zeroifnull(F.sum("subtotal").over(offset_window)).alias("_total_before"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        *rows.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("position"),
        (F.col("_total_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
    )
