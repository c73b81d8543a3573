"""Audit of the Bronze load: tracks every dropped row and every value that fails to parse."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_text import to_json_string
from orderloom.functions.numbers import sum_or_zero
from orderloom.operators.bronze import TYPED_COLUMNS, empty_text_as_null, typed
from orderloom.operators.relational import lookup

MISSING_KEY = "keyless"
EXACT_DUPLICATE = "exact_copy"
SUPERSEDED = "superseded"
UNREADABLE = "unreadable"
LOADED = "loaded"


def _classify_table_rows(table_name: str, raw: DataFrame) -> DataFrame:
    """Classify one table's rows by load outcome.

    A single aggregation resolves unique keys. Only rows with duplicate or missing keys need further processing.
    """
    key, row = raw.columns[0], F.struct(*raw.columns)
    rows = empty_text_as_null(raw)
    deduped = (
        rows.dropna(subset=key)
        .groupBy(key)
        .agg(F.max(row).alias("winner"), F.count("*").alias("rows_of_key"))
    )

    cast_failures = [
        F.isnotnull(name) & typed(name).isNull()
        for name in raw.columns
        if name in TYPED_COLUMNS
    ]
    has_cast_failure = reduce(or_, cast_failures, F.lit(False))
    retained_rows = deduped.select("winner.*", "rows_of_key").select(
        F.when(has_cast_failure, UNREADABLE).otherwise(LOADED).alias("reason"),
        F.when(has_cast_failure, to_json_string(row)).alias("row_json"),
        F.least("rows_of_key", F.lit(1)).alias("row_count"),
    )

    dropped_counts = (
        lookup(rows, deduped.filter("rows_of_key > 1"), key)
        .filter(F.isnull(key) | F.isnotnull("winner"))
        .withColumns(
            {
                "keyless": F.isnull(key),
                "lost": row != F.col("winner"),
                "row_json": to_json_string(row),
            }
        )
        .groupBy("keyless", "lost", "row_json")
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "row_json",
            f"""stack(3,
                '{MISSING_KEY}', if(keyless, copies, 0),
                '{EXACT_DUPLICATE}', if(keyless, 0, copies - 1),
                '{SUPERSEDED}', if(lost, 1L, 0)
            ) AS (reason, row_count)""",
        )
        .filter("row_count > 0")
    )
    retained_counts = retained_rows.groupBy("reason", "row_json").agg(
        F.sum("row_count").alias("row_count")
    )
    return retained_counts.unionByName(dropped_counts).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def classify_load_outcomes(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Classify raw rows by load outcome, returning `table_name`, `reason`, `row_json` and `row_count`.

    Dropped and unparseable rows are listed with their content; rows that load cleanly are only counted.
    """
    outcomes = [_classify_table_rows(name, raw) for name, raw in raw_tables.items()]
    return reduce(DataFrame.unionByName, outcomes)


def filter_quarantined_rows(outcomes: DataFrame) -> DataFrame:
    """Return the dropped and unparseable rows from `classify_load_outcomes` for review."""
    return outcomes.filter(F.col("reason") != LOADED)


def summarize_load(outcomes: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Return one row of load counts per table, including empty tables."""

    def count_rows(*reasons: str) -> Column:
        return sum_or_zero(F.when(F.col("reason").isin(*reasons), F.col("row_count")))

    all_tables = outcomes.sparkSession.range(1).select(
        F.explode(F.lit(list(table_names))).alias("table_name")
    )
    return (
        outcomes.unionByName(all_tables, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            sum_or_zero("row_count").alias("rows_read"),
            count_rows(MISSING_KEY).alias("keyless_rows"),
            count_rows(EXACT_DUPLICATE).alias("exact_copies"),
            count_rows(SUPERSEDED).alias("superseded_rows"),
            count_rows(LOADED, UNREADABLE).alias("rows_kept"),
            count_rows(UNREADABLE).alias("unreadable_rows"),
        )
    )
