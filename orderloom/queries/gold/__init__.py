"""Queries for the Gold star schema: its tables, the jobs that write them, and data quality reports."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators import facts, quality, wide_reports
from orderloom.plans.gold import (
    GOLD_SCHEMAS,
    GoldTables,
    build_gold,
    export_service_files,
)
from orderloom.plans.gold_update import IncrementalGold
from orderloom.plans.inputs import Silver
from orderloom.queries.bronze import land_tables_as_csv
from orderloom.queries.inputs import RUN_TIME, Inputs
from orderloom.sources import semicolon_files
from orderloom.sources.schemas import BRONZE_TABLES, HISTORY_ORDERS, MASTER_TABLES
from orderloom.sources.storage import join_path, create_scratch_folder
from orderloom.vocabulary import FACT

INCREMENT_START = datetime(2025, 6, 1, tzinfo=UTC)


def silver_final_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final version of each Silver document to load into Gold."""
    return Inputs(spark, data_dir).final_orders


def document_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from accepted and corrected documents."""
    inputs = Inputs(spark, data_dir)
    return facts.to_fact(
        facts.build_document_lines(inputs.final_orders, RUN_TIME), *inputs.masters
    )


def history_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the ERP history."""
    inputs = Inputs(spark, data_dir)
    return facts.to_fact(inputs.history_lines, *inputs.masters)


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full fact table without writing any output."""
    inputs = Inputs(spark, data_dir)
    return facts.to_fact(inputs.lines, *inputs.masters)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return facts.dim_dates(Inputs(spark, data_dir).lines)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from Bronze CSV files and Silver, and return the written fact table."""
    gold_dir = create_scratch_folder(spark, "gold")
    build_gold(
        spark,
        land_tables_as_csv(spark, data_dir, BRONZE_TABLES).folder,
        data_dir,
        gold_dir,
        RUN_TIME,
    )
    return GoldTables(spark, gold_dir).read(FACT)


def gold_build_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Gold table's row count after a full build and after a rebuild with the history lines missing."""
    gold_dir = create_scratch_folder(spark, "gold")
    bronze_batches = run_concurrently(
        spark,
        lambda: land_tables_as_csv(spark, data_dir, BRONZE_TABLES),
        lambda: land_tables_as_csv(spark, data_dir, [*MASTER_TABLES, HISTORY_ORDERS]),
    )
    counts_before, counts_after = (
        build_gold(spark, batch.folder, data_dir, gold_dir, RUN_TIME).row_counts
        for batch in bronze_batches
    )
    rows = ", ".join(
        f"('{name}', {counts_before[name]}L, {counts_after[name]}L)"
        for name in GOLD_SCHEMAS
    )
    return spark.sql(f"VALUES {rows} AS counts(table_name, rows_before, rows_after)")


def gold_service_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Gold tables as semicolon-delimited service files, and return every written record."""
    gold_dir = create_scratch_folder(spark, "gold")
    export_dir = create_scratch_folder(spark, "service-files")
    build_gold(spark, data_dir, data_dir, gold_dir, RUN_TIME)
    export_service_files(spark, gold_dir, export_dir)
    records = (
        semicolon_files.read_records(spark, join_path(export_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in GOLD_SCHEMAS
    )
    return reduce(DataFrame.unionByName, records)


def gold_fact_upsert(
    spark: SparkSession, data_dir: str, increment_start: datetime = INCREMENT_START
) -> DataFrame:
    """Upsert the Silver rows landed at or after `increment_start` into a stored fact table and report the changes."""
    inputs = Inputs(spark, data_dir)
    initial_silver = Silver(
        *(
            table.filter(F.col("landed_at") < increment_start)
            for table in inputs.silver_tables
        )
    )
    incremental_gold = IncrementalGold(spark, create_scratch_folder(spark, "gold"))
    incremental_gold.initialize(
        inputs.masters, inputs.history, initial_silver, RUN_TIME
    )
    changes = incremental_gold.update(inputs.history, inputs.silver_tables, RUN_TIME)
    return facts.add_unchanged_lines(changes, incremental_gold.gold.read(FACT))


def drifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history lines priced more than 5% above or below the list price."""
    inputs = Inputs(spark, data_dir)
    return quality.drifted_lines(inputs.history_lines, inputs.products)


def incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact lines with an unmatched customer or product, along with the cause."""
    inputs = Inputs(spark, data_dir)
    return quality.incomplete_lines(inputs.lines, *inputs.masters)


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, incomplete and price-drifted history lines, per year and overall."""
    return quality.summarize_history_quality(history_facts(spark, data_dir))


def price_drift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of charged prices from the list price, per product and year."""
    inputs = Inputs(spark, data_dir)
    return quality.price_drift_by_product(inputs.history_lines, inputs.products)


def double_counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders in the fact table."""
    return quality.double_counted_orders(Inputs(spark, data_dir).lines)


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue pivoted by category with sanitized column names, and return each column's names and total."""
    inputs = Inputs(spark, data_dir)
    categories = wide_reports.collect_category_names(inputs.products)
    report = wide_reports.sanitize_columns(
        wide_reports.pivot_monthly_revenue_by_category(
            inputs.history, inputs.products, categories
        )
    )
    path = join_path(create_scratch_folder(spark, "reports"), "revenue_by_category")
    report.write.parquet(path)
    return wide_reports.compute_column_totals(
        spark.read.schema(report.schema).parquet(path), categories
    )
