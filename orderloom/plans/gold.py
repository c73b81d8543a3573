"""Runs a full refresh of the Gold star schema from Bronze and Silver, and publishes it for reporting tools."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.numbers import sum_or_zero
from orderloom.operators import bronze, facts, governance, quality, silver
from orderloom.operators.wide_reports import sanitize_columns
from orderloom.plans.dashboard_names import with_dashboard_names
from orderloom.plans.inputs import (
    Masters,
    load_history,
    load_masters,
    load_silver,
    read_input,
)
from orderloom.sources import semicolon_files
from orderloom.sources.keyed_table import assign_range_segments, with_partition_columns
from orderloom.sources.schemas import OPERATOR_REVIEWS
from orderloom.sources.storage import checkpointed, join_path
from orderloom.sources.tables import SEGMENT, open_tables
from orderloom.vocabulary import (
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_PRODUCTS,
    FACT,
    HISTORY_ORIGIN,
)

logger = logging.getLogger(__name__)

GOLD_SCHEMAS = {
    DIM_CUSTOMERS: bronze.CUSTOMER_SCHEMA,
    DIM_PRODUCTS: bronze.PRODUCT_SCHEMA,
    DIM_DATES: facts.DATE_SCHEMA,
    FACT: facts.FACT_SCHEMA,
}
# Lines with a null order date go to the `order_year=0` partition.
FACT_PARTITIONS = {
    "origin": f"if(data_origin = '{HISTORY_ORIGIN}', 'history', 'documents')",
    "order_year": "ifnull(year(order_date), 0)",
}
FACT_KEY = ["line_id"]
OF_DOCUMENTS = "origin = 'documents'"


@dataclass(frozen=True)
class GoldReport:
    """Row counts and history data quality metrics for a Gold build."""

    row_counts: dict[str, int]
    history_available: bool
    history_lines: int
    incomplete_history_lines: int
    drifted_history_lines: int


def _partition_fact(fact: DataFrame) -> DataFrame:
    """Add partition columns: key-range segments for upserting document lines, and one segment per year for history.

    History lines are written by the tasks that joined them to their headers, which keeps each order's lines colocated.
    The origin is a constant in each branch of the query plan, so each filter prunes the other branch.
    """
    rows = with_partition_columns(fact, FACT_PARTITIONS)
    history = rows.filter(f"NOT {OF_DOCUMENTS}").withColumn(SEGMENT, F.lit("all"))
    return assign_range_segments(
        rows.filter(OF_DOCUMENTS), list(FACT_PARTITIONS), FACT_KEY
    ).unionByName(history)


class GoldTables:
    """Reads and writes the four Gold tables in a folder or a catalog database."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.tables = open_tables(spark, location)

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name, GOLD_SCHEMAS[name]).drop(*FACT_PARTITIONS)

    def masters(self) -> Masters:
        return Masters(self.read(DIM_CUSTOMERS), self.read(DIM_PRODUCTS))

    def replace(self, name: str, rows: DataFrame) -> None:
        rows = sanitize_columns(rows)
        if name == FACT:
            self.tables.replace(
                name, _partition_fact(rows), [*FACT_PARTITIONS, SEGMENT]
            )
        else:
            self.tables.replace(name, rows)


def _replace_and_count(gold: GoldTables, name: str, rows: DataFrame) -> int:
    gold.replace(name, rows)
    return gold.read(name).count()


def build_gold(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    gold_location: str,
    run_time: datetime,
    reviews_location: str | None = None,
) -> GoldReport:
    """Overwrite the four Gold tables. Without ERP history, the fact table contains only document lines.

    If `reviews_location` is set, orders with warnings are included only after operator approval.
    """
    gold = GoldTables(spark, gold_location)
    masters = load_masters(spark, bronze_location)
    orders = silver.final_orders(*load_silver(spark, silver_location))
    if reviews_location:
        orders_with_reviews = governance.gate_warnings(
            orders, read_input(spark, reviews_location, OPERATOR_REVIEWS)
        )
        orders = orders_with_reviews.filter("admitted").select(*orders.columns)

    # Write the dimensions first and read them back so Spark has accurate sizes when planning the fact joins.
    customer_count, product_count = run_concurrently(
        spark,
        partial(_replace_and_count, gold, DIM_CUSTOMERS, masters.customers),
        partial(_replace_and_count, gold, DIM_PRODUCTS, masters.products),
    )
    customers, products = gold.masters()
    history = load_history(spark, bronze_location, customers)
    lines = facts.merge_document_and_history_lines(
        orders, history.lines, run_time, customers
    )
    gold.replace(FACT, facts.to_fact(lines, customers, products))

    # Derive both the date dimension and the counts from a single column-pruned scan of the written fact table.
    daily_counts = checkpointed(
        gold.read(FACT)
        .groupBy("order_date", "data_origin")
        .agg(*quality.quality_counts())
    )
    history_aggs = (
        sum_or_zero(F.when(F.col("data_origin") == HISTORY_ORIGIN, F.col(name)))
        for name in ("line_count", "incomplete_lines", "drifted_lines")
    )
    date_count, (line_count, *history_counts) = run_concurrently(
        spark,
        partial(_replace_and_count, gold, DIM_DATES, facts.dim_dates(daily_counts)),
        daily_counts.agg(sum_or_zero("line_count"), *history_aggs).first,
    )
    row_counts = {
        DIM_CUSTOMERS: customer_count,
        DIM_PRODUCTS: product_count,
        DIM_DATES: date_count,
        FACT: line_count,
    }
    report = GoldReport(row_counts, history.available, *history_counts)
    logger.info("Built Gold in %s: %s", gold_location, report)
    return report


def export_service_files(
    spark: SparkSession, gold_location: str, folder: str, dashboard_names: bool = False
) -> None:
    """Overwrite `<folder>/<table>` with semicolon-delimited files for tools that refresh from files.

    If `dashboard_names` is set, use the Italian table and column names that existing reports depend on.
    """
    gold = GoldTables(spark, gold_location)

    def export_table(name: str) -> None:
        name, rows = (
            with_dashboard_names(name, gold.read(name))
            if dashboard_names
            else (name, gold.read(name))
        )
        semicolon_files.write_files(rows, join_path(folder, name))

    run_concurrently(spark, *(partial(export_table, name) for name in GOLD_SCHEMAS))
