"""Excludes orders with warnings from Gold until an operator approves them."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators import governance, silver
from orderloom.plans.inputs import load_silver, read_input
from orderloom.sources.schemas import OPERATOR_REVIEWS
from orderloom.sources.storage import checkpointed
from orderloom.sources.tables import open_tables

ADMITTED = "admitted_orders"
HELD = "held_orders"


def run_warning_gate(
    spark: SparkSession,
    silver_location: str,
    reviews_location: str,
    output_location: str,
) -> DataFrame:
    """Overwrite the `admitted_orders` and `held_orders` tables, and return the rows of both."""
    orders = silver.final_orders(*load_silver(spark, silver_location))
    gated_orders = checkpointed(
        governance.gate_warnings(
            orders, read_input(spark, reviews_location, OPERATOR_REVIEWS)
        )
    )
    output_tables = open_tables(spark, output_location)
    run_concurrently(
        spark,
        lambda: output_tables.replace(ADMITTED, gated_orders.filter("admitted")),
        lambda: output_tables.replace(HELD, gated_orders.filter("NOT admitted")),
    )
    return gated_orders
