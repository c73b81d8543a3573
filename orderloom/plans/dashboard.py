"""Refreshes the dashboard tables from the Gold layer."""

from functools import partial

from pyspark.sql import SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators import measures
from orderloom.plans.gold import GoldTables
from orderloom.sources.tables import open_tables
from orderloom.vocabulary import FACT


def refresh_dashboard(
    spark: SparkSession, gold_location: str, output_location: str
) -> None:
    """Overwrite one small aggregate table per measure so reports do not have to scan the fact table."""
    gold = GoldTables(spark, gold_location)
    output_tables = open_tables(spark, output_location)
    fact, (customers, products) = gold.read(FACT), gold.masters()
    aggregates = {
        "headline_kpis": measures.headline_kpis(fact),
        "category_mix": measures.category_mix(fact, products),
        "top_customers": measures.top_customers(fact, customers),
        "customer_concentration": measures.customer_concentration(fact, customers),
        "monthly_revenue": measures.monthly_revenue(fact),
        "seasonality": measures.seasonality(fact),
        "star_measures": measures.star_measures(fact, customers, products),
    }
    run_concurrently(
        spark,
        *(partial(output_tables.replace, name, df) for name, df in aggregates.items())
    )
