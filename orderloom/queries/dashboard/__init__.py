"""Dashboard measures for revenue, product mix, customers and seasonality."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import customer_clusters, measures, sketches
from orderloom.queries.inputs import Inputs
from orderloom.sources.storage import create_scratch_folder
from orderloom.sources.tables import FolderTables


def star_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity, price and revenue for every combination of year, category, province and origin."""
    inputs = Inputs(spark, data_dir)
    return measures.star_measures(inputs.lines, *inputs.masters)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, customer count, revenue and average order value."""
    return measures.headline_kpis(Inputs(spark, data_dir).lines)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by revenue and compute their revenue shares."""
    inputs = Inputs(spark, data_dir)
    return measures.category_mix(inputs.lines, inputs.products)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue."""
    inputs = Inputs(spark, data_dir)
    return measures.top_customers(inputs.lines, inputs.customers)


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top k customers, for every k."""
    inputs = Inputs(spark, data_dir)
    return measures.customer_concentration(inputs.lines, inputs.customers)


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customer records by VAT number and email address, and total each cluster's revenue."""
    inputs = Inputs(spark, data_dir)
    return customer_clusters.duplicate_clusters(inputs.customers, inputs.lines)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per month and origin, with a year-over-year comparison."""
    return measures.monthly_revenue(Inputs(spark, data_dir).lines)


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify calendar months with recurring revenue peaks."""
    return measures.seasonality(Inputs(spark, data_dir).lines)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by month and category by rolling up stored sketches."""
    inputs = Inputs(spark, data_dir)
    sketch_tables = FolderTables(spark, create_scratch_folder(spark, "sketches"))
    sketch_tables.replace(
        "activity", sketches.build_activity_sketches(inputs.lines, inputs.products)
    )
    return sketches.roll_up_activity_sketches(
        sketch_tables.read("activity", sketches.ACTIVITY_SCHEMA)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per origin and year."""
    return sketches.compute_order_value_quantiles(Inputs(spark, data_dir).lines)
