"""Computes approximate measures from compact, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.measures import (
    month_label,
    aggregate_order_totals,
    with_category,
    year_label,
)
from orderloom.vocabulary import ALL

ACTIVITY_SCHEMA = "year_month string, category string, line_count bigint, orders binary, customers binary"

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def build_activity_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line counts and HyperLogLog sketches of orders and customers per month and category."""
    return (
        with_category(lines, products)
        .groupBy(month_label().alias("year_month"), "category")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("order_key", SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def roll_up_activity_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers at each level of the month and category cube, using only the sketches."""
    level = F.expr(
        "array('month_category', 'month', 'category', 'total')[int(grouping_id())]"
    )
    return (
        sketches.cube("year_month", "category")
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .fillna(ALL, ["year_month", "category"])
        .selectExpr("level", "* EXCEPT (level)")
    )


def compute_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 of order value per origin and year."""
    quantiles = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        aggregate_order_totals(
            lines.dropna(subset="order_key"), "data_origin", year_label().alias("year")
        )
        .groupBy("data_origin", "year")
        .agg(
            F.count("*").alias("order_count"),
            F.min("revenue").alias("min_value"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max("revenue").alias("max_value"),
        )
    )
