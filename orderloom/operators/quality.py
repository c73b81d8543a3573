"""Data quality reports for the fact table: unmatched keys, drift from list prices and duplicate orders."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import TOTAL, sum_or_zero
from orderloom.operators import facts
from orderloom.operators.measures import aggregate_order_totals, year_label
from orderloom.operators.relational import lookup, with_grand_total
from orderloom.sources.storage import checkpointed

DRIFT_THRESHOLD_PCT = Decimal("5.0")


def drifted_lines(
    lines: DataFrame,
    products: DataFrame,
    threshold_pct: Decimal = DRIFT_THRESHOLD_PCT,
    two_sided: bool = True,
) -> DataFrame:
    """Return history lines whose rounded price drift exceeds the threshold; only overpriced ones unless `two_sided`."""
    drift = F.col("price_drift_pct")
    exceeds_threshold = (F.abs(drift) if two_sided else drift) > threshold_pct
    return (
        facts.with_product_columns(lines, products)
        .filter(exceeds_threshold)
        .select(
            "line_id",
            "order_date",
            "customer_id",
            "product_code",
            "unit_price",
            "list_price",
            drift,
            F.when(drift > 0, "over").otherwise("under").alias("direction"),
        )
    )


def incomplete_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return lines with an unmatched customer or an unmatched or uncategorized product, along with the reason."""
    enriched_df = facts.with_customer_columns(
        facts.with_product_columns(lines, products), customers
    )
    return enriched_df.filter("known_customer IS NULL OR category IS NULL").selectExpr(
        "line_id",
        "data_origin",
        "customer_id",
        "product_code",
        "amount",
        """CASE WHEN customer_id IS NULL THEN 'missing'
                WHEN known_customer IS NULL THEN 'unknown' END AS customer_gap""",
        """CASE WHEN ifnull(product_code, '') = '' THEN 'missing'
                WHEN known_product IS NULL THEN 'unknown'
                WHEN category IS NULL THEN 'no_category' END AS product_gap""",
    )


def quality_counts(threshold_pct: Decimal = DRIFT_THRESHOLD_PCT) -> list[Column]:
    """Return aggregate expressions that count total, incomplete and overpriced fact rows."""
    return [
        F.count("*").alias("line_count"),
        F.count_if("is_incomplete").alias("incomplete_lines"),
        F.count_if(F.col("price_drift_pct") > threshold_pct).alias("drifted_lines"),
    ]


def summarize_history_quality(
    history_fact: DataFrame, threshold_pct: Decimal = DRIFT_THRESHOLD_PCT
) -> DataFrame:
    """Compute `quality_counts` per year, plus a grand total row."""
    yearly_counts = history_fact.groupBy(year_label().alias("period")).agg(
        *quality_counts(threshold_pct)
    )
    return with_grand_total(yearly_counts, "period")


def price_drift_by_product(
    lines: DataFrame, products: DataFrame, threshold_pct: Decimal = DRIFT_THRESHOLD_PCT
) -> DataFrame:
    """Summarize the drift between charged and list prices per product and year.

    The exact median is computed from a histogram of rounded drifts, so a high-volume product's rows are never
    collected in one task. The same pass counts overcharged customers in a separate row with a null drift.
    """
    drift = F.col("price_drift_pct")
    group_cols = ["product_code", "year"]
    is_overpriced = drift > threshold_pct
    is_histogram_bin = drift.isNotNull()
    priced_lines = facts.with_product_columns(lines, products).dropna(
        subset=["price_drift_pct", "order_date"]
    )
    histogram = (
        priced_lines.withColumns(
            {
                "year": F.year("order_date"),
                "overcharged": F.when(is_overpriced, F.col("customer_id")),
            }
        )
        .groupingSets(
            [[*group_cols, drift], [*group_cols, "overcharged"]],
            *group_cols,
            drift,
            "overcharged"
        )
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .groupBy(*group_cols, drift)
        .agg(
            F.sum(F.when(is_histogram_bin, F.col("lines"))).alias("lines"),
            F.sum("amount").alias("amount"),
            F.count("overcharged").alias("customers"),
        )
    )
    line_count = F.col("lines")
    group_window = Window.partitionBy(*group_cols)
    window_counts = {
        "reached": F.sum(line_count).over(group_window.orderBy(drift)),
        "size": F.sum(line_count).over(group_window),
    }
    lower_median = F.min(F.when(F.expr("2 * reached >= size"), drift))
    upper_median = F.min(F.when(F.expr("2 * reached > size"), drift))
    return (
        histogram.withColumns(window_counts)
        .groupBy(*group_cols)
        .agg(
            F.sum(line_count).alias("line_count"),
            sum_or_zero(F.when(is_overpriced, line_count)).alias("over_lines"),
            sum_or_zero(F.when(drift < -threshold_pct, line_count)).alias(
                "under_lines"
            ),
            F.min(drift).alias("min_drift_pct"),
            ((lower_median + upper_median) / 2)
            .cast("decimal(25,2)")
            .alias("median_drift_pct"),
            F.max(drift).alias("max_drift_pct"),
            sum_or_zero(F.when(is_overpriced, F.col("amount")))
            .cast(TOTAL)
            .alias("over_revenue"),
            F.sum("customers").alias("over_customers"),
        )
    )


def double_counted_orders(lines: DataFrame) -> DataFrame:
    """Find duplicate orders by customer, date and order number. The smallest `order_key` in each group is canonical."""
    dedup_cols = ["customer_id", "order_date", "number_key"]
    orders = checkpointed(
        aggregate_order_totals(
            lines, "customer_id", "order_date", "order_number", "data_origin"
        )
        .filter(F.col("order_number").rlike(r"\S"))
        .withColumn("number_key", F.lower(F.trim("order_number")))
    ).dropna(subset=["order_key", *dedup_cols])
    duplicate_groups = (
        orders.groupBy(*dedup_cols)
        .agg(
            F.count("*").alias("group_size"),
            F.min("order_key").alias("kept_order_key"),
            (F.min("data_origin") != F.max("data_origin")).alias("spans_sources"),
        )
        .filter("group_size > 1")
    )
    return lookup(orders, duplicate_groups, dedup_cols, "inner").selectExpr(
        "order_key",
        "customer_id",
        "order_date",
        "order_number",
        "revenue",
        "group_size",
        "kept_order_key",
        "order_key != kept_order_key AS is_extra",
        "spans_sources",
    )
