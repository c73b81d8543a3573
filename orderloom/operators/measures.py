"""Dashboard measures, computed from the stored fact table or its source lines before flags are added.

Revenue is the sum of line amounts, including returns and incomplete lines. An order has one customer, date and
origin, so distinct orders are counted by aggregating lines to order grain once and then summing. Unpartitioned
windows only run over rows already aggregated by category or month.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.numbers import TOTAL, ratio, sum_or_zero
from orderloom.functions.text import or_unknown
from orderloom.operators.relational import lookup, with_running_total
from orderloom.sources.storage import checkpointed
from orderloom.vocabulary import ALL, HISTORY_ORIGIN

TOP_CUSTOMERS = 5
PEAKS_PER_YEAR = 2


def year_label() -> Column:
    """Return the year of `order_date` as a report label."""
    return or_unknown(F.year("order_date").cast("string"))


def month_label() -> Column:
    """Return the year and month of `order_date` as a report label."""
    return or_unknown(year_month(F.col("order_date")))


def _sum_amounts(values: Column | str) -> Column:
    return sum_or_zero(values).cast(TOTAL)


def _percent(numerator: Column, denominator: Column) -> Column:
    return ratio(numerator * 100, denominator)


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the `category` of each row's product as a report label."""
    enriched = lookup(df, products.select("product_code", "category"), "product_code")
    return enriched.withColumn("category", or_unknown("category"))


def aggregate_order_totals(lines: DataFrame, *order_columns: Column | str) -> DataFrame:
    """Compute `line_count` and `revenue` per order. Lines without an order are grouped under a null `order_key`."""
    return lines.groupBy("order_key", *order_columns).agg(
        F.count("*").alias("line_count"), _sum_amounts("amount").alias("revenue")
    )


def build_measures_cube(
    lines: DataFrame,
    dimensions: Mapping[str, Column],
    line_level_dimensions: frozenset[str] = frozenset(),
) -> DataFrame:
    """Compute line count, order count, quantity, revenue and average price for every subset of `dimensions`.

    Dimension values must not be null. Order counts are additive across order-level dimensions, so only
    `line_level_dimensions` are cubed at order grain. The rest are cubed over the much smaller aggregated result.
    """
    line_dims = [name for name in dimensions if name in line_level_dimensions]
    order_dims = [name for name in dimensions if name not in line_level_dimensions]
    sums = [
        F.sum(name).alias(name)
        for name in ("line_count", "quantity", "revenue", "price_sum", "price_count")
    ]

    def expand_cube(df: DataFrame, columns: list[str]) -> DataFrame:
        for name in columns:
            df = df.withColumn(name, F.explode(F.array(name, F.lit(None))))
        return df

    per_order = (
        expand_cube(lines.withColumns(dict(dimensions)), line_dims)
        .groupBy("order_key", *dimensions)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("revenue"),
            F.sum("unit_price").alias("price_sum"),
            F.count("unit_price").alias("price_count"),
        )
    )
    cells = per_order.groupBy(*dimensions).agg(
        F.count("order_key").alias("order_count"), *sums
    )
    cube = (
        expand_cube(cells, order_dims)
        .groupBy(*dimensions)
        .agg(F.sum("order_count").alias("order_count"), *sums)
    )
    return cube.select(
        F.concat_ws(
            ",", *(F.when(F.isnotnull(name), name) for name in dimensions)
        ).alias("sliced_by"),
        *(F.ifnull(name, F.lit(ALL)).alias(name) for name in dimensions),
        "line_count",
        "order_count",
        F.zeroifnull("quantity").cast("decimal(28,3)").alias("quantity"),
        F.zeroifnull("revenue").cast(TOTAL).alias("revenue"),
        ratio(F.col("price_sum"), F.col("price_count")).alias("avg_unit_price"),
    )


def star_measures(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Run `build_measures_cube` over year, category, province and origin."""
    enriched = lookup(
        with_category(lines, products),
        customers.select("customer_id", "province"),
        "customer_id",
    )
    dimensions = {
        "year": year_label(),
        "category": F.col("category"),
        "province": or_unknown("province"),
        "data_origin": F.col("data_origin"),
    }
    return build_measures_cube(enriched, dimensions, frozenset({"category"}))


def headline_kpis(lines: DataFrame) -> DataFrame:
    """Return a single row with order, customer and line counts, revenue and average order value."""
    return (
        aggregate_order_totals(lines, "customer_id")
        .agg(
            F.count("order_key").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_or_zero("line_count").alias("line_count"),
            _sum_amounts("revenue").alias("revenue"),
        )
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("order_count")))
    )


def category_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by revenue and compute their shares. Lines are aggregated by product before the join."""
    per_product = lines.groupBy("product_code").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    rank_window = Window.orderBy(F.desc("revenue"), "category")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_category(per_product, products)
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"), _sum_amounts("amount").alias("revenue")
        )
        .withColumns(
            {
                "share_pct": _percent(
                    F.col("revenue"), F.sum("revenue").over(total_window)
                ),
                "revenue_rank": F.row_number().over(rank_window),
            }
        )
    )


def _prepare_customer_ranking(
    totals: DataFrame, customers: DataFrame
) -> tuple[DataFrame, list[Column], Column]:
    """Return known customers' totals, the revenue sort order, and total revenue including unknown customers."""
    totals = checkpointed(totals)
    known_customers = totals.join(
        customers.select("customer_id", "customer_name"), "customer_id"
    )
    return (
        known_customers,
        [F.desc("revenue"), F.asc("customer_id")],
        totals.agg(F.sum("revenue")).scalar(),
    )


def aggregate_customer_revenue(lines: DataFrame) -> DataFrame:
    """Compute `revenue` per `customer_id`."""
    return lines.groupBy("customer_id").agg(_sum_amounts("amount").alias("revenue"))


def top_customers(
    lines: DataFrame, customers: DataFrame, k: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top `k` known customers by revenue, with each one's share of total revenue."""
    orders_by_customer = aggregate_order_totals(lines, "customer_id").groupBy(
        "customer_id"
    )
    known_customers, sort_order, total_revenue = _prepare_customer_ranking(
        orders_by_customer.agg(
            F.count("order_key").alias("order_count"),
            _sum_amounts("revenue").alias("revenue"),
        ),
        customers,
    )
    return (
        known_customers.orderBy(*sort_order)
        .limit(k)
        .select(
            "customer_id",
            "customer_name",
            F.row_number().over(Window.orderBy(*sort_order)).alias("revenue_rank"),
            "order_count",
            "revenue",
            _percent(F.col("revenue"), total_revenue).alias("share_pct"),
        )
    )


def customer_concentration(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the top `k` known customers' cumulative share of total revenue, for every `k`."""
    known_customers, sort_order, total_revenue = _prepare_customer_ranking(
        aggregate_customer_revenue(lines), customers
    )
    return with_running_total(
        known_customers.drop("customer_name"), sort_order, "revenue"
    ).select(
        F.col("position").alias("k"),
        "customer_id",
        "revenue",
        F.col("running_total").cast(TOTAL).alias("top_k_revenue"),
        _percent(F.col("running_total"), total_revenue).alias("top_k_share_pct"),
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute monthly order count and revenue, with revenue by origin and for the same month of the prior year."""
    month_number = (F.year("order_date") * 12 + F.month("order_date")).alias(
        "month_number"
    )
    is_historical = F.col("data_origin") == HISTORY_ORIGIN
    prior_year_window = (
        Window.partitionBy(F.col("month_number") % 12)
        .orderBy("month_number")
        .rangeBetween(-12, -12)
    )
    return (
        aggregate_order_totals(
            lines, month_label().alias("year_month"), month_number, "data_origin"
        )
        .groupBy("year_month", "month_number")
        .agg(
            F.count("order_key").alias("order_count"),
            _sum_amounts("revenue").alias("revenue"),
            _sum_amounts(F.when(is_historical, F.col("revenue"))).alias(
                "history_revenue"
            ),
            _sum_amounts(F.when(~is_historical, F.col("revenue"))).alias(
                "document_revenue"
            ),
        )
        .withColumn(
            "prior_year_revenue",
            F.when(
                F.isnotnull("month_number"), F.max("revenue").over(prior_year_window)
            ),
        )
        .drop("month_number")
    )


def seasonality(lines: DataFrame, peaks_per_year: int = PEAKS_PER_YEAR) -> DataFrame:
    """Count the years in which each calendar month ranked in the top `peaks_per_year` by revenue.

    A month that peaks in at least two years is flagged as `recurring`.
    """
    revenue_rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("revenue")))
    return (
        lines.groupBy(
            F.year("order_date").alias("year"), F.month("order_date").alias("month")
        )
        .agg(_sum_amounts("amount").alias("revenue"))
        .dropna(subset="year")
        .withColumn("is_peak", revenue_rank <= peaks_per_year)
        .groupBy("month")
        .agg(
            F.count("*").cast("int").alias("years_present"),
            F.count_if("is_peak").cast("int").alias("peak_years"),
            _sum_amounts("revenue").alias("revenue"),
        )
        .selectExpr(
            "*",
            "double(revenue) / years_present AS avg_revenue",
            "peak_years >= 2 AS recurring",
        )
    )


def dashboard_figures(fact: DataFrame) -> DataFrame:
    """Compute order, customer and line counts and revenue by month, origin and validation status."""
    group_columns = ["year_month", "data_origin", "validation_status"]
    return (
        fact.withColumn("year_month", month_label())
        .groupBy(*group_columns, "customer_id", "order_key")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_incomplete").alias("flagged"),
            F.sum("amount").alias("amount"),
        )
        .groupBy(*group_columns)
        .agg(
            F.count("order_key").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("lines").alias("line_count"),
            F.sum("flagged").alias("incomplete_lines"),
            _sum_amounts("amount").alias("revenue"),
        )
    )


def intake_figures(fact: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Compute order count, line count and revenue by month and origin, with the contribution of `new_orders`.

    `new_orders` must have `order_key` and `is_prose`. Orders extracted from free text are less reliable, so they
    are reported separately and excluded from all other measures.
    """
    orders = (
        fact.groupBy(month_label().alias("year_month"), "data_origin", "order_key")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .join(new_orders, "order_key", "left")
    )
    is_prose = F.col("is_prose")
    is_inbox = ~F.col("is_prose")
    is_reliable = ~is_prose.eqNullSafe(True)
    order_key = F.col("order_key")
    amount = F.col("amount")
    return orders.groupBy("year_month", "data_origin").agg(
        F.count(F.when(is_reliable, order_key)).alias("order_count"),
        sum_or_zero(F.when(is_reliable, F.col("lines"))).alias("line_count"),
        _sum_amounts(F.when(is_reliable, amount)).alias("revenue"),
        F.count(F.when(is_inbox, order_key)).alias("inbox_orders"),
        _sum_amounts(F.when(is_inbox, amount)).alias("inbox_revenue"),
        F.count(F.when(is_prose, order_key)).alias("prose_orders"),
        _sum_amounts(F.when(is_prose, amount)).alias("prose_revenue"),
    )
