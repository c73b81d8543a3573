"""Forecast a year of monthly revenue per category as annual level x seasonal share x category share.

A few very large orders make monthly revenue a noisy measure of seasonality, so seasonal shares are estimated from
order counts instead. The annual level extrapolates a linear trend, with recent years weighted more heavily.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.numbers import TOTAL, ratio
from orderloom.operators.measures import with_category
from orderloom.sources.storage import checkpointed

logger = logging.getLogger(__name__)

MONTHS = 12
YEARLY_DECAY = 0.8


def monthly_forecast(
    offsets: np.ndarray, orders: np.ndarray, revenue: np.ndarray
) -> list[float]:
    """Forecast twelve monthly revenue totals from history at negative month `offsets` from the forecast start."""
    if not offsets.size:
        return [0.0] * MONTHS
    month_idx = offsets % MONTHS
    years, year_idx = np.unique(offsets // MONTHS, return_inverse=True)
    orders = np.maximum(orders, 1)

    # Weight years by order volume, so that an outlier date far in the past does not count as a full year of sales.
    weights = np.bincount(year_idx, orders) * np.maximum(
        YEARLY_DECAY ** (years.max() - years), 1e-12
    )
    month_weights = np.bincount(month_idx, weights[year_idx], MONTHS)
    mean_orders = np.full(MONTHS, np.average(orders, weights=weights[year_idx]))
    np.divide(
        np.bincount(month_idx, weights[year_idx] * orders, MONTHS),
        month_weights,
        out=mean_orders,
        where=month_weights > 0,
    )
    seasonality = mean_orders / mean_orders.sum()

    level = np.bincount(year_idx, revenue) / np.bincount(
        year_idx, seasonality[month_idx]
    )
    mean_year = np.average(years, weights=weights)
    mean_level = np.average(level, weights=weights)
    variance = np.average((years - mean_year) ** 2, weights=weights)
    slope = (
        np.average((years - mean_year) * (level - mean_level), weights=weights)
        / variance
        if years.size > 1
        else 0.0
    )
    return (max(mean_level - slope * mean_year, 0.0) * seasonality).tolist()


def forecast_by_category(
    lines: DataFrame, products: DataFrame, first_month: date
) -> DataFrame:
    """Forecast twelve months from `first_month` for each category with history, alongside actual and prior-year revenue.

    Lines are aggregated by month in Spark. Only the monthly totals are collected to the driver to fit the trend.
    """
    offset = (
        (F.year("order_date") - first_month.year) * MONTHS
        + F.month("order_date")
        - first_month.month
    )
    monthly_df = checkpointed(
        with_category(lines.dropna(subset="order_date"), products)
        .withColumn("offset", offset)
        .groupingSets(
            [["offset", "category"], ["offset", "order_key"]],
            "offset",
            "category",
            "order_key",
        )
        .agg(F.sum("amount").alias("revenue"))
        .groupBy("offset", "category")
        .agg(
            F.count("order_key").alias("orders"),
            F.zeroifnull(F.sum("revenue")).cast(TOTAL).alias("revenue"),
        )
    )
    history = (
        monthly_df.filter("category IS NULL AND offset < 0")
        .select("offset", "orders", "revenue")
        .collect()
    )
    offsets, orders, revenue = np.array(sorted(history), dtype=float).reshape(-1, 3).T
    forecast_totals = F.lit(monthly_forecast(offsets.astype(int), orders, revenue))

    recent_revenue = F.when(
        F.col("offset").between(-MONTHS, MONTHS - 1), F.struct("offset", "revenue")
    )
    category_share = ratio(F.col("past_revenue"), F.lit(float(revenue.sum())))
    return (
        monthly_df.dropna(subset="category")
        .groupBy("category")
        .agg(
            F.expr("sum(revenue) FILTER (WHERE offset < 0) AS past_revenue"),
            F.map_from_entries(F.collect_list(recent_revenue)).alias("by_offset"),
        )
        .dropna(subset="past_revenue")
        .select("*", F.posexplode(forecast_totals).alias("offset", "total"))
        .select(
            "category",
            year_month(F.add_months(F.lit(first_month), "offset")).alias("year_month"),
            F.expr("zeroifnull(by_offset[offset]) AS actual_revenue"),
            F.expr(f"zeroifnull(by_offset[offset - {MONTHS}]) AS prior_year_revenue"),
            F.greatest(category_share * F.col("total"), F.lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
    )


def report_forecast_errors(forecast: DataFrame) -> tuple[float, float]:
    """Log and return the total absolute error of the forecast and of the prior-year (seasonal naive) baseline."""
    errors = (
        F.expr(
            f"zeroifnull(sum(abs(double({prediction_column}) - double(actual_revenue))))"
        )
        for prediction_column in ("forecast_revenue", "prior_year_revenue")
    )
    forecast_error, prior_year_error = forecast.agg(*errors).first()
    logger.info(
        "Absolute error of the forecast: %.2f; of the prior year: %.2f",
        forecast_error,
        prior_year_error,
    )
    return forecast_error, prior_year_error
