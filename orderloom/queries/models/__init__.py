"""Queries that train and evaluate models on a time-based train/test split."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import calibration, forecast
from orderloom.plans.training import train_document_classifier, train_product_matcher
from orderloom.queries.inputs import Inputs
from orderloom.sources.schemas import SILVER_VALIDATION
from orderloom.sources.storage import create_scratch_folder

DOCUMENTS_HELD_OUT_FROM = datetime(2025, 12, 22, tzinfo=UTC)
LINES_HELD_OUT_FROM = datetime(2025, 6, 1, tzinfo=UTC)
FIRST_FORECAST_MONTH = date(2024, 1, 1)


def learned_document_classifier(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = DOCUMENTS_HELD_OUT_FROM,
) -> DataFrame:
    """Train and save a classifier on earlier labeled inbox documents, then classify the holdout set."""
    return train_document_classifier(
        spark, data_dir, create_scratch_folder(spark, "models"), held_out_from
    )


def learned_product_matcher(
    spark: SparkSession, data_dir: str, held_out_from: datetime = LINES_HELD_OUT_FROM
) -> DataFrame:
    """Train and save a matcher on earlier Silver line descriptions, then predict codes for the holdout set."""
    return train_product_matcher(
        spark, data_dir, data_dir, create_scratch_folder(spark, "models"), held_out_from
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an order passes validation for each confidence the extraction agent reports."""
    return calibration.confidence_calibration(
        Inputs(spark, data_dir).table(SILVER_VALIDATION)
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Forecast a year of monthly revenue per category from the history before `first_month`."""
    inputs = Inputs(spark, data_dir)
    forecasts = forecast.forecast_by_category(
        inputs.history_lines, inputs.products, first_month
    )
    forecast.report_forecast_errors(forecasts)
    return forecasts
