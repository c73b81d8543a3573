"""Calibrate the reading agent's confidence against the probability that an order passes validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.json_text import json_field, parse_json_object
from orderloom.functions.numbers import parse_number
from orderloom.operators.relational import with_column_computed_once
from orderloom.vocabulary import INVALID, VALID, WARNING

# Max-min formula for isotonic regression: the fit at level i is the max over start <= i of the min over end >= i of
# the pooled rate on [start, end] (Robertson, Wright and Dykstra, Order Restricted Statistical Inference, 1988).
_ISOTONIC_FIT = """array_max(transform(starts, start ->
    array_min(transform(ends, stop -> (stop.valid - start.valid) / (stop.orders - start.orders)))))"""


def _count_by_confidence(validations: DataFrame) -> DataFrame:
    """Count total and valid orders per confidence level. Deduplicate on hashes to avoid shuffling the JSON."""
    validated_df = validations.filter(
        F.col("validation_status").isin(VALID, WARNING, INVALID)
    )
    confidence_df = with_column_computed_once(
        validated_df,
        "stated",
        json_field(parse_json_object(validated_df, "order_json"), "confidenza"),
    )
    return (
        confidence_df.filter(
            parse_number(F.col("stated"), "decimal(38,36)").between(0, 1)
        )
        .withColumns(
            {name: F.sha2(name, 256) for name in ("order_json", "validation_json")}
        )
        .distinct()
        .groupBy(parse_number(F.col("stated"), "decimal(3,2)").alias("confidence"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("validation_status") == VALID).alias("valid_count"),
        )
    )


def confidence_calibration(validations: DataFrame) -> DataFrame:
    """For each confidence level, compute the isotonic pass probability and the pass rate at or above that level.

    The unpartitioned windows process at most 101 rows, one per level.
    """
    preceding_window = Window.orderBy("confidence").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following_window = Window.orderBy("confidence").rowsBetween(
        0, Window.unboundedFollowing
    )
    prior_totals = F.expr(
        "struct(orders - order_count AS orders, valid - valid_count AS valid)"
    )
    return (
        _count_by_confidence(validations)
        .withColumns(
            {
                "orders": F.sum("order_count").over(preceding_window),
                "valid": F.sum("valid_count").over(preceding_window),
            }
        )
        .withColumns(
            {
                "starts": F.collect_list(prior_totals).over(preceding_window),
                "ends": F.collect_list(F.struct("orders", "valid")).over(
                    following_window
                ),
                "valid_rate_from_here": F.sum("valid_count").over(following_window)
                / F.sum("order_count").over(following_window),
            }
        )
        .selectExpr(
            "confidence",
            "order_count",
            "valid_count",
            f"{_ISOTONIC_FIT} AS calibrated_probability",
            "valid_rate_from_here",
        )
    )
