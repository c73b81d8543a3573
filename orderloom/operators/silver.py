"""Builds Silver-layer rows from intake outcomes and selects the version of each document to promote to Gold."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_text import json_field, parse_json_object, to_json_string
from orderloom.functions.messages import json_struct_with_source, parse_request_lines
from orderloom.functions.numbers import sum_amounts
from orderloom.functions.text import null_if_empty
from orderloom.operators.relational import keep_greatest, with_column_computed_once
from orderloom.vocabulary import CORRECTED, MANUAL, VALID, WARNING

FINAL_ORDER_SCHEMA = (
    "document_id string, file_name string, from_correction boolean, order_json string, validation_json string, "
    "landed_at timestamp"
)
PRECEDENCE = (
    "from_correction",
    "landed_at",
    "order_json",
    "validation_json",
    "file_name",
)


def build_validation_rows(outcomes: DataFrame, run_time: datetime) -> DataFrame:
    """Return each order as received, with its first validation report."""
    first_report = F.col("history")[0]["report"]
    return outcomes.select(
        "document_id",
        "file_name",
        first_report["validation_status"].alias("validation_status"),
        to_json_string(json_struct_with_source("received")).alias("order_json"),
        to_json_string(first_report).alias("validation_json"),
        F.lit(run_time).alias("landed_at"),
    )


def build_correction_rows(outcomes: DataFrame, run_time: datetime) -> DataFrame:
    """Return the final state and last validation report of each order that entered correction."""
    return outcomes.filter(F.size("history") > 1).select(
        "document_id",
        "file_name",
        F.when(F.col("final_status").isin(VALID, WARNING), CORRECTED)
        .otherwise(MANUAL)
        .alias("correction_status"),
        to_json_string(json_struct_with_source("request")).alias(
            "corrected_order_json"
        ),
        to_json_string("report").alias("validation_json"),
        F.lit(run_time).alias("landed_at"),
    )


def get_accepted_orders(validations: DataFrame) -> DataFrame:
    """Return the orders that passed their first validation, with or without warnings."""
    return validations.filter(
        F.col("validation_status").isin(VALID, WARNING)
    ).selectExpr(
        "document_id",
        "file_name",
        "false AS from_correction",
        "order_json",
        "validation_json",
        "landed_at",
    )


def get_corrected_orders(corrections: DataFrame) -> DataFrame:
    """Return the final version of each successfully corrected order."""
    return corrections.filter(F.col("correction_status") == CORRECTED).selectExpr(
        "document_id",
        "file_name",
        "true AS from_correction",
        "corrected_order_json AS order_json",
        "validation_json",
        "landed_at",
    )


def get_gold_candidates(validations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all document versions eligible for promotion to Gold."""
    return get_accepted_orders(validations).unionByName(
        get_corrected_orders(corrections)
    )


def winners(candidates: DataFrame) -> DataFrame:
    """Deduplicate `get_gold_candidates` rows by document, preferring corrected over accepted, then the latest."""
    return keep_greatest(candidates, ["document_id"], PRECEDENCE)


def final_orders(validations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the single version of each document to promote to Gold."""
    return winners(get_gold_candidates(validations, corrections))


def with_verdict(orders: DataFrame) -> DataFrame:
    """Add `report_status` and `customer_id` from `validation_json`. An unparseable report is treated as valid."""
    report_cols = {
        "report_status": F.ifnull(
            json_field("_report", "validation_status"), F.lit(VALID)
        ),
        "customer_id": null_if_empty(
            json_field("_report", "customer_validation.matched_customer_id")
        ),
    }
    return (
        orders.withColumn("_report", parse_json_object(orders, "validation_json"))
        .withColumns(report_cols)
        .drop("_report")
    )


def with_order_body(orders: DataFrame) -> DataFrame:
    """Parse `order_json` into a variant column `body`, which is null if the value is not a JSON object."""
    return with_column_computed_once(
        orders, "body", parse_json_object(orders, "order_json")
    )


def with_order_totals(orders: DataFrame) -> DataFrame:
    """Add `line_count` and `revenue` from `order_json`."""
    amounts = parse_request_lines(parse_json_object(orders, "order_json"), ["amount"])[
        "amount"
    ]
    totals = {"line_count": F.size("_amounts"), "revenue": sum_amounts("_amounts")}
    return orders.withColumn("_amounts", amounts).withColumns(totals).drop("_amounts")
