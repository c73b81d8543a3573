"""Parses raw agent replies into typed requests, reports and corrections.

A model may wrap its JSON in a code fence, truncate it or answer in prose. Malformed replies never fail a job:
each stage has a fallback that routes the document to manual review.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import let
from orderloom.functions.json_text import json_field, parse_json_object, unfence
from orderloom.functions.messages import (
    LINE_COLUMNS,
    REPORT_TYPE,
    parse_request_variant,
)
from orderloom.operators.relational import (
    keep_greatest,
    with_column_computed_once,
    posexplode_once,
)
from orderloom.vocabulary import CORRECTION_STAGE, HUMAN, INVALID, VALIDATION_STAGE

EXCERPT_LENGTH = 300
NEWEST_FIRST = ("received_at", "reply_id")


def _body_or_default(body: Column, **defaults: Column) -> Column:
    """Return the reply's JSON object, or an object built from `defaults` if it is null."""
    return F.ifnull(
        body,
        F.to_variant_object(
            F.struct(*(value.alias(key) for key, value in defaults.items()))
        ),
    )


def _unreadable_reply_message(text: Column) -> Column:
    return F.concat(F.lit("Unreadable reply: "), text.substr(1, EXCERPT_LENGTH))


def as_report(text: Column, body: Column) -> Column:
    """Parse a validation report from a cleaned reply's JSON `body`. An unparseable reply marks the order invalid."""
    return _body_or_default(
        body,
        validation_status=F.lit(INVALID),
        errors=F.array(_unreadable_reply_message(text)),
    ).try_cast(REPORT_TYPE)


def as_correction(text: Column, body: Column) -> Column:
    """Parse a correction from a cleaned reply's JSON `body`. The order is correctable only if `correggibile` is `true`.

    The `request` field is null when the current order should be left unchanged.
    """
    is_correctable = F.to_json(json_field(body, "correggibile", "variant")).eqNullSafe(
        "true"
    )
    has_order = json_field(body, "ordine_corretto", "struct<tipo string>").isNotNull()
    corrected_order = let(
        json_field(body, "ordine_corretto", "variant"),
        lambda variant: parse_request_variant(variant),
    )
    return F.struct(
        is_correctable.alias("correctable"),
        F.when(is_correctable & has_order, corrected_order).alias("request"),
        F.ifnull(
            json_field(body, "correzioni_applicate", "array<string>"), F.array()
        ).alias("changes"),
        F.lit(None).cast("int").alias("lines_changed"),
        F.lit(None).cast("string").alias("blockers"),
        F.when(body.isNull(), _unreadable_reply_message(text))
        .otherwise(json_field(body, "motivo_non_correggibile"))
        .alias("reason"),
    )


def _with_body(replies: DataFrame) -> DataFrame:
    """Clean `reply` and add its JSON `body`, a `parsed` flag, and a `raw_excerpt` for replies that fail to parse."""
    cleaned_df = replies.withColumn("reply", unfence(F.col("reply")))
    return with_column_computed_once(
        cleaned_df, "body", parse_json_object(cleaned_df, "reply")
    ).selectExpr(
        "*",
        "body IS NOT NULL AS parsed",
        f"if(body IS NULL, left(reply, {EXCERPT_LENGTH}), NULL) AS raw_excerpt",
    )


def get_latest_replies(extraction_replies: DataFrame) -> DataFrame:
    """Return the latest reply for each document."""
    return keep_greatest(extraction_replies, ["document_id"], NEWEST_FIRST)


def parse_requests(
    replies: DataFrame, line_columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Replace `reply` with `parsed`, `raw_excerpt` and `request`. Unparseable replies are marked for manual review."""
    parsed_df = _with_body(replies).withColumn(
        "body", _body_or_default(F.col("body"), tipo=F.lit(HUMAN), confidenza=F.lit(0))
    )
    return parsed_df.withColumn(
        "request", parse_request_variant("body", line_columns)
    ).drop("reply", "body")


def request_headers(requests: DataFrame) -> DataFrame:
    """Flatten parsed requests into header rows, replacing the lines with a line count."""
    return requests.selectExpr(
        "document_id",
        "reply_id",
        "file_name",
        "received_at",
        "parsed",
        "request.* EXCEPT (source, lines)",
        "size(request.lines) AS line_count",
        "raw_excerpt",
    )


def explode_request_lines(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode requests into one row per line, numbered from 1, keeping `document_id` and `passthrough_cols`."""
    lines = posexplode_once(
        requests.select("document_id", *passthrough_cols, "request.lines"),
        "lines",
        "line",
    )
    return lines.selectExpr(
        "document_id", *passthrough_cols, "position + 1 AS line_number", "line.*"
    )


def summarize_review_replies(review_replies: DataFrame) -> DataFrame:
    """Summarize the latest reply for each validation and correction call."""
    call_keys = ["document_id", "stage", "attempt"]

    def parse_latest_replies(stage: str) -> DataFrame:
        return _with_body(
            keep_greatest(
                review_replies.filter(F.col("stage") == stage), call_keys, NEWEST_FIRST
            )
        )

    reply_cols = F.col("reply"), F.col("body")
    reports = (
        parse_latest_replies(VALIDATION_STAGE)
        .withColumn("report", as_report(*reply_cols))
        .selectExpr(
            *call_keys,
            "parsed",
            "report.validation_status",
            "report.customer_validation.matched_customer_id",
            "zeroifnull(array_size(report.errors)) AS error_count",
            "zeroifnull(array_size(report.warnings)) AS warning_count",
            "raw_excerpt",
        )
    )
    corrections = (
        parse_latest_replies(CORRECTION_STAGE)
        .withColumn("correction", as_correction(*reply_cols))
        .selectExpr(
            *call_keys,
            "parsed",
            "correction.correctable",
            "size(correction.changes) AS change_count",
            "correction.request IS NOT NULL AS replaces_order",
            "raw_excerpt",
        )
    )
    combined_df = reports.unionByName(corrections, allowMissingColumns=True)
    return combined_df.selectExpr("* EXCEPT (raw_excerpt)", "raw_excerpt")
