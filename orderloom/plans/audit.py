"""Append-only JSON audit logs of all requests and order outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.messages import (
    REPORT_TYPE,
    REQUEST_JSON_TYPE,
    json_struct_with_source,
)
from orderloom.operators.loop import HISTORY_TYPE
from orderloom.operators.relational import keep_greatest
from orderloom.operators.replies import NEWEST_FIRST
from orderloom.sources.logs import AppendLog
from orderloom.sources.storage import join_path

# Re-extracting a document produces a new reply, which is archived alongside the previous record.
_KEY = ("document_id", "reply_id")
_REQUEST_SCHEMA = (
    "document_id string, reply_id bigint, file_name string, received_at timestamp, parsed boolean, "
    f"raw_excerpt string, route string, request {REQUEST_JSON_TYPE}"
)
_OUTCOME_SCHEMA = (
    f"document_id string, reply_id bigint, final_order {REQUEST_JSON_TYPE}, final_report {REPORT_TYPE}, "
    f"final_status string, stop_reason string, history {HISTORY_TYPE}"
)


class AuditArchive:
    """The `requests` and `outcomes` audit logs, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.requests = AppendLog(
            spark, join_path(folder, "requests"), _REQUEST_SCHEMA, "json"
        )
        self.outcomes = AppendLog(
            spark, join_path(folder, "outcomes"), _OUTCOME_SCHEMA, "json"
        )

    def add_requests(self, requests: DataFrame) -> None:
        """Append routed requests that are not yet archived, including those that failed to parse."""
        metadata_columns = (
            "file_name",
            "received_at",
            "parsed",
            "raw_excerpt",
            "route",
        )
        records = requests.select(
            *_KEY,
            *metadata_columns,
            json_struct_with_source("request").alias("request"),
        )
        self.requests.append_missing(records, _KEY)

    def add_outcomes(self, outcomes: DataFrame) -> None:
        """Append outcomes that are not yet archived, skipping orders still waiting for an agent."""
        records = outcomes.filter("stop_reason != 'waiting'").select(
            *_KEY,
            json_struct_with_source("request").alias("final_order"),
            F.col("report").alias("final_report"),
            "final_status",
            "stop_reason",
            "history",
        )
        self.outcomes.append_missing(records, _KEY)

    def overview(self) -> DataFrame:
        """Return one row per archived document, summarizing its latest reply and validation status history."""
        requests = self.requests.read().selectExpr(
            "document_id",
            *NEWEST_FIRST,
            "file_name",
            "request.tipo AS kind",
            "request.cliente_raw AS customer_raw",
            "size(request.righe) AS line_count",
        )
        outcomes = self.outcomes.read().selectExpr(
            "document_id AS _document_id",
            "reply_id AS _reply_id",
            "final_status",
            "size(history) AS history_entries",
            "array_join(history.report.validation_status, ',', 'REFUSED') AS history_statuses",
        )
        join_condition = F.expr("document_id = _document_id AND reply_id <=> _reply_id")
        latest_requests = keep_greatest(requests, ["document_id"], NEWEST_FIRST)
        return latest_requests.join(outcomes, join_condition, "left").drop(
            "_document_id", "_reply_id", *NEWEST_FIRST
        )
