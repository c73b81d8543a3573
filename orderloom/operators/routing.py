"""Routes each document to the ERP, the operator's outbox or manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import TOTAL
from orderloom.operators.loop import summarize_outcomes
from orderloom.vocabulary import (
    HUMAN,
    INFO,
    KINDS,
    ORDER,
    QUOTE,
    UNKNOWN_ROUTE,
    VALID,
    WARNING,
)

MIN_CONFIDENCE = 0.80

TO_ERP = "erp"
TO_OUTBOX = "outbox"
TO_REVIEW = "review"

NO_REASON_GIVEN = "non specificato"

_DISPOSITION_TYPES = {
    "document_id": "string",
    "reply_id": "bigint",
    "previous_reply_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "route": "string",
    "customer_id": "string",
    "line_count": "int",
    "first_status": "string",
    "final_status": "string",
    "attempts": "int",
    "final_total": TOTAL,
    "destination": "string",
    "cause": "string",
    "detail": "string",
}
DISPOSITION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _DISPOSITION_TYPES.items()
)
REVIEW_SCHEMA = "document_id string, file_name string, received_at timestamp, cause string, detail string"


def apply_confidence_threshold(
    kind: Column, confidence: Column, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Return `kind` if `confidence` meets the threshold, otherwise `HUMAN`."""
    return F.when(confidence >= min_confidence, kind).otherwise(HUMAN)


def route_requests(
    requests: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add each request's `route`, and a `gated` flag for those sent to manual review solely due to low confidence."""
    kind = F.col("request.kind")
    base_route = F.when(kind.isin(*KINDS), kind).otherwise(UNKNOWN_ROUTE)
    route = apply_confidence_threshold(
        base_route, F.col("request.confidence"), min_confidence
    )
    return requests.withColumns(
        {"route": route, "gated": (route == HUMAN) & ~kind.eqNullSafe(HUMAN)}
    )


def filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the requests assigned to any of the given routes."""
    return requests.filter(F.col("route").isin(*routes))


def not_superseded(incoming_df: DataFrame, stored_dispositions: DataFrame) -> DataFrame:
    """Drop incoming replies or requests (one per document) that are older than the document's stored disposition.

    Adds `previous_reply_id`, the reply each row supersedes, and `seen`, which is true if its reply is already stored.
    """
    stored_versions = stored_dispositions.selectExpr(
        "document_id", "struct(received_at, reply_id) AS _stored", "previous_reply_id"
    )
    is_seen = F.expr("struct(received_at, reply_id) <=> _stored")
    previous_reply_id = F.when(is_seen, F.col("previous_reply_id")).otherwise(
        F.col("_stored.reply_id")
    )
    return (
        incoming_df.join(stored_versions, "document_id", "left")
        .filter("_stored IS NULL OR struct(received_at, reply_id) >= _stored")
        .withColumns({"previous_reply_id": previous_reply_id, "seen": is_seen})
        .drop("_stored")
    )


def build_dispositions(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build one row per document with its `destination`, plus `cause` and `detail` if it needs manual review.

    Orders also include their correction loop summary. Outcomes retain the request columns, so no join is needed.
    Either input may have a `previous_reply_id`, and a `call_error` if an agent could not be reached.
    """
    optional_cols = {
        "previous_reply_id": F.lit(None).cast("bigint"),
        "call_error": F.lit(None).cast("string"),
    }
    requests, outcomes = (
        df.withColumns(
            {
                name: default
                for name, default in optional_cols.items()
                if name not in df.columns
            }
        )
        for df in (requests, outcomes)
    )
    metadata_cols = ("reply_id", "file_name", "received_at", "route", *optional_cols)
    route = F.col("route")
    status = F.col("final_status")

    def build_review_reason(cause: str, detail: Column) -> Column:
        return F.struct(
            F.lit(cause).alias("cause"), detail.cast("string").alias("detail")
        )

    unavailable_reason = build_review_reason("agent_unavailable", F.col("call_error"))
    non_orders = requests.filter(route != ORDER).select(
        "document_id",
        *metadata_cols,
        F.when(F.isnotnull("call_error"), unavailable_reason)
        .when(~F.col("parsed"), build_review_reason("bad_reply", F.col("raw_excerpt")))
        .when(
            F.col("request.kind") == HUMAN,
            build_review_reason(
                "human", F.ifnull("request.reason", F.lit(NO_REASON_GIVEN))
            ),
        )
        .when(route == HUMAN, build_review_reason("low_confidence", F.lit(None)))
        .when(
            route == UNKNOWN_ROUTE,
            build_review_reason("unknown_kind", F.col("request.kind")),
        )
        .alias("review"),
    )
    orders = summarize_outcomes(outcomes, *metadata_cols).withColumn(
        "review",
        F.when(F.col("stop_reason") == "waiting", unavailable_reason)
        .when(
            status == WARNING, build_review_reason("order_warning", F.col("open_rules"))
        )
        .when(
            status != VALID, build_review_reason("order_invalid", F.col("open_rules"))
        ),
    )
    destination = (
        F.when(route.isin(INFO, QUOTE), TO_OUTBOX)
        .when(status == VALID, TO_ERP)
        .otherwise(TO_REVIEW)
    )
    combined_df = orders.unionByName(non_orders, allowMissingColumns=True)
    return combined_df.select("*", destination.alias("destination"), "review.*").select(
        *_DISPOSITION_TYPES
    )


def review_queue(dispositions: DataFrame) -> DataFrame:
    """Return the rows from `build_dispositions` that need manual review."""
    pending_reviews = dispositions.filter(F.col("destination") == TO_REVIEW)
    return pending_reviews.select(
        "document_id", "file_name", "received_at", "cause", "detail"
    )
