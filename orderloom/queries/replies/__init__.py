"""Queries over raw agent replies, before orders are validated against master data."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import intake_reports, loop, notices, recorded_agents, replies
from orderloom.operators.routing import filter_by_route
from orderloom.queries.inputs import Inputs
from orderloom.sources.bronze import BronzeFolder
from orderloom.sources.schemas import EXTRACTION_REPLIES, REVIEW_REPLIES
from orderloom.sources.storage import create_scratch_folder
from orderloom.vocabulary import INFO, QUOTE


def parse_extraction_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip replies through Bronze files and parse each document's latest reply into a typed request."""
    bronze = BronzeFolder(spark, create_scratch_folder(spark, "bronze"))
    bronze.land_replies(Inputs(spark, data_dir).table(EXTRACTION_REPLIES))
    latest_replies = replies.get_latest_replies(bronze.read_replies())
    return replies.request_headers(
        replies.parse_requests(latest_replies, line_columns=())
    )


def request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all requests into typed lines with their positions."""
    return replies.explode_request_lines(Inputs(spark, data_dir).requests)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's route. Low-confidence extractions go to manual review."""
    requests = Inputs(spark, data_dir).request_headers
    return requests.select(
        "document_id",
        "file_name",
        "request.kind",
        "request.confidence",
        "route",
        "gated",
    )


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the computed and declared totals of each order and quote."""
    return intake_reports.reconcile_request_totals(Inputs(spark, data_dir).requests)


def unmatched_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand for products that are not in the catalog."""
    return intake_reports.summarize_unmatched_demand(Inputs(spark, data_dir).requests)


def _render_drafts(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    requests = filter_by_route(Inputs(spark, data_dir).requests, route)
    return notices.notices(requests).select("document_id", "subject", "body_html")


def render_info_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the draft answer sent to the operator for each information request."""
    return _render_drafts(spark, data_dir, INFO)


def render_quote_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the draft price table sent to the operator for each quote request."""
    return _render_drafts(spark, data_dir, QUOTE)


def parse_review_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest validation and correction agent replies for each document and attempt."""
    return replies.summarize_review_replies(
        Inputs(spark, data_dir).table(REVIEW_REPLIES)
    )


def replay_recorded_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay validation and correction from the hosted agents' recorded replies and return each order's outcome."""
    replies_by_document = (
        Inputs(spark, data_dir).table(REVIEW_REPLIES).groupBy("document_id")
    )
    latest_replies = replies_by_document.agg(*recorded_agents.latest_reply_aggregates())
    started_loops = recorded_agents.replay_correction_loop(latest_replies).dropna(
        subset="report"
    )
    summaries = loop.summarize_outcomes(started_loops)
    return summaries.select(
        "document_id",
        "first_status",
        "final_status",
        "attempts",
        "change_count",
        "stop_reason",
    )
