"""Queries that run a streaming job over full tables in several micro-batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries.inputs import RUN_TIME, Inputs
from orderloom.sources import schemas
from orderloom.sources.storage import create_scratch_folder
from orderloom.streaming.arrivals import LandingZone, backfill
from orderloom.streaming.document_facts import DocumentFactStream
from orderloom.streaming.inbox_resends import InboxResendStream
from orderloom.streaming.loop_state import LoopStateStream
from orderloom.streaming.order_intake import OrderIntakeStream
from orderloom.streaming.token_spend import TokenSpendStream
from orderloom.streaming.turnaround import TurnaroundStream

BATCHES = 3


def _backfill_arrivals(
    spark: SparkSession, data_dir: str, *table_names: str
) -> LandingZone:
    tables = {name: Inputs(spark, data_dir).table(name) for name in table_names}
    return backfill(spark, tables, create_scratch_folder(spark, "arrivals"), BATCHES)


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's outcome based on its latest reply."""
    job = OrderIntakeStream(
        spark,
        create_scratch_folder(spark, "order-intake"),
        Inputs(spark, data_dir).masters,
    )
    job.start(
        _backfill_arrivals(spark, data_dir, schemas.EXTRACTION_REPLIES)
    ).awaitTermination()
    return job.outcomes.read().select(
        "document_id",
        "reply_id",
        "route",
        "customer_id",
        "first_status",
        "final_status",
        "attempts",
        "destination",
    )


def stream_document_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document fact rows, updated incrementally from both Silver streams."""
    job = DocumentFactStream(
        spark,
        create_scratch_folder(spark, "document-facts"),
        Inputs(spark, data_dir).masters,
        RUN_TIME,
    )
    job.start(
        _backfill_arrivals(spark, data_dir, *schemas.SILVER_TABLES)
    ).awaitTermination()
    return job.lines.read()


def stream_token_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls, tokens and cost by hour and agent."""
    job = TokenSpendStream(spark, create_scratch_folder(spark, "token-spend"))
    job.start(
        _backfill_arrivals(spark, data_dir, schemas.TOKEN_USAGE)
    ).awaitTermination()
    return job.hourly.read()


def stream_inbox_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by content and count how often each was resent."""
    job = InboxResendStream(spark, create_scratch_folder(spark, "inbox-resends"))
    job.start(_backfill_arrivals(spark, data_dir, schemas.INBOX)).awaitTermination()
    return job.register.read()


def stream_correction_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rejection to its correction result, or flag it as overdue after an hour."""
    job = TurnaroundStream(spark, create_scratch_folder(spark, "turnaround"))
    job.start(
        _backfill_arrivals(spark, data_dir, *schemas.SILVER_TABLES)
    ).awaitTermination()
    return job.pairs.read()


def stream_loop_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's correction loop state and pending agent call."""
    job = LoopStateStream(spark, create_scratch_folder(spark, "loop-state"))
    job.start(
        _backfill_arrivals(spark, data_dir, schemas.REVIEW_REPLIES)
    ).awaitTermination()
    return job.loops()
