"""Ingests agent replies or inbox documents and writes the ERP export, the operator's outbox and the review queue."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.messages import LINE_COLUMNS
from orderloom.operators import document_requests, erp, notices, replies, routing
from orderloom.operators.loop import MAX_ATTEMPTS, Validator, run_correction_loop
from orderloom.operators.master_data import with_masters
from orderloom.operators.validation import STANDARD_RULES
from orderloom.plans.audit import AuditArchive
from orderloom.plans.erp_export import ErpExport
from orderloom.plans.inputs import IndexedMasters, Masters, load_masters, read_input
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import EXTRACTION_REPLIES, INBOX
from orderloom.sources.storage import (
    PARQUET_CODEC,
    checkpointed,
    join_path,
    list_names,
    materialize_to_parquet,
    write_marker,
)
from orderloom.vocabulary import ORDER

_DOCUMENT_KEY = ["document_id"]


class IntakeOutputs:
    """All intake outputs, stored under one root folder."""

    def __init__(
        self, spark: SparkSession, folder: str, erp_file_per_order: bool = False
    ) -> None:
        self.spark = spark
        self.erp = ErpExport(spark, join_path(folder, "erp"), erp_file_per_order)
        self.audit = AuditArchive(spark, join_path(folder, "audit"))
        self.outbox = KeyedTable(
            spark, join_path(folder, "outbox"), notices.OUTBOX_SCHEMA, _DOCUMENT_KEY
        )
        self.review_queue = KeyedTable(
            spark,
            join_path(folder, "review_queue"),
            routing.REVIEW_SCHEMA,
            _DOCUMENT_KEY,
        )
        self.documents = KeyedTable(
            spark,
            join_path(folder, "documents"),
            routing.DISPOSITION_SCHEMA,
            _DOCUMENT_KEY,
        )
        self._finished_runs = join_path(folder, "runs")

    def not_superseded(self, incoming: DataFrame) -> DataFrame:
        """Filter out replies or documents that are older than the version already published.

        Rows with the same version are kept so that rerunning an interrupted batch completes it.
        """
        self.documents.recover()
        return routing.not_superseded(incoming, self.documents.rows_of(incoming)).drop(
            "seen"
        )

    def publish(
        self, requests: DataFrame, outcomes: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Write all outputs for materialized requests that passed `not_superseded`, and return the stored outcomes.

        New document versions are recorded before any downstream action, so a stale reply cannot be accepted after
        an interruption. Writes are idempotent: each output either replaces a document's rows or skips a document
        it already contains, so a retry leaves every document in its destination exactly once.
        """

        def persist_outcomes_and_dispositions() -> tuple[DataFrame, DataFrame]:
            materialized_outcomes = materialize_to_parquet(
                outcomes, "outcomes", PARQUET_CODEC
            )
            new_dispositions = checkpointed(
                routing.build_dispositions(requests, materialized_outcomes)
            )
            self.documents.upsert(new_dispositions)
            return materialized_outcomes, new_dispositions

        (stored_outcomes, dispositions), draft_notices, _ = run_concurrently(
            self.spark,
            persist_outcomes_and_dispositions,
            lambda: checkpointed(notices.notices(requests)),
            lambda: self.audit.add_requests(requests),
        )
        run_number = len(list_names(self.spark, self._finished_runs)) + 1
        run_dispositions = dispositions.withColumn("run_number", F.lit(run_number))
        run_concurrently(
            self.spark,
            lambda: self.erp.deliver(
                erp.build_erp_lines(stored_outcomes, run_time), run_dispositions
            ),
            lambda: self.outbox.upsert(draft_notices, keys=dispositions),
            lambda: self.review_queue.upsert(
                routing.review_queue(dispositions), keys=dispositions
            ),
            lambda: self.audit.add_outcomes(stored_outcomes),
        )
        write_marker(self.spark, join_path(self._finished_runs, f"{run_number:06d}"))
        return stored_outcomes


def read_requests(
    extraction_replies: DataFrame, line_columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Parse and route the latest reply for each document."""
    return routing.route_requests(
        replies.parse_requests(
            replies.get_latest_replies(extraction_replies), line_columns
        )
    )


def process_orders(
    requests: DataFrame,
    masters: Masters | IndexedMasters,
    validator: Validator = STANDARD_RULES,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Match the orders in materialized `requests` to master data, then validate and correct them."""
    orders = with_masters(
        routing.filter_by_route(requests, ORDER), masters.customers, masters.products
    )
    return run_correction_loop(orders, validator, max_attempts=max_attempts)


def ingest_replies(
    batch: DataFrame, masters: Masters, outputs: IntakeOutputs, run_time: datetime
) -> None:
    """Process and publish a batch of raw extraction replies. Stale replies are dropped before parsing."""
    current_replies = outputs.not_superseded(replies.get_latest_replies(batch))
    parsed = routing.route_requests(replies.parse_requests(current_replies))
    requests, indexed_masters = run_concurrently(
        outputs.spark,
        lambda: materialize_to_parquet(parsed, "requests", PARQUET_CODEC),
        masters.indexed,
    )
    outputs.publish(requests, process_orders(requests, indexed_masters), run_time)


def ingest_texts(
    texts: DataFrame,
    masters: Masters,
    outputs: IntakeOutputs,
    run_time: datetime,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Process and publish documents parsed by `document_requests`, and return the stored order outcomes."""

    def build_priced_requests() -> DataFrame:
        current_texts = outputs.not_superseded(
            materialize_to_parquet(texts, "texts").withColumn(
                "reply_id", F.lit(None).cast("bigint")
            )
        )
        return materialize_to_parquet(
            document_requests.to_requests(current_texts, masters.products, lexicon),
            "requests",
        )

    requests, indexed_masters = run_concurrently(
        outputs.spark, build_priced_requests, masters.indexed
    )
    return outputs.publish(
        requests,
        run_correction_loop(
            indexed_masters.customers.match(routing.filter_by_route(requests, ORDER))
        ),
        run_time,
    )


def run_reply_intake(
    spark: SparkSession,
    replies_location: str,
    masters_location: str,
    output_folder: str,
    run_time: datetime,
    erp_file_per_order: bool = False,
) -> IntakeOutputs:
    """Run intake on raw extraction replies. An invalid reply never fails the run."""
    outputs = IntakeOutputs(spark, output_folder, erp_file_per_order)
    batch = read_input(spark, replies_location, EXTRACTION_REPLIES)
    ingest_replies(batch, load_masters(spark, masters_location), outputs, run_time)
    return outputs


def run_document_intake(
    spark: SparkSession,
    inbox_location: str,
    masters_location: str,
    output_folder: str,
    run_time: datetime,
    erp_file_per_order: bool = False,
) -> IntakeOutputs:
    """Run intake on inbox documents using only their text layer, without a hosted model."""
    outputs = IntakeOutputs(spark, output_folder, erp_file_per_order)
    texts = document_requests.parse_documents(read_input(spark, inbox_location, INBOX))
    ingest_texts(texts, load_masters(spark, masters_location), outputs, run_time)
    return outputs
