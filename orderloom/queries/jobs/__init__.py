"""Queries that run an intake job and return its written output."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators import erp, loop, notices, routing
from orderloom.plans import intake
from orderloom.plans.audit import AuditArchive
from orderloom.plans.dispatch import DRY_RUN, dispatch_notices
from orderloom.plans.end_to_end import run_documents_to_dashboard, run_end_to_end
from orderloom.plans.erp_export import ErpExport
from orderloom.plans.silver_landing import SilverTables, run_silver_landing
from orderloom.queries.inputs import RUN_TIME, Inputs
from orderloom.sources.documents import read_documents
from orderloom.sources.schemas import EXTRACTION_REPLIES
from orderloom.sources.storage import checkpointed, create_scratch_folder


def _copy_silver_tables(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "silver")
    SilverTables(spark, folder).adopt(data_dir)
    return folder


def order_intake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full intake on agent replies and return each document's route, statuses and destination."""
    outputs = intake.run_reply_intake(
        spark, data_dir, data_dir, create_scratch_folder(spark, "intake"), RUN_TIME
    )
    return outputs.documents.read().select(
        "document_id",
        "file_name",
        "route",
        "customer_id",
        "first_status",
        "final_status",
        "attempts",
        "destination",
    )


def document_intake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full inbox intake without a model and return each document's route, statuses and destination."""
    outputs = intake.run_document_intake(
        spark, data_dir, data_dir, create_scratch_folder(spark, "intake"), RUN_TIME
    )
    outcome_cols = (
        "customer_id",
        "line_count",
        "first_status",
        "final_status",
        "final_total",
    )
    return outputs.documents.read().select(
        "document_id", "route", *outcome_cols, "destination"
    )


def erp_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders with a valid final status as ERP import files and return the exported lines."""
    export = ErpExport(spark, create_scratch_folder(spark, "erp"))
    export.deliver(
        erp.build_erp_lines(
            loop.run_correction_loop(Inputs(spark, data_dir).orders_with_masters),
            RUN_TIME,
        )
    )
    return export.exported_lines()


def erp_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ERP export with one file per order and read back each file's name and text."""
    export = ErpExport(spark, create_scratch_folder(spark, "erp"), file_per_order=True)
    export.deliver(
        erp.build_erp_lines(
            loop.run_correction_loop(Inputs(spark, data_dir).orders_with_masters),
            RUN_TIME,
        )
    )
    return read_documents(spark, export.files_folder(), "*.csv").selectExpr(
        "file_name", "string(content) AS text"
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the queue of documents that need manual review, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    requests = checkpointed(inputs.requests)
    dispositions = routing.build_dispositions(
        requests, intake.process_orders(requests, inputs.masters)
    )
    queue = intake.IntakeOutputs(
        spark, create_scratch_folder(spark, "intake")
    ).review_queue
    queue.upsert(checkpointed(routing.review_queue(dispositions)), keys=requests)
    return queue.read()


def operator_notice_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outbox, dispatch it with a dry-run sender and return each message's outcome."""
    folder = create_scratch_folder(spark, "intake")
    outbox = intake.IntakeOutputs(spark, folder).outbox
    outbox.upsert(checkpointed(notices.notices(Inputs(spark, data_dir).requests)))
    log = dispatch_notices(spark, folder, DRY_RUN)
    return log.results().select(
        "document_id",
        "kind",
        "recipient",
        "subject",
        "customer",
        "source",
        "total",
        "outcome",
    )


def intake_audit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all requests and outcomes as JSON and return one row per document from the archives."""
    inputs = Inputs(spark, data_dir)
    requests = checkpointed(inputs.requests)
    archive = AuditArchive(spark, create_scratch_folder(spark, "audit"))
    run_concurrently(
        spark,
        lambda: archive.add_requests(requests),
        lambda: archive.add_outcomes(intake.process_orders(requests, inputs.masters)),
    )
    return archive.overview()


def silver_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orders from agent replies into a copy of Silver and return the landed rows."""
    folder = _copy_silver_tables(spark, data_dir)
    return SilverTables(spark, folder).overview(
        run_silver_landing(spark, data_dir, data_dir, folder, RUN_TIME)
    )


def replies_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on a copy of Silver and return dashboard metrics by month, origin and status."""
    silver_folder = _copy_silver_tables(spark, data_dir)
    gold_folder = create_scratch_folder(spark, "gold")
    return run_end_to_end(
        spark, data_dir, data_dir, silver_folder, gold_folder, RUN_TIME
    )


def documents_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process documents and letters end to end on a copy of Silver and return metrics by month and origin."""
    folders = (
        create_scratch_folder(spark, "intake"),
        _copy_silver_tables(spark, data_dir),
        create_scratch_folder(spark, "gold"),
    )
    return run_documents_to_dashboard(
        spark, data_dir, data_dir, *folders, DRY_RUN, RUN_TIME
    )


def intake_change_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest replies out of order (odd ids, even ids, then all) and return the exported, amended or withdrawn orders."""
    inputs = Inputs(spark, data_dir)
    outputs = intake.IntakeOutputs(spark, create_scratch_folder(spark, "intake"))
    replies = inputs.table(EXTRACTION_REPLIES)
    masters = inputs.masters.checkpointed()
    for batch in (
        replies.filter("reply_id % 2 != 0"),
        replies.filter("reply_id % 2 = 0"),
        replies,
    ):
        intake.ingest_replies(batch, masters, outputs, RUN_TIME)
    return outputs.erp.changes()
