"""Deduplicate incoming documents by content hash, so that a resent file is not extracted and paid for twice."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.concurrency import run_concurrently
from orderloom.operators.contents import (
    REGISTRY_SCHEMA,
    build_content_registry,
    with_fingerprint,
)
from orderloom.operators.document_text import deduplicate_documents
from orderloom.operators.relational import lookup
from orderloom.sources.schemas import INBOX
from orderloom.sources.storage import checkpointed, join_path
from orderloom.sources.tables import SEGMENT, FolderTables
from orderloom.streaming.arrivals import LandingZone, start
from orderloom.streaming.running_totals import RunningTotalsTable, SeenIds


class InboxResendStream:
    """Maintains `register`, a registry with one row per content hash, and an inbox table deduplicated by content.

    Point intake at this job's folder to read the deduplicated inbox.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.documents = SeenIds(
            spark,
            join_path(folder, "documents"),
            "document_id",
            "string",
            "received_at",
        )
        self.register = RunningTotalsTable(
            spark, join_path(folder, "register"), REGISTRY_SCHEMA, ["content_sha256"]
        )

    def start(
        self, landing_zone: LandingZone, interval: str | None = None
    ) -> StreamingQuery:
        return start(landing_zone.stream(INBOX), self.apply, self.folder, interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's new documents into the registry, and write those with unseen content to the inbox table."""
        fingerprints = with_fingerprint(batch).select(
            "content_sha256", "size_bytes", "received_at", "document_id"
        )
        self.documents.admit(fingerprints, batch_id, partial(self._add, batch))

    def _add(self, batch: DataFrame, fingerprints: DataFrame, batch_id: int) -> None:
        entries = checkpointed(
            self.register.with_stored(build_content_registry(fingerprints), batch_id)
        )
        first_seen = F.least(
            F.struct("first_received_at", "first_document_id"),
            F.when(
                F.isnotnull("stored"),
                F.struct("stored.first_received_at", "stored.first_document_id"),
            ),
        )
        merged_columns = {
            "first_received_at": first_seen["first_received_at"],
            "first_document_id": first_seen["first_document_id"],
            "last_received_at": F.greatest(
                "last_received_at", "stored.last_received_at"
            ),
            "resend_count": F.col("resend_count")
            + F.zeroifnull(F.col("stored.resend_count") + 1),
        }
        run_concurrently(
            self.spark,
            lambda: self.register.save(entries.withColumns(merged_columns), batch_id),
            lambda: self._pass_on(batch, entries.filter("is_first"), batch_id),
        )

    def _pass_on(self, batch: DataFrame, entries: DataFrame, batch_id: int) -> None:
        """Write the first document for each new content hash to the inbox table.

        Documents are selected by fingerprint. Each batch overwrites its own partition, so replays are idempotent.
        """
        first_documents = entries.select(
            F.col("first_document_id").alias("document_id"), "content_sha256"
        )
        partition_path = join_path(
            FolderTables(self.spark, self.folder).path(INBOX), f"{SEGMENT}=b{batch_id}"
        )
        deduplicate_documents(
            lookup(batch, first_documents, "document_id", "inner")
        ).write.mode("overwrite").parquet(partition_path)
