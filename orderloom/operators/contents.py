"""Fingerprint documents by content hash to detect resent files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.relational import lookup
from orderloom.sources.storage import checkpointed

REGISTRY_SCHEMA = (
    "content_sha256 string, size_bytes bigint, first_document_id string, first_received_at timestamp, "
    "last_received_at timestamp, resend_count bigint"
)


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add `size_bytes` and `content_sha256`, dropping documents with null or empty content."""
    fingerprint = {
        "size_bytes": F.length("content").cast("bigint"),
        "content_sha256": F.sha2("content", 256),
    }
    return documents.filter(F.length("content") > 0).withColumns(fingerprint)


def content_inventory(documents: DataFrame) -> DataFrame:
    """Return each document's fingerprint and how many documents share it. Content is read once and not shuffled."""
    fingerprints = checkpointed(
        with_fingerprint(documents.select("document_id", "file_name", "content")).drop(
            "content"
        )
    )
    counts = fingerprints.groupBy("content_sha256").agg(
        F.count("*").alias("same_content_count")
    )
    return lookup(fingerprints, counts, "content_sha256")


def build_content_registry(arrivals: DataFrame) -> DataFrame:
    """Aggregate fingerprinted arrivals by content hash: first document, first and last receipt, and resend count."""
    return (
        arrivals.select("content_sha256", "size_bytes", "received_at", "document_id")
        .distinct()
        .groupBy("content_sha256", "size_bytes")
        .agg(
            F.min(F.struct("received_at", "document_id"))["document_id"].alias(
                "first_document_id"
            ),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.count("*") - 1).alias("resend_count"),
        )
    )
