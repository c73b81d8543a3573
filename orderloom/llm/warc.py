"""WARC web archives with indexed random access.

Writes store each record's offset, length, URL and digest in a Parquet index. Reads take any selection of index
rows and fetch only those byte ranges, coalescing nearby records into one request. This avoids full scans and lets
many tasks read one large archive. The folder must be accessible to PyArrow from every executor.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.batches import chunk_slices
from orderloom.llm.warc_records import (
    RESPONSE,
    REVISIT,
    compute_payload_digest,
    read_record,
    write_record,
)
from orderloom.operators.relational import keep_greatest, lookup
from orderloom.sources.storage import join_path, make_folder, materialize_to_parquet

_TASK_BYTES = 128 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _with_revisit_references(pages: DataFrame) -> DataFrame:
    """Add `refers_to`: the highest `page_id` with the same payload, or null if that is the page's own id.

    Duplicates are detected on digests alone. The result is joined back to the payloads by page, so heavily
    duplicated content does not cause skew.
    """
    keyed = pages.withColumn(
        "page", F.struct("page_id", F.unhex(F.sha1("payload")).alias("digest"))
    )
    digests = materialize_to_parquet(keyed.select("page.*"), "warc-digests")
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    revisits = (
        lookup(digests, originals.where("copies > 1"), "digest", "inner")
        .where("NOT page_id <=> refers_to")
        .select(F.struct("page_id", "digest").alias("page"), "refers_to")
    )
    return lookup(
        keyed, materialize_to_parquet(revisits.distinct(), "warc-revisits"), "page"
    ).drop("page")


def _write_archives(
    pages: Iterator[dict], folder_uri: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write the pages to new archives and yield an index row for each page."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    for first_page in pages:
        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with file_system.open_output_stream(
            f"{folder}/{archive}", compression=None, buffer_size=1 << 20
        ) as stream:
            for page in chain([first_page], pages):
                digest = compute_payload_digest(page["payload"])
                length = stream.write(write_record(**page, digest=digest, date=date))
                yield {
                    "archive": archive,
                    "offset": offset,
                    "length": length,
                    "url": page["url"],
                    "payload_digest": digest,
                    "page_id": page["page_id"],
                    "record_type": RESPONSE if page["refers_to"] is None else REVISIT,
                }
                offset += length
                if offset >= archive_bytes:
                    break


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group nearby index rows into single range reads. The input must be sorted by archive and offset."""
    group = []
    for entry in entries:
        if group and (
            entry["archive"] != group[-1]["archive"]
            or not 0
            <= entry["offset"] - group[-1]["offset"] - group[-1]["length"]
            <= max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


class WebArchive:
    """A folder with `.warc.gz` files under `archives` and their Parquet index under `index`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._archives = make_folder(spark, join_path(folder, "archives")).replace(
            "s3a://", "s3://", 1
        )
        self._index = join_path(folder, "index")

    def write(
        self, pages: DataFrame, captured_at: datetime, archive_bytes: int = 1 << 30
    ) -> None:
        """Write one record per row of `pages` (`page_id`, `url`, `html`). A folder can only be written once.

        Among pages with identical payloads, the highest id is stored as a response and the rest as revisits. Null
        html becomes an empty payload, a null id sorts lowest, and a null URL is recorded as `about:blank`. Duplicate
        rows each get a record, extra columns are ignored, and empty input produces an empty index.

        Each task attempt writes its own archives and the index is committed last, so files orphaned by a lost
        executor are never indexed or read.
        """
        folder = self._archives
        date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows].to_pylist()
                for batch in batches
                for rows in chunk_slices(batch["payload"])
            )
            for entries in batched(
                _write_archives(
                    chain.from_iterable(chunks), folder, date, archive_bytes
                ),
                10_000,
            ):
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

        payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
        records = _with_revisit_references(
            pages.select(F.col("page_id").cast("long"), "url", payload)
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Read the index: `archive`, `offset`, `length`, `url`, `payload_digest`, `page_id` and `record_type`."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index
        )

    def records(
        self, index_rows: DataFrame, max_gap: int = 64 << 10, max_read: int = 4 << 20
    ) -> DataFrame:
        """Read the records for `index_rows`, verifying each payload against its digest.

        Records up to `max_gap` bytes apart are fetched together, up to `max_read` bytes at once. A revisit has the
        size and digest of the full payload, and a null `payload`.
        """
        folder_uri = self._archives

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = FileSystem.from_uri(folder_uri)
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            for group in coalesce_ranges(entries, max_gap, max_read):
                start, stop = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                with file_system.open_input_file(
                    f"{folder}/{group[0]['archive']}"
                ) as archive:
                    data = memoryview(archive.read_at(stop - start, start))
                members = (
                    (data[entry["offset"] - start :][: entry["length"]], entry["url"])
                    for entry in group
                )
                records = [
                    read_record(member) | {"url": url} for member, url in members
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        ranges = index_rows.select("archive", "offset", "length", "url")
        # Index rows are much smaller than the records they reference, so Spark would create too few tasks.
        total_bytes = ranges.agg(F.zeroifnull(F.sum("length"))).first()[0]
        num_partitions = max(
            total_bytes // _TASK_BYTES, self._spark.sparkContext.defaultParallelism
        )
        partitioned = ranges.repartition(
            num_partitions, "archive", F.floor(F.col("offset") / max_read)
        )
        return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, index_rows: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `html` for `index_rows`, reading each distinct payload only once."""
        responses = self.index().where(F.col("record_type") == RESPONSE)
        matching_responses = responses.join(
            index_rows.select("payload_digest").distinct(), "payload_digest", "semi"
        )
        payloads = self.records(keep_greatest(matching_responses, ["payload_digest"]))
        html_by_digest = payloads.select(
            "payload_digest", F.col("payload").cast("string").alias("html")
        )
        requested_pages = index_rows.select("page_id", "url", "payload_digest")
        return lookup(requested_pages, html_by_digest, "payload_digest").drop(
            "payload_digest"
        )
