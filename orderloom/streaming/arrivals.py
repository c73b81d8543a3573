"""File source and query runner shared by all streaming jobs."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.concurrency import run_concurrently
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.storage import join_path, make_folder

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class LandingZone:
    """A folder for incoming Parquet files, with one subfolder per input table."""

    spark: SparkSession
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        path = join_path(self.folder, name)
        make_folder(self.spark, path)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def add(self, name: str, df: DataFrame, rows_per_file: int = 0) -> None:
        """Append rows to an input table. `rows_per_file=0` writes one file per task."""
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            join_path(self.folder, name)
        )


def backfill(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, batches: int
) -> LandingZone:
    """Write full tables to a new landing zone, sized so that a stream reads them in about `batches` micro-batches."""

    def write_table(name: str) -> int:
        LandingZone(spark, folder).add(
            name, tables[name], math.ceil(tables[name].count() / batches)
        )
        return len(
            spark.read.schema(SCHEMAS[name])
            .parquet(join_path(folder, name))
            .inputFiles()
        )

    file_counts = run_concurrently(
        spark, *(lambda name=name: write_table(name) for name in tables)
    )
    return LandingZone(spark, folder, max(1, math.ceil(max(file_counts) / batches)))


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to `process_batch`, checkpointing under the job's `folder`.

    With a trigger `interval` such as "1 minute", the query runs until stopped; otherwise it processes the available
    data and terminates. An interrupted micro-batch is replayed on restart, so `process_batch` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", join_path(folder, "progress")).start()
