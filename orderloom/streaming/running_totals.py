"""Merge each micro-batch into stored aggregates exactly once, without reprocessing earlier batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.concurrency import run_concurrently
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.logs import AppendLog
from orderloom.sources.storage import checkpointed


class SeenIds:
    """Deduplicates a stream by logging each record ID with the batch in which it first appeared.

    Duplicates have the same event time, so each batch checks only the IDs logged for the hours it covers, and
    Parquet statistics skip the rest. The list of hours is bounded by the time span, not by the row count.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, key_type: str, time_column: str
    ) -> None:
        self._log = AppendLog(
            spark, path, f"{key} {key_type}, hour bigint, batch_id bigint"
        )
        self._key, self._time = key, time_column

    def admit(
        self,
        batch: DataFrame,
        batch_id: int,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `process_batch` with the distinct records not seen in earlier batches, logging their IDs concurrently.

        A replayed batch yields the same records again.
        """
        hour = F.floor(F.unix_seconds(self._time) / 3600).alias("hour")
        batch_hours = batch.agg(
            F.array_join(F.collect_set(hour.cast("string")), ",")
        ).first()[0]
        seen_ids = self._log.read().filter(
            f"batch_id < {batch_id} AND hour IN ({batch_hours or 'NULL'})"
        )
        new_records = checkpointed(
            batch.distinct().join(seen_ids, self._key, "left_anti")
        )
        new_ids = new_records.select(
            self._key, hour, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        log_ids = partial(self._log.append, new_ids.sortWithinPartitions("hour"))
        run_concurrently(
            batch.sparkSession, log_ids, partial(process_batch, new_records, batch_id)
        )


class RunningTotalsTable:
    """A table with one row per key. Each row records the last batch applied to it, making updates idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: list[str]
    ) -> None:
        self._table = KeyedTable(
            spark, path, f"{schema}, first_batch bigint, last_batch bigint", key
        )
        self._key = key

    def read(self) -> DataFrame:
        return self._table.read().drop("first_batch", "last_batch")

    def compact(self) -> None:
        self._table.compact()

    def with_stored(self, batch_aggregates: DataFrame, batch_id: int) -> DataFrame:
        """Left-join `batch_aggregates` (one row per key) to the existing rows, exposed as a `stored` struct.

        Also adds `is_first`, which is true if the key first appeared in this batch.
        """
        self._table.recover()
        stored = self._table.rows_of(batch_aggregates).select(
            *self._key, F.struct("*").alias("stored")
        )
        is_first = F.ifnull("stored.first_batch", F.lit(batch_id)) == batch_id
        return batch_aggregates.join(stored, self._key, "left").withColumn(
            "is_first", is_first
        )

    def save(self, merged: DataFrame, batch_id: int) -> None:
        """Upsert `with_stored` rows merged with their stored values, skipping keys that this batch already updated."""
        current_batch = F.lit(batch_id).cast("bigint")
        pending = merged.filter(~F.col("stored.last_batch").eqNullSafe(current_batch))
        updates = pending.withColumns(
            {
                "first_batch": F.ifnull("stored.first_batch", current_batch),
                "last_batch": current_batch,
            }
        )
        self._table.upsert(
            checkpointed(updates.select(*StructType.fromDDL(self._table.schema).names))
        )
