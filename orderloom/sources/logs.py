"""Append-only tables for archives and logs of external service calls."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.key_filter import split_by_bloom_filter
from orderloom.sources import storage

# Preserve null fields and microsecond precision, and use UTC regardless of the session time zone.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Commit each task's output as soon as the task finishes, so an interrupted job keeps its completed work.
_COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Without a unique attempt ID, appends share a staging directory and would also commit files left by a killed job.
_JOB_ATTEMPT = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class AppendLog:
    """An append-only table in Parquet or JSON.

    With `keep_partial_work`, an interrupted append keeps the output of its completed tasks. Task retries may then
    write duplicate rows, so readers must deduplicate by key.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    keep_partial_work: bool = False

    def read(self) -> DataFrame:
        """Read the log, or return an empty DataFrame if it does not exist yet."""
        if not storage.exists(self.spark, self.path):
            return storage.create_empty_df(self.spark, self.schema)
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **self._options
        )

    def append(self, df: DataFrame) -> None:
        commit_options = {
            _JOB_ATTEMPT: secrets.randbits(31),
            **(_COMMIT_PER_TASK if self.keep_partial_work else {}),
        }
        df.write.save(
            self.path, self.file_format, "append", **self._options, **commit_options
        )

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not already in the log, using null-safe equality.

        New rows are identified from the key columns alone, so only the few rows that match the Bloom filters of both
        new and existing keys are shuffled. If the log already exists, `df` is scanned three times.
        """
        if not storage.exists(self.spark, self.path):
            self.append(df)
            return
        all_keys = df.select(*key_columns, F.lit(False).alias("_stored")).union(
            self.read().select(*key_columns, F.lit(True))
        )
        key_flags = all_keys.groupBy(*key_columns).agg(
            F.max("_stored").alias("_present"), (~F.min("_stored")).alias("_offered")
        )
        key_hash = F.xxhash64(
            *(
                F.col(name).cast(dtype)
                for name, dtype in all_keys.dtypes
                if name in key_columns
            )
        )
        incoming_keys = storage.materialize_to_parquet(
            key_flags.filter("_offered"), "offered-keys"
        ).withColumn("_digest", key_hash)
        existing_keys = incoming_keys.filter("_present")
        candidates, _ = split_by_bloom_filter(
            df.withColumn("_digest", key_hash),
            incoming_keys.filter("NOT _present"),
            "_digest",
        )
        possible_duplicates, new_rows = split_by_bloom_filter(
            candidates, existing_keys, "_digest"
        )
        join_condition = [
            F.col(f"doubtful.{name}").eqNullSafe(F.col(f"present.{name}"))
            for name in key_columns
        ]
        false_positives = possible_duplicates.alias("doubtful").join(
            existing_keys.alias("present"), join_condition, "left_anti"
        )
        self.append(new_rows.unionByName(false_positives).drop("_digest"))

    @property
    def _options(self) -> dict[str, str]:
        return JSON_OPTIONS if self.file_format == "json" else {}
