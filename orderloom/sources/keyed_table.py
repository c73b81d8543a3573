"""Upserts into a plain Parquet table using dynamic partition overwrite.

Every write sorts and range-partitions its rows by key into *segments* of Spark's advisory partition size. An upsert
scans only the key column to find the segments that contain a replaced key and rewrites just those: few if the keys
are clustered, and at worst one per key. Any Parquet reader can read the result.

Overwrites are not atomic, so new data is staged first. An interrupted run leaves the staged data in place,
and `recover` completes the write. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderloom.sources import storage
from orderloom.sources.storage import join_path
from orderloom.sources.tables import SEGMENT

# Spark's partition overwrite modes: dynamic replaces only partitions that receive rows, static the whole table.
_DYNAMIC_OVERWRITE = "dynamic"
_STATIC_OVERWRITE = "static"

_READY = "_READY"
_APPLIED = "_APPLIED"
_EMPTIED = "_emptied"
_ALL_ROWS_PREDICATE = "true"


def with_partition_columns(
    df: DataFrame, partition_exprs: Mapping[str, str]
) -> DataFrame:
    """Add the coarse partition columns of a `KeyedTable`, computed from their SQL expressions."""
    return df.withColumns(
        {name: F.expr(expr).cast("string") for name, expr in partition_exprs.items()}
    )


def assign_range_segments(
    df: DataFrame, partition_cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by key and add a `segment` column. The segment count scales with data size; `df` is read twice."""
    segment = F.concat(F.lit(f"s{uuid.uuid4().hex[:12]}-"), F.spark_partition_id())
    return df.repartitionByRange(*partition_cols, *key_cols).withColumn(
        SEGMENT, segment
    )


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that supports upserts by key. A key may have any number of rows.

    `partitions` maps coarse partition column names to SQL expressions, which must return non-null values
    containing only letters, digits and hyphens.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partitions: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def read(self, within: str = _ALL_ROWS_PREDICATE) -> DataFrame:
        """Read the table, which is empty before the first write. `within` is a predicate on the coarse partitions."""
        if not self.exists():
            return storage.create_empty_df(self.spark, self.schema)
        return self._scan(self.path).filter(within).drop(*self._layout)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`. Spark broadcasts small key sets, which avoids shuffling the table."""
        if not self.exists():
            return self.read()
        return self._scan_keys(keys.select(*self.key).distinct()).drop(*self._layout)

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        within: str = _ALL_ROWS_PREDICATE,
    ) -> None:
        """Delete the existing rows matching `keys` (by default the keys of `df`) and insert `df`.

        Both inputs are read several times, so materialize them first if they are expensive to compute. If the keys
        can only occur in certain coarse partitions, pass `within` to prune the others. Upserts are idempotent.
        """
        if storage.has_files(self.spark, self.path, "*.parquet"):
            raise ValueError(
                f"{self.path} is not partitioned by {self._layout}; upsert its rows into a new table"
            )
        self.recover()
        keys = (df if keys is None else keys).select(*self.key)
        affected_partitions = self._partitions_holding(keys, within)
        if affected_partitions:
            retained_rows = (
                self._scan(self.path, affected_partitions)
                .join(keys, list(self.key), "left_anti")
                .hint("rebalance", *self._layout)
            )
            self._stage_and_apply(
                retained_rows.unionByName(self._segmented(df)),
                _DYNAMIC_OVERWRITE,
                replaced=affected_partitions,
            )
        else:
            self._overwrite(self._segmented(df), _DYNAMIC_OVERWRITE)

    def compact(self) -> None:
        """Compact the table into a few non-overlapping segments. Run periodically after many upserts."""
        self.recover()
        self._stage_and_apply(self._segmented(self.read()), _STATIC_OVERWRITE)

    def recover(self) -> None:
        """Complete any write that was interrupted after its data was staged."""
        for mode in (_STATIC_OVERWRITE, _DYNAMIC_OVERWRITE):
            for name in storage.list_names(self.spark, self._staging(mode)):
                staging_path = join_path(self._staging(mode), name)
                ready_marker = join_path(staging_path, _READY)
                applied_marker = join_path(staging_path, _APPLIED)
                if storage.exists(self.spark, ready_marker) and not storage.exists(
                    self.spark, applied_marker
                ):
                    self._apply(staging_path, mode)
                    storage.write_marker(self.spark, applied_marker)

    @property
    def _layout(self) -> list[str]:
        return [*self.partitions, SEGMENT]

    def _segmented(self, df: DataFrame) -> DataFrame:
        return assign_range_segments(
            with_partition_columns(df, self.partitions), list(self.partitions), self.key
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.sortWithinPartitions(*self._layout, *self.key).write.partitionBy(
            *self._layout
        )
        return writer.option("compression", storage.PARQUET_CODEC)

    def _scan(self, folder: str, partitions: Sequence[str] = ()) -> DataFrame:
        schema = ", ".join([self.schema, *(f"{name} string" for name in self._layout)])
        paths = [join_path(folder, partition) for partition in partitions] or [folder]
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)

    def _scan_keys(
        self, keys: DataFrame, within: str = _ALL_ROWS_PREDICATE
    ) -> DataFrame:
        existing_rows = self._scan(self.path).filter(within)
        leading_key = self.key[0]
        if isinstance(keys.schema[leading_key].dataType, StringType):
            # When ids increase over time, the range filter skips most files using Parquet min/max statistics.
            existing_rows = existing_rows.filter(
                F.col(leading_key).between(
                    *keys.agg(F.min(leading_key), F.max(leading_key)).first()
                )
            )
        return existing_rows.join(keys, list(self.key), "left_semi")

    def _partitions_holding(self, keys: DataFrame, within: str) -> list[str]:
        """Collect the paths of the segments containing `keys`. Spark's commit holds these on the driver anyway."""
        if not self.exists():
            return []
        affected_partitions = (
            self._scan_keys(keys, within).select(*self._layout).distinct()
        )
        return [
            "/".join(f"{name}={row[name]}" for name in self._layout)
            for row in affected_partitions.collect()
        ]

    def _staging(self, mode: str) -> str:
        """Return the staging path: a hidden subfolder, or a sibling folder if the whole table will be overwritten."""
        return (
            f"{self.path.rstrip('/')}_staging"
            if mode == _STATIC_OVERWRITE
            else join_path(self.path, "_staging")
        )

    def _stage_and_apply(
        self, df: DataFrame, mode: str, replaced: Sequence[str] = ()
    ) -> None:
        with storage.folder_until_done(
            self.spark, join_path(self._staging(mode), uuid.uuid4().hex)
        ) as staging_path:
            self._writer(df).mode("append").parquet(staging_path)
            written_partitions = storage.glob_paths(
                self.spark, staging_path, "/".join(f"{name}=*" for name in self._layout)
            )
            for partition in set(replaced) - set(written_partitions):
                storage.write_marker(
                    self.spark,
                    join_path(staging_path, _EMPTIED, partition.replace("/", "+")),
                )
            with storage.folder_until_done(self.spark, join_path(staging_path, _READY)):
                self._apply(staging_path, mode)

    def _apply(self, staging_path: str, mode: str) -> None:
        self._overwrite(self._scan(staging_path), mode)
        if emptied_markers := storage.list_names(
            self.spark, join_path(staging_path, _EMPTIED)
        ):
            self._empty([marker.replace("+", "/") for marker in emptied_markers])

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(self.path)

    def _empty(self, partitions: Sequence[str]) -> None:
        """Replace each file in `partitions` with a zero-row file, as dynamic overwrite skips partitions that get no rows."""
        empty_file = storage.materialize_to_parquet(
            storage.create_empty_df(self.spark, self.schema), "blank"
        ).inputFiles()[0]
        for partition in partitions:
            for file in storage.glob_paths(
                self.spark, self.path, f"{partition}/*.parquet"
            ):
                storage.copy_file(
                    self.spark, unquote(empty_file), join_path(self.path, file)
                )
