"""Hadoop file system utilities, and shared scratch storage that survives executor failures."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Zstandard compresses keys, text and JSON much better than Snappy, Spark's default.
PARQUET_CODEC = "zstd"


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def has_files(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether `path` is a file, or a folder with an entry that matches the glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path) or bool(
        file_system.globStatus(_resolve_hadoop_path(spark, join_path(path, pattern))[1])
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to `folder`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    depth = pattern.count("/") + 1
    return [
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in file_system.globStatus(hadoop_path) or []
    ]


def mean_file_size(spark: SparkSession, path: str) -> float:
    """Return the size of a file, or the mean file size in a folder, in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength() / max(summary.getFileCount(), 1)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file from `source` to `target`."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step is complete."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


@contextmanager
def folder_until_done(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a new folder that is deleted if the `with` block succeeds and kept if it fails."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    yield folder
    file_system.delete(hadoop_path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="orderloom-")
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage. Use for DataFrames that are reused or built iteratively."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, prefix: str, codec: str | None = None
) -> DataFrame:
    """Materialize `rows` as a Parquet table in shared storage and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives Spark size statistics.
    """
    folder = join_path(create_scratch_folder(rows.sparkSession, prefix), "rows")
    rows.write.parquet(folder, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
