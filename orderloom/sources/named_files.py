"""A sink that writes one named file per row, which Spark's built-in writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from orderloom.sources import storage


def _write_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
    ensure_folder = cache(file_system.create_dir)
    temp_name = f"_draft-{uuid.uuid4().hex}"
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            target_path = posixpath.join(root, path)
            folder = posixpath.dirname(target_path)
            temp_path = posixpath.join(folder, temp_name)
            ensure_folder(folder)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, target_path)
        yield batch.select(["path"])


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` bytes to its relative `path` under `folder`, from the executors.

    Each file is written to a temporary path and then renamed, and task retries overwrite the same target paths, so
    an executor failure leaves no partial or duplicate output files.
    """
    write_partition = partial(
        _write_batches, storage.make_folder(files.sparkSession, folder)
    )
    written_paths = files.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
