"""Converts Arrow batches to NumPy arrays within a task, in chunks that keep memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def text_bytes(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `prefix` and `suffix` and return the UTF-8 buffer and offsets. Nulls are treated as empty."""
    head, tail, empty = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    wrapped = pc.binary_join_element_wise(
        head, texts.cast(pa.large_binary()).fill_null(empty), tail, empty
    )
    _, offset_buffer, data = wrapped.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wrapped) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `max_bytes` of text each. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise(run_bounds((np.cumsum(sizes) - sizes) // max_bytes))
    )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of about `max_bytes`."""
    return (texts[rows] for rows in chunk_slices(texts, max_bytes))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply `func` to a text column in chunks as an Arrow UDF, producing one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text_col)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive groups with the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - bounds_from_sizes(sizes)[group_ids]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each consecutive group of `values`. Empty groups sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def byte_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Convert equal-length binary values to a matrix with one row per value."""
    return text_bytes(values)[0].view(dtype).reshape(len(values), -1)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by `key` so no group spans two batches, yielding each batch with its group slices.

    This lets a task iterate over many small groups without the overhead of one call from Spark per group.
    """
    carryover = None
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        if rows.num_rows:
            *complete_groups, last_group = (
                slice(*bounds) for bounds in pairwise(run_bounds(rows[key].to_numpy()))
            )
            carryover = rows[last_group]
            if complete_groups:
                yield rows[: last_group.start], complete_groups
    if carryover is not None:
        yield carryover, [slice(0, carryover.num_rows)]
