"""Packs tokenized documents into training sequences of near-equal length."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    bounds_from_sizes,
    enumerate_groups,
    chunk_slices,
    run_bounds,
)
from orderloom.llm.differencing import pack_into_windows
from orderloom.llm.frames import coalesce_small_partitions
from orderloom.llm.tokenizing import Vocabulary, broadcast_encoder

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], lot_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's documents into batches of about `lot_bytes`, regardless of Spark's batch size."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max(lot_bytes // 16, 1)):
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= lot_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _compute_offsets(lengths: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
    """Return each piece's offset within its window, preserving the input order in each window."""
    order = np.argsort(window_ids, kind="stable")
    prefix_sums = bounds_from_sizes(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        prefix_sums[:-1] - prefix_sums[run_bounds(window_ids[order])][window_ids[order]]
    )
    return offsets


def _redistribute_overflow(
    lengths: np.ndarray, window_ids: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Move tokens beyond `capacity` to the windows with the most free space; return new piece lengths and windows."""
    overflow = np.clip(
        _compute_offsets(lengths, window_ids) + lengths - capacity, 0, lengths
    )
    free_space = np.maximum(
        capacity - np.bincount(window_ids, lengths).astype(np.int64), 0
    )
    fill_order = np.argsort(-free_space, kind="stable")
    piece_bounds = bounds_from_sizes(lengths)
    overflow_bounds = bounds_from_sizes(overflow)
    free_bounds = bounds_from_sizes(free_space[fill_order])

    # Align cumulative overflow with cumulative free space; a boundary in either starts a new piece.
    split_points = np.union1d(overflow_bounds, free_bounds)
    split_points = split_points[split_points < overflow_bounds[-1]]
    next_piece = np.searchsorted(overflow_bounds, split_points, "right")
    is_retained = overflow < lengths
    starts = np.concatenate(
        (
            piece_bounds[:-1][is_retained],
            piece_bounds[next_piece] - overflow_bounds[next_piece] + split_points,
        )
    )
    window_ids = np.concatenate(
        (
            window_ids[is_retained],
            fill_order[np.searchsorted(free_bounds, split_points, "right") - 1],
        )
    )
    order = np.argsort(starts)
    return np.diff(starts[order], append=piece_bounds[-1]), window_ids[order]


def plan_packing(
    sizes: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, ...]:
    """Split documents of the given sizes and pack them; return each piece's document index, start, length and window.

    Documents are split at multiples of `capacity`, and further only when needed to stay within `max_padding`.
    """
    doc_indices, piece_indices = enumerate_groups(-(-sizes // capacity))
    lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
    min_windows = -(-int(sizes.sum()) // capacity)
    window_ids = pack_into_windows(
        lengths, capacity, max_windows=int(min_windows / (1 - max_padding))
    )
    lengths, window_ids = _redistribute_overflow(lengths, window_ids, capacity)
    starts = bounds_from_sizes(lengths)[:-1]
    document_starts = bounds_from_sizes(sizes)
    doc_indices = np.searchsorted(document_starts, starts, "right") - 1
    return doc_indices, starts - document_starts[doc_indices], lengths, window_ids


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    max_padding: float = 0.005,
    lot_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    A piece is `length` tokens from position `start` of a document, placed at `offset` in sequence `sequence_id`.
    `ids` stores its token ids as little-endian uint32, and `doc_tokens` is the document's token count, including the
    EOS token. Each task tokenizes and packs its own partition in batches of `lot_bytes` of text, so there is no shuffle
    and a failed task does not affect others. Padding is at most the fraction `max_padding` plus one sequence per batch.
    Sequence ids are unique but not consecutive, and depend on the partitioning: materialize the result before reuse.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the EOS token,
    long text spans several sequences, and empty input returns no rows. Pieces of equal length are placed in row order.
    Columns other than `doc_id` and `text` are ignored.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1"
        )
    get_encoder = broadcast_encoder(documents.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in _rebatch_by_bytes(batches, lot_bytes):
            token_ids, sizes = encoder.encode(batch["text"])
            doc_indices, starts, lengths, window_ids = plan_packing(
                sizes, capacity, max_padding
            )
            buffers = [
                None,
                pa.py_buffer(bounds_from_sizes(lengths * ID_BYTES)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                    "doc_tokens": sizes[doc_indices],
                    "sequence_id": window_ids + next_sequence_id,
                    "offset": _compute_offsets(lengths, window_ids),
                }
            )
            next_sequence_id += int(window_ids.max()) + 1

    # Each partition ends with a partially filled sequence, so many small partitions would add a lot of padding.
    texts = coalesce_small_partitions(
        documents.select(F.col("doc_id").cast("long"), "text"), lot_bytes // 4 + 1
    )
    return texts.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, padding_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, with `ids` padded to `capacity` and `piece_lengths` for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_BYTES,
        F.lit(padding_id.to_bytes(ID_BYTES, "little")),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )
