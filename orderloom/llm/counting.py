"""Counts keys across a corpus and scores documents against model tables of any size.

A model trained on all documents grows with the corpus, so it is never broadcast. Instead, documents are
hash-partitioned into blocks, and each block is scored by joining its distinct keys to the model. Each key is
looked up only once per block, regardless of its frequency.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import iter_text_chunks, run_bounds
from orderloom.llm.frames import broadcast_if_small
from orderloom.llm.hashing import count_unique_keys
from orderloom.sources.storage import materialize_to_parquet

KeyExtractor = Callable[[pa.Array], np.ndarray]

MAX_KEYS_HELD = 1_500_000

_SORTED_BYTES = 2 << 20
_COPIES_AT_ONCE = 1 << 16


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (
        np.concatenate(parts) for parts in zip(*partial_counts, strict=True)
    )
    order = np.argsort(keys, kind="stable")
    starts = run_bounds(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _iter_partial_counts(
    arrays: Iterable[pa.Array], extractor: KeyExtractor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield keys and counts for all texts, flushing partial results if the buffer outgrows `MAX_KEYS_HELD`."""
    buffer = []
    for texts in arrays:
        for chunk in iter_text_chunks(texts, _SORTED_BYTES):
            buffer.append(count_unique_keys(extractor(chunk)))
            if sum(len(keys) for keys, _ in buffer) > MAX_KEYS_HELD:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > MAX_KEYS_HELD // 2:
                    yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def distinct_keys(texts: pa.Array, extractor: KeyExtractor) -> np.ndarray:
    """Return the distinct keys that occur in the texts."""
    return count_unique_keys(
        np.concatenate([keys for keys, _ in _iter_partial_counts([texts], extractor)])
    )[0]


def count_keys(documents: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return each `key` found by `extractor` with its `count`. Tasks pre-aggregate their counts before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_partial_counts(
            (batch[0] for batch in batches), extractor
        ):
            yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return (
        partial_counts.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


class Scorer(ABC):
    """A model stored as a `table` of `key` and `value` that computes the output `columns` for each text."""

    table: DataFrame
    columns: str

    @abstractmethod
    def wanted(self, texts: pa.Array) -> np.ndarray:
        """Return the distinct keys needed to score the texts."""

    @abstractmethod
    def score(
        self, texts: pa.Array, keys: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute `columns` for the texts from the requested keys' values. Keys missing from the table have NaN."""

    def __getstate__(self) -> dict:
        """Exclude the table when pickling, so only the settings are sent to tasks."""
        return {name: value for name, value in vars(self).items() if name != "table"}


def _collapse_skewed_duplicates(
    df: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with the number of `copies` each represents, and the total input size in bytes.

    Duplicates share a `row_hash` and land in one block, so those that would overflow it are collapsed into one row.
    """
    row_bytes = F.zeroifnull(F.octet_length("text")) + 32
    hash_stats = df.groupBy("row_hash").agg(
        F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    is_skewed = (F.col("copies") > 1) & (F.col("bytes") > block_bytes)
    n_bytes, n_skewed = hash_stats.agg(
        F.zeroifnull(F.sum("bytes")), F.count_if(is_skewed)
    ).first()
    uncollapsed = df.withColumn("copies", F.lit(1).cast("long"))
    if not n_skewed:
        return uncollapsed, n_bytes
    skewed_keys = broadcast_if_small(
        materialize_to_parquet(
            hash_stats.filter(is_skewed).select("row_hash"), "floods"
        )
    )
    collapsed = (
        df.join(skewed_keys, "row_hash", "semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        uncollapsed.join(skewed_keys, "row_hash", "anti").unionByName(collapsed),
        n_bytes,
    )


def _expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, exploding in two stages to avoid building one very large array."""
    chunk_starts = df.withColumn(
        "start", F.expr(f"explode(sequence(1L, copies, {_COPIES_AT_ONCE}L))")
    )
    copy_index = F.expr(
        f"explode(sequence(start, least(start + {_COPIES_AT_ONCE - 1}, copies)))"
    )
    return chunk_starts.withColumn("copy", copy_index).drop("copies", "start", "copy")


def score_documents(
    documents: DataFrame, *scorers: Scorer, block_bytes: int = 32 << 20
) -> DataFrame:
    """Return `doc_id` and the columns of all `scorers` for every row, including duplicates and rows with a null id.

    Texts are scored in full, with nulls treated as empty. Other columns are ignored, and empty input returns no rows.
    A task holds one block of about `block_bytes` of text at a time, plus the model entries that the block needs.
    """
    hashed = documents.select(F.col("doc_id").cast("long"), "text").withColumn(
        "row_hash", F.xxhash64("doc_id", "text")
    )
    texts, size = _collapse_skewed_duplicates(hashed, block_bytes)
    n_blocks = max(
        size // block_bytes + 1,
        min(documents.sparkSession.sparkContext.defaultParallelism, size >> 20),
    )
    blocks = (
        texts.withColumn("block", F.pmod("row_hash", F.lit(n_blocks)))
        .drop("row_hash")
        .groupBy("block")
    )

    def extract_lookup_keys(block_key: tuple, rows: pa.Table) -> pa.Table:
        keys = [
            scorer.wanted(rows["text"].combine_chunks()).view(np.int64)
            for scorer in scorers
        ]
        models = np.repeat(
            np.arange(len(scorers), dtype=np.int8),
            [len(model_keys) for model_keys in keys],
        )
        return pa.table(
            {
                "block": pa.repeat(block_key[0], len(models)),
                "model": models,
                "key": np.concatenate(keys),
            }
        )

    def score_block(rows: pa.Table, entries: pa.Table) -> pa.Table:
        columns = {"doc_id": rows["doc_id"], "copies": rows["copies"]}
        block_texts = rows["text"].combine_chunks()
        models, keys, values = (
            entries[name].to_numpy() for name in ("model", "key", "value")
        )
        for model, scorer in enumerate(scorers):
            columns |= scorer.score(
                block_texts,
                keys[models == model].view(np.uint64),
                values[models == model],
            )
        return pa.table(columns)

    tables = [
        scorer.table.withColumn("model", F.lit(model).cast("tinyint"))
        for model, scorer in enumerate(scorers)
    ]
    lookup_keys = blocks.applyInArrow(
        extract_lookup_keys, "block long, model tinyint, key long"
    )
    model_entries = lookup_keys.join(
        reduce(DataFrame.unionByName, tables), ["model", "key"], "left"
    )
    schema = ", ".join(
        ["doc_id long, copies long", *(scorer.columns for scorer in scorers)]
    )
    return _expand_duplicates(
        blocks.cogroup(model_entries.groupBy("block")).applyInArrow(score_block, schema)
    )
