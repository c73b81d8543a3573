"""Shared vector search utilities: input cleaning, top-k with deterministic tie-breaking, and tiled search."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import bounds_from_sizes, enumerate_groups
from orderloom.operators.relational import keep_greatest
from orderloom.sources.storage import materialize_to_parquet

# Well above the relative rounding error of a double-precision inner product.
ROUNDING_TOLERANCE = 1e-10

_PAIR_BATCH_SIZE = 1 << 13


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Materialize one `embedding` per `vec_id`, as longs for integer input and as doubles otherwise.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is large enough
    that an inner product could overflow. For duplicate ids, the greatest vector in sort order is kept.
    """
    is_integer = df.select("embedding").dtypes[0][1].endswith("int>")
    vector = F.col("embedding").cast("array<long>" if is_integer else "array<double>")
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < (9e18 if is_integer else 1e300))
    )
    return materialize_to_parquet(
        keep_greatest(
            valid_df.select(F.col("vec_id").cast("long"), vector), ["vec_id"]
        ),
        "vectors",
    )


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `width` (default: the largest dimension)."""
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    max_size = int(sizes.max(initial=1))
    matrix = np.zeros((len(vectors), max(max_size, width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, : width or max_size]


class Vectors(NamedTuple):
    """A batch of vectors in their original dtype (`given`) and in double precision (`points`)."""

    ids: np.ndarray
    given: np.ndarray
    points: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[rows] for column in self))


def read_vectors(*tables: pa.Table) -> list[Vectors]:
    """Read the vectors of each table, zero-padded to a common dimension."""
    columns = [table["embedding"].combine_chunks() for table in tables]
    width = max(
        int(column.value_lengths().to_numpy().max(initial=1)) for column in columns
    )
    batches = []
    for table, column in zip(tables, columns, strict=True):
        matrix = as_matrix(column, width)
        points = matrix.astype(np.float64, copy=False)
        batches.append(
            Vectors(
                table["vec_id"].to_numpy(),
                matrix,
                points,
                np.linalg.norm(points, axis=1),
            )
        )
    return batches


class TopKAccumulator:
    """Tracks the `k` largest inner products per query, excluding self-matches. Ties go to the smaller id."""

    def __init__(self, queries: Vectors, k: int, score_type: np.dtype) -> None:
        self._queries, self._k = queries, k
        self._nothing = -np.inf if score_type == np.float64 else -np.iinfo(np.int64).max
        self._scores = np.full((len(queries.ids), k), self._nothing, score_type)
        self._ids = np.zeros(self._scores.shape, np.int64)
        self.compared = 0

    def kth_scores(self, rows: slice) -> np.ndarray:
        """Return each selected query's k-th best score, the threshold for entering its top k."""
        return self._scores[rows, -1]

    def offer(self, rows: slice, data: Vectors) -> None:
        """Score the selected queries against `data` and update their top k.

        A matrix product selects the candidates. Its rounding depends on the matrix shapes, so candidates are
        rescored component by component, which gives identical vectors identical scores in any batch.
        """
        queries = self._queries.take(rows)
        scores = self._scores[rows]
        ids = self._ids[rows]
        k = self._k
        approx_scores = queries.points @ data.points.T
        approx_scores[queries.ids[:, None] == data.ids] = -np.inf
        self.compared += approx_scores.size
        cutoff = np.maximum(scores[:, -1], -1e301)
        if len(data.ids) > k:
            cutoff = np.maximum(cutoff, np.partition(approx_scores, -k, axis=1)[:, -k])
        query_indices, data_indices = np.nonzero(
            approx_scores
            >= (cutoff - ROUNDING_TOLERANCE * queries.norms * data.norms.max())[:, None]
        )

        for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
            query_batch = query_indices[start : start + _PAIR_BATCH_SIZE]
            data_batch = data_indices[start : start + _PAIR_BATCH_SIZE]
            exact_scores = (queries.given[query_batch] * data.given[data_batch]).cumsum(
                axis=1
            )[:, -1]
            affected, candidate_counts = np.unique(query_batch, return_counts=True)
            all_scores = np.append(scores[affected], exact_scores)
            all_ids = np.append(ids[affected], data.ids[data_batch])
            order = np.lexsort(
                (all_ids, -all_scores, np.append(np.repeat(affected, k), query_batch))
            )
            top_indices = order[enumerate_groups(candidate_counts + k)[1] < k].reshape(
                -1, k
            )
            scores[affected], ids[affected] = (
                all_scores[top_indices],
                all_ids[top_indices],
            )

    def table(self) -> pa.Table:
        """Return the current top-k results as `query_id`, `vec_id` and `score`."""
        filled = np.nonzero(self._scores != self._nothing)
        return pa.table(
            {
                "query_id": self._queries.ids[filled[0]],
                "vec_id": self._ids[filled],
                "score": self._scores[filled],
            }
        )


def scan(queries: Vectors, data: Vectors, k: int) -> TopKAccumulator:
    """Run a brute-force top-k search, comparing every query with every vector."""
    top_k = TopKAccumulator(queries, k, np.result_type(queries.given, data.given))
    batch_size = max((1 << 20) // len(data.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        top_k.offer(slice(start, start + batch_size), data)
    return top_k


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates per query with their `rank`. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    """Count the rows in each partition, as identified by the `part` column."""
    counts = dict(df.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition_id, 0) for partition_id in range(num_partitions)]
    )


def mask_to_partition_lists(
    probe_mask: np.ndarray, partition_ids: np.ndarray
) -> pa.Array:
    """Convert each row of `probe_mask` to the list of `partition_ids` it selects."""
    selected_ids = np.broadcast_to(partition_ids, probe_mask.shape)[probe_mask]
    return pa.ListArray.from_arrays(
        bounds_from_sizes(probe_mask.sum(axis=1)), selected_ids.astype(np.int32)
    )


def search_in_tiles(
    queries: DataFrame,
    data: DataFrame,
    sizes: np.ndarray,
    block_rows: int,
    search: Callable[[Vectors, Vectors, int], TopKAccumulator],
    k: int,
) -> DataFrame:
    """Run `search` on the partitions listed in each query's `parts` column and merge the top-k results.

    `sizes` holds the data row count per partition. Each partition's queries and data are hashed by id into blocks
    of about `block_rows`, and each call gets one block of each, so neither partition skew nor many duplicate vectors
    can overload a task. Partitions that no query probes are not shuffled. The queries are read twice.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def group_by_tile(
        df: DataFrame,
        own_col: str,
        own_sizes: np.ndarray,
        other_col: str,
        other_sizes: np.ndarray,
    ):
        own_count, other_count = (
            F.lit(-(-side // block_rows))[F.col("part")]
            for side in (own_sizes, other_sizes)
        )
        bucketed = df.filter(other_count > 0).withColumn(
            own_col, F.pmod(F.xxhash64("vec_id"), own_count).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), other_count.cast("int") - 1))
        )
        aliased = replicated.select(
            *(F.col(name).alias(name) for name in replicated.columns)
        )
        return aliased.groupBy("part", "query_block", "data_block")

    def search_tile(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        if not (query_rows.num_rows and data_rows.num_rows):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
            ).empty_table()
        return search(*read_vectors(query_rows, data_rows), k).table()

    is_integer = all(
        dict(df.dtypes)["embedding"] == "array<bigint>" for df in (queries, data)
    )
    score_type = pa.int64() if is_integer else pa.float64()
    probes = queries.select("vec_id", "embedding", F.explode("parts").alias("part"))
    probe_counts = partition_sizes(probes, len(sizes))
    tiles = group_by_tile(
        probes, "query_block", probe_counts, "data_block", sizes
    ).cogroup(
        group_by_tile(
            data.select(*probes.columns),
            "data_block",
            sizes,
            "query_block",
            probe_counts,
        )
    )
    schema = f"query_id long, vec_id long, score {'long' if is_integer else 'double'}"
    return rank_top_k(tiles.applyInArrow(search_tile, schema), k)
