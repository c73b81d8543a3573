"""Approximate maximum inner product search using learned partitions.

The nearest-neighbour graph of a sample is split into balanced partitions, and a small classifier is trained to predict
them. Each vector is assigned to its most probable partition. A query probes several of its most probable partitions
and ranks their vectors by exact score. The number of probes is calibrated from measured recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import bounded_sample, uniform
from orderloom.llm.graph_partitions import PartitionRouter
from orderloom.llm.vectors import (
    as_matrix,
    mask_to_partition_lists,
    partition_sizes,
    rank_top_k,
    read_vectors,
    scan,
    search_in_tiles,
    prepare_vectors,
)
from orderloom.sources.storage import materialize_to_parquet


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select("vec_id", F.col("embedding").cast("array<double>"))
    return prepare_vectors(vectors.filter(F.exists("embedding", lambda x: x != 0)))


class PartitionIndex:
    """A partitioned index of the vectors in `data` (`vec_id`, `embedding`), materialized to shared storage.

    The graph (`degree` neighbours per vector) and the classifier are fitted on at most `sample_size` vectors. The
    partition count `parts` defaults to sqrt(row count) / 4, capped to leave at least 16 sampled vectors per partition.
    Zero vectors and rows dropped by `prepare_vectors` are excluded. Other columns are ignored.
    """

    def __init__(
        self,
        data: DataFrame,
        parts: int | None = None,
        sample_size: int = 8192,
        degree: int = 12,
        steps: int = 400,
        seed: int = 0,
    ) -> None:
        vectors = _nonzero_vectors(data)
        row_count = vectors.count()
        sample = bounded_sample(
            vectors,
            sample_size,
            uniform(F.lit(seed), "vec_id"),
            row_count,
            F.col("embedding"),
        )
        points = as_matrix(sample) if len(sample) else np.ones((1, 1))
        parts = parts or min(round(row_count**0.5 / 4), len(points) // 16)
        self._router = router = PartitionRouter(
            points, min(max(parts, 1), len(points)), degree, steps, seed
        )

        def predict_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.logits(as_matrix(embeddings, router.width)).argmax(axis=1),
                pa.int32(),
            )

        self.rows = materialize_to_parquet(
            vectors.withColumn(
                "part", F.arrow_udf(predict_partition, "int")("embedding")
            ),
            "vector-index",
        )
        self.sizes = partition_sizes(self.rows, router.count)

    def recall_by_probes(
        self, queries: DataFrame, k: int, trials: int = 256
    ) -> np.ndarray:
        """Return recall@k when probing 1, 2, ... partitions.

        Ground truth is computed by brute force over all rows, for a sample of at most `trials` queries.
        """
        return self._recall_by_probes(_nonzero_vectors(queries), k, trials)

    def _recall_by_probes(self, queries: DataFrame, k: int, trials: int) -> np.ndarray:
        sample = bounded_sample(
            queries,
            trials,
            uniform("vec_id"),
            queries.count(),
            F.struct("vec_id", "embedding"),
        )
        sampled_queries = pa.table(sample.flatten(), ["vec_id", "embedding"]).sort_by(
            "vec_id"
        )

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from scan(
                    *read_vectors(sampled_queries, pa.table(batch)), k
                ).table().to_batches()

        ground_truth = rank_top_k(
            self.rows.mapInArrow(
                search_brute_force, "query_id long, vec_id long, score double"
            ),
            k,
        )
        # Safe to broadcast and collect: at most `k` rows per sampled query.
        true_partitions = (
            self.rows.join(F.broadcast(ground_truth), "vec_id")
            .select("query_id", "part")
            .toArrow()
        )
        if not true_partitions.num_rows:
            return np.ones(len(self.sizes))
        logits = self._router.logits(
            as_matrix(sampled_queries["embedding"].combine_chunks(), self._router.width)
        )
        probe_ranks = np.argsort(np.argsort(-logits, axis=1, kind="stable"), axis=1)
        hit_ranks = probe_ranks[
            np.searchsorted(sampled_queries["vec_id"], true_partitions["query_id"]),
            true_partitions["part"],
        ]
        return np.bincount(hit_ranks, minlength=len(self.sizes)).cumsum() / len(
            hit_ranks
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        probes: int | None = None,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

        Each query searches `probes` partitions, by default enough to reach `recall` according to `recall_by_probes`,
        and more if those hold fewer than `k` other rows. Ties are broken by the smaller id, self-matches (same id) are
        excluded, and shorter vectors are zero-padded. An empty index or query set returns no rows. Partitions with
        more than `block_rows` vectors or routed queries are split across tasks.
        """
        queries = _nonzero_vectors(queries)
        router = self._router
        sizes = self.sizes
        probes = (
            probes
            or int(
                np.searchsorted(self._recall_by_probes(queries, k, trials=256), recall)
            )
            + 1
        )

        def route_queries(embeddings: pa.Array) -> pa.Array:
            probe_order = np.argsort(
                -router.logits(as_matrix(embeddings, router.width)),
                axis=1,
                kind="stable",
            )
            ordered_sizes = sizes[probe_order]
            probe_mask = (ordered_sizes > 0) & (
                (np.arange(len(sizes)) < probes)
                | (ordered_sizes.cumsum(axis=1) - ordered_sizes <= k)
            )
            return mask_to_partition_lists(probe_mask, probe_order)

        routed_queries = materialize_to_parquet(
            queries.withColumn(
                "parts", F.arrow_udf(route_queries, "array<int>")("embedding")
            ),
            "vector-routes",
        )
        return search_in_tiles(routed_queries, self.rows, sizes, block_rows, scan, k)
