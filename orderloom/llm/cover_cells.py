"""The top level of a table-wide cover tree: bounding balls that determine which vectors a task compares."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import bounded_sample, uniform, with_fields
from orderloom.llm.vectors import ROUNDING_TOLERANCE, as_matrix, mask_to_partition_lists
from orderloom.sources.storage import materialize_to_parquet


@dataclass(frozen=True)
class Cells:
    """The center, vector count, covering radius and maximum vector norm of each cell."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    max_norms: np.ndarray

    def _centre_scores(self, queries: pa.Array) -> np.ndarray:
        return as_matrix(queries, self.centres.shape[1]) @ self.centres.T

    def most_promising(self, queries: pa.Array) -> pa.Array:
        """Return the cell whose center has the largest inner product with each query."""
        return pa.array(self._centre_scores(queries).argmax(axis=1), pa.int32())

    def within_reach(
        self, queries: pa.Array, kth_scores: pa.Array, searched: pa.Array
    ) -> pa.Array:
        """Return the cells whose upper bound is at least each query's k-th score, excluding its `searched` cell."""
        norms = np.linalg.norm(as_matrix(queries).astype(np.float64), axis=1)
        ball_ub = self._centre_scores(queries) + np.outer(norms, self.radii)
        norm_ub = np.outer(norms, self.max_norms)
        eligible = (
            np.minimum(ball_ub, norm_ub) + 10 * ROUNDING_TOLERANCE * norm_ub
            >= kth_scores.to_numpy()[:, None]
        )
        cells = np.arange(len(self.sizes))
        return mask_to_partition_lists(
            eligible & (self.sizes > 0) & (cells != searched.to_numpy()[:, None]), cells
        )


def _sample_farthest_points(points: np.ndarray, limit: int) -> np.ndarray:
    """Select up to `limit` points, each the farthest from those already selected."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    min_sq_dists = np.full(len(points), np.inf)
    selected = []
    while (
        len(selected) < limit
        and min_sq_dists[center := min_sq_dists.argmax()]
        > ROUNDING_TOLERANCE * sq_norms.max()
    ):
        selected.append(center)
        min_sq_dists = np.minimum(
            min_sq_dists, sq_norms - 2 * (points @ points[center]) + sq_norms[center]
        )
    return points[selected]


def partition_into_cells(
    vectors: DataFrame, cell_rows: int, sample_size: int
) -> tuple[DataFrame, Cells]:
    """Assign each vector to the cell of its nearest center as `part`, and materialize the result.

    There is one center per `cell_rows` vectors, capped at one eighth of `sample_size`. Centers come from a sample,
    but radii are computed over all vectors, so a poor sample affects performance and never correctness.
    """
    n_rows = vectors.count()
    n_cells = min(n_rows // cell_rows + 1, max(sample_size // 8, 1))
    sample = bounded_sample(
        vectors,
        min(64 * n_cells, sample_size),
        uniform("vec_id"),
        n_rows,
        F.col("embedding"),
    )
    centers = (
        _sample_farthest_points(as_matrix(sample).astype(np.float64), n_cells)
        if len(sample)
        else np.zeros((1, 1))
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        width = int(embeddings.value_lengths().to_numpy().max(initial=centers.shape[1]))
        points = as_matrix(embeddings, width).astype(np.float64)
        padded = np.pad(centers, ((0, 0), (0, width - centers.shape[1])))
        cell_ids = (
            (np.einsum("ij,ij->i", padded, padded) - 2 * points @ padded.T)
            .argmin(axis=1)
            .astype(np.int32)
        )
        distances, norms = (
            np.linalg.norm(rows, axis=1) for rows in (points - padded[cell_ids], points)
        )
        return pa.StructArray.from_arrays(
            [cell_ids, distances, norms], ["part", "distance", "norm"]
        )

    assignment = F.arrow_udf(assign_cells, "part int, distance double, norm double")(
        "embedding"
    )
    assigned_df = materialize_to_parquet(
        with_fields(vectors, assignment), "vector-cells"
    )
    cell_stats = np.zeros((len(centers), 3))
    for cell_id, *stats in (
        assigned_df.groupBy("part")
        .agg(F.count("*"), F.max("distance"), F.max("norm"))
        .collect()
    ):
        cell_stats[cell_id] = stats
    sizes, radii, max_norms = cell_stats.T
    return assigned_df, Cells(centers, sizes.astype(np.int64), radii, max_norms)
