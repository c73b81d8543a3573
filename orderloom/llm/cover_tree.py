"""Exact maximum inner product search using dual-tree traversal of cover trees (Curtin and Ram, 2014)."""

from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.llm.batches import bounds_from_sizes
from orderloom.llm.cover_cells import partition_into_cells
from orderloom.llm.vectors import (
    ROUNDING_TOLERANCE,
    TopKAccumulator,
    Vectors,
    rank_top_k,
    search_in_tiles,
    prepare_vectors,
)
from orderloom.sources.storage import materialize_to_parquet

EXPANSION = 1.3


@dataclass
class Node:
    """A bounding ball centered on one of its points, covering the contiguous `rows` of the tree's vectors."""

    rows: slice
    centre: np.ndarray
    radius: float
    max_norm: float
    children: list["Node"] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.rows.stop - self.rows.start

    @cached_property
    def _child_balls(self) -> list[np.ndarray]:
        centers = np.array([child.centre for child in self.children])
        extents = np.array([(child.radius, child.max_norm) for child in self.children])
        return [centers, np.linalg.norm(centers, axis=1), *extents.T]

    def ceilings(self, other: "Node") -> np.ndarray:
        """Return an upper bound per child on the inner product between its points and those in `other`."""
        centers, center_norms, radii, max_norms = self._child_balls
        ball_ub = (
            centers @ other.centre
            + other.radius * (center_norms + radii)
            + radii * np.linalg.norm(other.centre)
        )
        norm_ub = max_norms * other.max_norm
        return np.minimum(ball_ub, norm_ub) + 10 * ROUNDING_TOLERANCE * norm_ub


def _greedy_cover(offsets: np.ndarray, radius: float) -> list[np.ndarray]:
    """Group points within `radius` of centers that are more than `radius` apart. Each group lists its center first.

    The first point is the first center, so tree levels nest. Each subsequent center is the farthest uncovered point.
    """
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_dists = sq_norms.copy()
    group_ids = np.zeros(len(offsets), np.int64)
    n_centers = 1
    min_sq_dists[0] = -np.inf
    while min_sq_dists[center := min_sq_dists.argmax()] > radius * radius:
        sq_dists = sq_norms - 2 * (offsets @ offsets[center]) + sq_norms[center]
        sq_dists[center] = -np.inf
        group_ids[sq_dists < min_sq_dists] = n_centers
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        n_centers = n_centers + 1
    return np.split(
        np.lexsort((min_sq_dists, group_ids)),
        bounds_from_sizes(np.bincount(group_ids))[1:-1],
    )


def build_tree(vectors: Vectors, leaf_size: int) -> tuple[Node, Vectors]:
    """Return a cover tree and the vectors in tree order. Radii shrink by a factor of at least `EXPANSION` per level."""
    order = np.empty(len(vectors.ids), np.int64)
    roots = []
    stack = [(roots, 0, np.arange(len(order)))]
    while stack:
        siblings, start, members = stack.pop()
        center = vectors.points[members[0]]
        offsets = vectors.points[members] - center
        radius = float(np.linalg.norm(offsets, axis=1).max())
        node = Node(
            slice(start, start + len(members)),
            center,
            radius,
            float(vectors.norms[members].max()),
        )
        siblings.append(node)
        order[node.rows] = members
        if len(members) > leaf_size and radius > ROUNDING_TOLERANCE * node.max_norm:
            for group in _greedy_cover(offsets, radius / EXPANSION):
                stack.append((node.children, start, members[group]))
                start += len(group)
    return roots[0], vectors.take(order)


def _candidate_leaf_slices(
    leaves: list[Node], queries: Vectors, kth_scores: np.ndarray
) -> list[slice]:
    """Return the row slices of leaves whose upper bound meets the k-th score of at least one query."""
    radii = np.array(
        [leaf.radius + 10 * ROUNDING_TOLERANCE * leaf.max_norm for leaf in leaves]
    )
    upper_bounds = np.array(
        [leaf.centre for leaf in leaves]
    ) @ queries.points.T + np.outer(radii, queries.norms)
    return [
        leaf.rows for leaf in compress(leaves, (upper_bounds >= kth_scores).any(axis=1))
    ]


def dual_tree_search(
    queries: Vectors, data: Vectors, k: int, leaf_size: int = 256
) -> TopKAccumulator:
    """Traverse the query and data trees together, visiting child pairs in descending order of upper bound.

    A pair is pruned only if its bound is strictly below its query node's lowest k-th score, so ties are preserved.
    """
    (query_root, queries), (data_root, data) = build_tree(
        queries, leaf_size
    ), build_tree(data, leaf_size)
    top_k = TopKAccumulator(queries, k, np.result_type(queries.given, data.given))
    stack = [(np.inf, query_root, data_root)]
    while stack:
        upper_bound, query_node, node = stack.pop()
        if upper_bound < top_k.kth_scores(query_node.rows).min():
            continue
        if query_node.children and (
            not node.children or query_node.radius >= node.radius / EXPANSION
        ):
            pairs = [
                (ub, child, node)
                for ub, child in zip(
                    query_node.ceilings(node), query_node.children, strict=True
                )
            ]
        elif node.children:
            pairs = [
                (ub, query_node, child)
                for ub, child in zip(
                    node.ceilings(query_node), node.children, strict=True
                )
            ]
        else:
            # Batch pending leaves for the same query node into one matrix multiplication.
            leaves, size = [node], node.size
            while (
                size < 8 * leaf_size
                and stack
                and stack[-1][1] is query_node
                and not stack[-1][2].children
            ):
                leaves.append(stack.pop()[2])
                size += leaves[-1].size
            if rows := _candidate_leaf_slices(
                leaves, queries.take(query_node.rows), top_k.kth_scores(query_node.rows)
            ):
                top_k.offer(query_node.rows, data.take(np.r_[*rows]))
            continue
        stack.extend(sorted(pairs, key=lambda pair: pair[0]))
    return top_k


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_rows: int = 16_384,
    leaf_size: int = 256,
    sample_size: int = 8192,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for up to `k` largest inner products per query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller id, and a query never
    matches the row with its own id. Integer vectors get exact integer scores. Shorter vectors are zero-padded.
    See `prepare_vectors` for which rows are excluded. If either input is empty, the result is empty.

    The tree's top level is distributed, with cell centers chosen from at most `sample_size` vectors. Each query first
    searches its best-scoring cell, then is routed only to cells whose upper bound meets its current k-th score.
    Within a cell, dual-tree search runs on blocks of about `block_rows` queries and vectors. Pruning is effective on
    clustered data; on uniform high-dimensional data nearly every pair must be scored, as with any exact method.
    """
    query_df, (data_df, cells) = run_concurrently(
        data.sparkSession,
        lambda: prepare_vectors(queries),
        lambda: partition_into_cells(prepare_vectors(data), block_rows, sample_size),
    )
    query_df = materialize_to_parquet(
        query_df.withColumn(
            "home", F.arrow_udf(cells.most_promising, "int")("embedding")
        ),
        "vector-homes",
    )
    search_block = partial(dual_tree_search, leaf_size=leaf_size)
    search = partial(
        search_in_tiles,
        data=data_df,
        sizes=cells.sizes,
        block_rows=block_rows,
        search=search_block,
        k=k,
    )

    initial_top_k = search(query_df.withColumn("parts", F.array("home")))
    if len(cells.sizes) == 1:
        return initial_top_k
    initial_top_k = materialize_to_parquet(initial_top_k, "vector-leaders")
    kth_df = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS kth_score"
    )
    threshold = F.coalesce("kth_score", F.lit(-np.inf))
    cell_ids = F.arrow_udf(cells.within_reach, "array<int>")(
        "embedding", threshold, "home"
    )
    routed_df = materialize_to_parquet(
        query_df.join(kth_df, "vec_id", "left").withColumn("parts", cell_ids),
        "vector-routes",
    )
    return rank_top_k(initial_top_k.unionByName(search(routed_df)), k)
