from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.cover_cells import partition_into_cells
from orderloom.llm.cover_tree import (
    EXPANSION,
    build_tree,
    dual_tree_search,
    exact_top_k,
)
from orderloom.llm.graph_partitions import (
    partition_graph,
    l2_normalize,
    neighbour_graph,
)
from orderloom.llm.partition_index import PartitionIndex
from orderloom.llm.vectors import read_vectors
from tests.llm.corpus import with_conflicting_columns
from tests.samples import create_dataframe, collect_sorted_tuples

INVALID_VECTOR_ROWS = [(None, [1, 1]), (9001, None), (9002, [1, None])]


def clustered(seed, size, width=8, spread=0.05):
    rng = np.random.default_rng(seed)
    centres = l2_normalize(rng.standard_normal((12, width)))
    return centres[rng.integers(12, size=size)] + spread * rng.standard_normal(
        (size, width)
    )


def table(rows):
    return pa.table(
        {
            "vec_id": [vec_id for vec_id, _ in rows],
            "embedding": [vector for _, vector in rows],
        }
    )


def vectors(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_dataframe(
            spark, f"vec_id long, embedding array<{element_type}>", rows
        ).repartition(2)
    )


def product(query, vector):
    total = 0
    for x, y in zip(query, vector):
        total += x * y
    return total


def find_neighbors_brute_force(queries, data, k):
    results = []
    for query_id, query in sorted(queries):
        top_k = sorted(
            (-product(query, vector), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    root, ordered = build_tree(
        *read_vectors(table(list(enumerate(clustered(1, 300).tolist())))), leaf_size=1
    )
    stack = [root]
    while stack:
        node = stack.pop()
        stack += node.children
        assert (
            np.linalg.norm(ordered.points[node.rows] - node.centre, axis=1).max()
            <= node.radius + 1e-12
        )
        assert not node.children or any(
            (child.centre == node.centre).all() for child in node.children
        )
        assert all(
            child.radius <= node.radius / EXPANSION + 1e-9 for child in node.children
        )
        sibling_distances = [
            np.linalg.norm(a.centre - b.centre)
            for a, b in combinations(node.children, 2)
        ]
        assert min(sibling_distances, default=np.inf) > node.radius / EXPANSION - 1e-9
    assert sorted(ordered.ids) == list(range(300))


@pytest.mark.parametrize("leaf_size", [1, 8])
@pytest.mark.parametrize(
    "scale", [2, 256, 2**30], ids=["many ties", "ordinary", "beyond double precision"]
)
def test_dual_tree_search_is_exact_and_prunes_comparisons(leaf_size, scale):
    rows = list(enumerate(np.floor(scale * clustered(2, 600)).astype(int).tolist()))
    top_k = dual_tree_search(
        *read_vectors(table(rows[::15]), table(rows)), k=4, leaf_size=leaf_size
    )
    expected = {
        (query_id, n, score)
        for query_id, _, n, score in find_neighbors_brute_force(rows[::15], rows, 4)
    }
    assert {tuple(row.values()) for row in top_k.table().to_pylist()} == expected
    assert top_k.compared < 0.5 * 40 * 600


def test_exact_search_across_tiles_matches_brute_force(spark):
    rows = list(
        enumerate(np.floor(8 * clustered(3, 200, spread=0.4)).astype(int).tolist())
    )
    rows += [
        *((n, [9] * 8) for n in range(200, 300)),
        (-10, [0] * 8),
        (310, [50]),
        (320, []),
    ]
    vectors_df = vectors(
        spark, [*rows, *rows[:20], *INVALID_VECTOR_ROWS, (9010, [2**62])], "long"
    )
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=5,
        block_rows=30,
        leaf_size=4,
    )
    assert collect_sorted_tuples(result_df) == find_neighbors_brute_force(
        [row for row in rows if row[0] % 10 == 0], rows, 5
    )


def test_cell_pruning_skips_most_vectors_without_missing_neighbours(spark):
    rows = list(enumerate(clustered(7, 1200).tolist()))
    assigned_df, cells = partition_into_cells(
        vectors(spark, rows), cell_rows=50, sample_size=600
    )
    cell_by_id = dict(collect_sorted_tuples(assigned_df, "vec_id", "part"))
    queries = rows[::40]
    expected = find_neighbors_brute_force(queries, rows, 5)
    embeddings = pa.array([vector for _, vector in queries])
    initial_cells = cells.most_promising(embeddings)
    kth_scores = pa.array([row[3] for row in expected if row[1] == 5])
    extra_cells = cells.within_reach(embeddings, kth_scores, initial_cells).to_pylist()
    probed_cells = {
        n: [first, *rest]
        for (n, _), first, rest in zip(
            queries, initial_cells.to_pylist(), extra_cells, strict=True
        )
    }
    assert cells.sizes.sum() == len(rows)
    assert all(
        probed_cells[query_id].count(cell_by_id[vec_id]) == 1
        for query_id, _, vec_id, _ in expected
    )
    assert sum(
        cells.sizes[cell_ids].sum() for cell_ids in probed_cells.values()
    ) < 0.25 * len(queries) * len(rows)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = l2_normalize(clustered(4, 1200, spread=0.2))
    neighbours = neighbour_graph(points, 10)
    partitions = partition_graph(points, neighbours, 8, np.random.default_rng(0))
    assert (
        np.bincount(partitions).max() <= 158
        and (partitions[neighbours] == partitions[:, None]).mean() > 0.7
    )


@pytest.mark.parametrize("spread", [0.1, 5], ids=["clustered", "even"])
def test_partition_index_meets_recall_target_with_exact_scores(spark, spread):
    points = clustered(5, 1500, width=12, spread=spread) * np.random.default_rng(
        5
    ).uniform(0.5, 2, (1500, 1))
    points[1000:] = points[0]
    rows = list(enumerate(points.tolist()))
    edge_cases = [
        *INVALID_VECTOR_ROWS,
        (9003, [0, 0]),
        (9004, [float("nan")]),
        (9005, [float("inf")] * 12),
        rows[3],
    ]
    vectors_df = vectors(spark, rows + edge_cases)
    index = PartitionIndex(vectors_df, sample_size=800)
    queries_df = vectors_df.filter("vec_id % 20 = 0 OR vec_id > 9000")
    actual = collect_sorted_tuples(index.search(queries_df, k=10, block_rows=100))
    expected = find_neighbors_brute_force(rows[::20], rows, 10)
    assert index.sizes.sum() == len(rows) and [row[:2] for row in actual] == [
        row[:2] for row in expected
    ]
    assert len(
        {(query, n) for query, _, n, _ in actual}
        & {(query, n) for query, _, n, _ in expected}
    ) >= 0.9 * len(expected)
    assert all(
        score == product(rows[query][1], rows[n][1]) for query, _, n, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_search_handles_fewer_than_k_vectors_and_empty_input(spark):
    rows = list(enumerate(clustered(6, 7).tolist()))
    small_df = vectors(spark, rows)
    empty_df = vectors(spark, [])
    assert collect_sorted_tuples(
        PartitionIndex(small_df, parts=4).search(small_df, k=20, probes=1)
    ) == find_neighbors_brute_force(rows, rows, 20)
    assert (
        PartitionIndex(empty_df).search(empty_df, k=3).collect()
        == exact_top_k(small_df, empty_df, k=3).collect()
        == []
    )
