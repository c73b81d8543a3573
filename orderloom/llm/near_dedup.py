"""Clusters near-duplicate documents without enumerating all pairs in a cluster.

1. Documents with identical shingle sets collapse into one *node*.
2. A multi-index over the signatures assigns nodes to buckets, so that any pair within the Hamming radius shares one.
3. Each node is compared with the most central node of each of its buckets. This connects most of a large duplicate
   cluster at a cost linear in its size.
4. Nodes that share a bucket but are still in different components are compared in tiles of bounded size. Pairs within
   a component are skipped, since an edge between them would not change the result.

Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    bounds_from_sizes,
    byte_matrix,
    map_text_chunks,
    chunk_slices,
    iter_text_chunks,
    align_batches_to_groups,
)
from orderloom.llm.frames import broadcast_if_small
from orderloom.llm.hamming_index import HammingIndex
from orderloom.llm.minhash import SKETCH_SCHEMA, MinHash
from orderloom.operators.customer_clusters import connected_components
from orderloom.operators.relational import keep_greatest, lookup
from orderloom.sources.storage import materialize_to_parquet

# Fixed overhead added to each node's shingle count when sizing tiles, so that tiles of short texts stay bounded too.
_NODE_WEIGHT = 4096


def _with_document_version(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` with `doc_id` and `version`, a hash that distinguishes different texts with the same id."""
    return documents.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), *columns
    )


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    """Convert id pairs to the edge schema that `connected_components` expects."""
    return pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )


def _with_component(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    return (
        lookup(df, roots.toDF(node_col, "root"), node_col)
        .withColumn(output_col, F.coalesce("root", node_col))
        .drop("root")
    )


def _link_to_centres(
    members: DataFrame, nodes: DataFrame, minhash: MinHash, index: HammingIndex
) -> DataFrame:
    """Return the verified edges between nodes and the centres of their buckets."""

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = nodes.select("node", column)
        return lookup(
            lookup(pairs, values.toDF("centre", f"centre_{column}"), "centre"),
            values,
            "node",
        )

    def verify_pairs(texts: pa.Array, centre_texts: pa.Array) -> pa.Array:
        matches = []
        for rows in chunk_slices(texts):
            matches += map(
                minhash.are_linked,
                *(minhash.shingle_sets(side[rows]) for side in (texts, centre_texts)),
            )
        return pa.array(matches, pa.bool_())

    pairs = members.filter("node != centre").select("node", "centre").distinct()
    candidates = join_pair_values(pairs, "signature").filter(
        index.within_radius("signature", "centre_signature")
    )
    candidates = materialize_to_parquet(
        candidates.select("node", "centre"), "minhash-near-centres"
    )
    is_near_duplicate = F.arrow_udf(verify_pairs, "boolean")("text", "centre_text")
    return _pairs_to_edges(
        join_pair_values(candidates, "text")
        .filter(is_near_duplicate)
        .select("node", "centre")
    )


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Split buckets with multiple components into tiles, so that every cross-component pair shares a tile.

    Nodes outside the centre's component are hashed into a bucket's first blocks, and nodes inside it into the rest. A
    tile is a pair of blocks, at least one of which is outside that component.
    """
    weight = F.col("n_shingles") + _NODE_WEIGHT
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(~F.col("inside"), weight)) / block_weight).alias(
            "outer_blocks"
        ),
        F.ceil(F.sum(F.when(F.col("inside"), weight)) / block_weight).alias(
            "inner_blocks"
        ),
    )
    assignments = lookup(
        members, block_counts.filter("outer_blocks > 0"), "bucket", "inner"
    ).selectExpr(
        "bucket",
        "node",
        "component",
        "if(inside, outer_blocks + pmod(xxhash64(node), inner_blocks), pmod(xxhash64(node), outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(inside, 0, inner_blocks) - 1)) AS other",
    )
    tile_key = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    return assignments.selectExpr(
        tile_key, "bucket", "node", "component", "int(sign(block - other)) AS side"
    )


def _find_candidates(tiles: DataFrame, index: HammingIndex) -> DataFrame:
    """Return each tile's nodes that are in a cross-component candidate pair, with the `partners` to verify against."""

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, groups in align_batches_to_groups(batches, "tile"):
            buckets, components, sides = (
                batch[name].to_numpy() for name in ("bucket", "component", "side")
            )
            signatures = byte_matrix(batch["signature"], np.uint16)
            keys, matches = (
                index.keys(signatures),
                [np.empty(0, np.int64)] * batch.num_rows,
            )
            for rows in groups:
                for row in range(rows.start, rows.stop - 1):
                    later_rows = slice(row + 1, rows.stop)
                    eligible = np.flatnonzero(
                        (sides[later_rows] == -sides[row])
                        & (components[later_rows] != components[row])
                    )
                    matches[row] = index.matches(
                        buckets[row], row, eligible + later_rows.start, signatures, keys
                    )
            match_counts, partners = np.array(
                [len(partners) for partners in matches]
            ), np.concatenate(matches)
            is_candidate = match_counts > 0
            is_candidate[partners] = True
            partner_lists = pa.ListArray.from_arrays(
                bounds_from_sizes(match_counts), batch["node"].take(partners)
            )
            yield batch.select(["tile", "node", "component"]).append_column(
                "partners", partner_lists
            ).filter(is_candidate)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        compare_signatures, "tile long, node long, component long, partners array<long>"
    )


def _verify_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified edges between components, skipping pairs already connected by edges from the same tile."""

    def iter_edges(tile: pa.RecordBatch) -> Iterator[dict]:
        nodes, components, partners = (
            tile[name].to_pylist() for name in ("node", "component", "partners")
        )
        shingle_sets = [
            shingles
            for texts in iter_text_chunks(tile["text"])
            for shingles in minhash.shingle_sets(texts)
        ]
        index_by_node = {node: i for i, node in enumerate(nodes)}
        labels = np.array(components)
        for i, partner_ids in enumerate(partners):
            for j in map(index_by_node.get, partner_ids):
                if labels[i] != labels[j] and minhash.are_linked(
                    shingle_sets[i], shingle_sets[j]
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield {"first": components[i], "second": components[j]}

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in align_batches_to_groups(batches, "tile"):
            if edges := [edge for rows in groups for edge in iter_edges(batch[rows])]:
                yield pa.RecordBatch.from_pylist(edges)

    sorted_candidates = candidates.repartition("tile").sortWithinPartitions("tile")
    return _pairs_to_edges(
        sorted_candidates.mapInArrow(verify_batches, "first long, second long")
    )


def _find_component_roots(
    documents: DataFrame,
    distinct_sketches: DataFrame,
    minhash: MinHash,
    block_weight: int,
) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots themselves are omitted."""
    index = HammingIndex(minhash.hashes, minhash.radius)
    shared_buckets = materialize_to_parquet(
        index.shared_buckets(distinct_sketches), "minhash-buckets"
    )

    # Score centrality by bucket sizes: an original shares more buckets with its edited copies than they do with each
    # other.
    centrality = shared_buckets.groupBy("node").agg(F.sum("size").alias("pull"))
    candidates = materialize_to_parquet(
        distinct_sketches.join(centrality, "node").drop("fingerprint"),
        "minhash-contenders",
    )
    candidate_keys = broadcast_if_small(
        candidates.selectExpr("node AS doc_id", "version")
    )
    texts = lookup(
        _with_document_version(documents, "text"),
        candidate_keys,
        ["doc_id", "version"],
        "inner",
    )
    distinct_texts = texts.selectExpr("doc_id AS node", "text").dropDuplicates(["node"])
    nodes = materialize_to_parquet(
        distinct_texts.join(candidates.select("node", "signature"), "node"),
        "minhash-texts",
    )

    scored_members = shared_buckets.join(
        candidates.select("node", "n_shingles", "pull"), "node"
    )
    centres = scored_members.groupBy("bucket").agg(
        F.max(F.struct("pull", "node"))["node"].alias("centre")
    )
    members = lookup(scored_members, centres, "bucket", "inner").select(
        "bucket", "node", "n_shingles", "centre"
    )
    members = materialize_to_parquet(members, "minhash-members")
    roots = connected_components(_link_to_centres(members, nodes, minhash, index))

    with_components = _with_component(
        _with_component(members, roots, "node", "component"), roots, "centre", "main"
    )
    with_components = materialize_to_parquet(
        with_components.withColumn("inside", F.expr("component = main")).drop(
            "centre", "main"
        ),
        "minhash-placed",
    )
    tiles = lookup(
        _assign_tiles(with_components, block_weight),
        nodes.select("node", "signature"),
        "node",
    )
    edges = _verify_candidates(
        lookup(_find_candidates(tiles, index), nodes.select("node", "text"), "node"),
        minhash,
    )
    merged_roots = connected_components(edges)
    updated_roots = _with_component(
        roots.toDF("node", "component"), merged_roots, "component", "merged"
    )
    return (
        updated_roots.select("node", "merged").union(merged_roots).toDF("node", "root")
    )


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_weight: int = 1 << 20
) -> DataFrame:
    """Cluster near duplicates and return `n_shingles`, `component_id` and `kept` for each `doc_id`.

    `component_id` is the smallest id in the connected component, and `kept` is true for the document with that id.

    Full texts are compared after ASCII lowercasing. A text that is null or has no words never matches. Rows with a
    null id are excluded. If several rows share an id, the text with the most shingles represents the document. Other
    columns are ignored, and empty input produces empty output. A task compares two blocks of about `block_weight`
    shingles at a time.
    """
    with_sketch = _with_document_version(
        documents.filter("doc_id IS NOT NULL"),
        map_text_chunks(minhash.sketch, SKETCH_SCHEMA).alias("sketch"),
    )
    sketches = keep_greatest(
        with_sketch.select("doc_id", "sketch.*", "version"), ["doc_id"]
    )
    sketches = materialize_to_parquet(sketches, "minhash-sketches")
    representative = F.min(
        F.struct(F.col("doc_id").alias("node"), "version", "n_shingles", "signature")
    ).alias("first")
    distinct_sketches = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(representative)
        .select("fingerprint", "first.*")
    )
    distinct_sketches = materialize_to_parquet(distinct_sketches, "minhash-classes")

    document_nodes = lookup(
        sketches.drop("signature"),
        distinct_sketches.select("fingerprint", "node"),
        "fingerprint",
    )
    document_nodes = document_nodes.withColumn("node", F.coalesce("node", "doc_id"))
    clustered = _with_component(
        document_nodes,
        _find_component_roots(documents, distinct_sketches, minhash, block_weight),
        "node",
        "component_id",
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_weight: int = 1 << 20
) -> DataFrame:
    """Drop the documents that `near_duplicate_groups` does not keep, preserving all columns and rows with a null id."""
    groups = near_duplicate_groups(documents, minhash, block_weight)
    duplicate_ids = broadcast_if_small(
        materialize_to_parquet(
            groups.filter("NOT kept").select("doc_id"), "near-copies"
        )
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
