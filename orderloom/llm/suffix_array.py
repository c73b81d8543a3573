"""A generalized suffix array over many symbol sequences, built and queried with Spark.

The input has one row per symbol: its `sequence`, a consecutive `position`, and the `symbol`, a 64-bit hash.
`sequence` may be of any sortable type. A suffix is *earlier* than another if it sorts first by (sequence, position).
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import hash_range, range_count, with_prefix_sum
from orderloom.operators.relational import lookup
from orderloom.sources.storage import materialize_to_parquet

MAX_BLOCK_SIZE = 1 << 20


def _refine_ranks(
    suffixes: DataFrame, key: str, key_range: Column, depth: int
) -> DataFrame:
    """Break rank ties using `key`, which distinguishes tied suffixes by their first `depth` symbols."""
    groups = (
        suffixes.filter("depth IS NULL")
        .groupBy("rank", key)
        .agg(F.count("*").alias("size"))
    )
    with_offsets = lookup(
        suffixes,
        with_prefix_sum(groups, ["rank"], key, key_range, "size"),
        ["rank", key],
    )
    resolved_depth = F.when((F.col("size") == 1) | (F.col("remaining") < depth), depth)
    return with_offsets.select(
        "sequence",
        "position",
        "symbol",
        "remaining",
        (F.col("rank") + F.zeroifnull("before")).alias("rank"),
        F.coalesce("depth", resolved_depth).alias("depth"),
    )


def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Add the `rank` of the suffix starting at each symbol, defined as the number of smaller suffixes.

    `symbols` must also have `remaining`, the suffix length. Uses prefix doubling (Manber and Myers, 1993): suffixes
    sorted by h symbols are sorted by 2h using the rank h positions ahead. A suffix is resolved at the `depth` where it
    becomes unique or has ended. A sequence leaves the loop once all its suffixes are resolved, so a long repeat adds
    iterations only for the sequences that contain it.
    """
    num_ranges = range_count(symbols)
    range_width = symbols.count() // num_ranges + 1
    initial_ranks = symbols.withColumns(
        {"rank": F.lit(0).cast("long"), "depth": F.lit(None).cast("int")}
    )
    suffixes = _refine_ranks(
        initial_ranks, "symbol", hash_range("symbol", num_ranges), 1
    )
    depth = 1
    resolved_dfs = []
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    while True:
        lookahead_cols = {
            "ahead": F.lead("rank", depth, -1).over(sequence_window),
            "open": F.max(F.isnull("depth")).over(unbounded_window),
        }
        rank_pairs = materialize_to_parquet(
            suffixes.withColumns(lookahead_cols), "suffix-ranks"
        )
        resolved_dfs.append(rank_pairs.filter("NOT open").drop("ahead", "open"))
        if rank_pairs.filter("open").isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)
        depth *= 2
        suffixes = _refine_ranks(
            rank_pairs.filter("open"),
            "ahead",
            F.floor(F.col("ahead") / range_width),
            depth,
        )


def lcp_array(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the earliest suffix per `rank` with `lcp`, its longest common prefix length with the next smaller suffix.

    Adjacent suffix pairs with the same offset between the same two sequences lie on one diagonal and share their
    comparisons, so a repeat of n symbols takes O(n) comparisons rather than O(n^2).
    """
    compare_limit = F.least("depth", F.col("remaining") + 1).alias("reach")
    earliest = F.min(F.struct("sequence", "position", "symbol", compare_limit))
    grouped = suffixes.groupBy("rank").agg(
        earliest.alias("first"), F.count("*").alias("size")
    )
    entries = materialize_to_parquet(
        grouped.select("rank", "size", "first.*"), "suffix-array"
    )
    predecessors = entries.selectExpr(
        "rank + size AS rank",
        "symbol",
        "sequence AS other",
        "position AS other_position",
        "reach AS other_reach",
    )
    diagonal_window = Window.partitionBy("sequence", "other", "shift")
    adjacent_pairs = entries.join(predecessors, ["rank", "symbol"]).withColumn(
        "shift", F.expr("other_position - position")
    )
    next_start = F.lead("position").over(diagonal_window.orderBy("position"))
    stop = F.least(F.expr("position + least(reach, other_reach)"), next_start)
    compare_positions = adjacent_pairs.withColumn("stop", stop).selectExpr(
        "sequence",
        "other",
        "shift",
        "rank",
        "position AS start",
        "explode(sequence(position, stop - 1)) AS position",
    )
    symbol_lookup = symbols.select("sequence", "position", "symbol")
    symbol_pairs = lookup(
        lookup(compare_positions, symbol_lookup, ["sequence", "position"]).withColumn(
            "other_position", F.expr("position + shift")
        ),
        symbol_lookup.toDF("other", "other_position", "other_symbol"),
        ["other", "other_position"],
    )
    next_mismatch = F.min(F.expr("if(symbol = other_symbol, NULL, position)")).over(
        diagonal_window.orderBy(F.desc("position"))
    )
    lcp_by_rank = (
        symbol_pairs.withColumn("lcp", next_mismatch - F.col("position"))
        .filter("position = start")
        .select("rank", "lcp")
    )
    return entries.join(lcp_by_rank, "rank", "left").selectExpr(
        "rank", "sequence", "position", "symbol", "zeroifnull(lcp) AS lcp"
    )


def _earlier_match_lengths(corpus_order: list[int], lcps: list[int]) -> list[int]:
    """Return, for each suffix in rank order, the depth of the deepest LCP interval in which it is not the earliest.

    Intervals are traversed bottom-up with a stack. When two merge, the later of their earliest suffixes is assigned
    its match length.
    """
    match_lengths, stack = [0] * len(corpus_order), []
    for earliest, lcp in enumerate([*lcps[1:], 0]):
        while stack and stack[-1][0] >= lcp:
            depth, candidate = stack.pop()
            earliest, later = (
                (earliest, candidate)
                if corpus_order[earliest] < corpus_order[candidate]
                else (candidate, earliest)
            )
            match_lengths[later] = depth
        stack.append((lcp, earliest))
    return match_lengths


def _scan_lcp_intervals(entries: DataFrame, group_key: Column) -> DataFrame:
    """Update `matched` with longer matches within each group of adjacent entries, and flag possible matches outside it.

    An entry is flagged `exposed` if no earlier suffix lies between it and one end of the group. Its `lcp` is recomputed
    against the previous exposed entry, so the exposed entries form an LCP array of their own.
    """

    def scan_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        corpus_order = table["age"].to_numpy()
        lcps = table["lcp"].to_numpy().copy()
        match_lengths = np.maximum(
            table["matched"].to_numpy(),
            _earlier_match_lengths(corpus_order.tolist(), lcps.tolist()),
        )
        is_exposed = (corpus_order == np.minimum.accumulate(corpus_order)) | (
            corpus_order == np.minimum.accumulate(corpus_order[::-1])[::-1]
        )
        lcps[is_exposed] = np.minimum.reduceat(
            lcps, np.append(0, np.flatnonzero(is_exposed)[:-1] + 1)
        )
        passthrough_cols = {
            name: table[name] for name in ("rank", "sequence", "position", "symbol")
        }
        return pa.table(
            passthrough_cols
            | {
                "lcp": lcps,
                "matched": match_lengths.astype(np.int32),
                "exposed": is_exposed,
            }
        )

    schema_df = entries.select(
        "rank",
        "sequence",
        "position",
        "symbol",
        "lcp",
        "matched",
        F.lit(True).alias("exposed"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy("sequence", "position")
    )
    numbered_entries = entries.withColumn("group", group_key).withColumn(
        "age", row_number
    )
    return numbered_entries.groupBy("group").applyInArrow(
        scan_group, schema_df.schema.toNullable()
    )


def longest_earlier_matches(
    suffixes: DataFrame, entries: DataFrame, block_size: int | None = None
) -> DataFrame:
    """Return `sequence`, `position` and `matched`, the length of the longest prefix shared with an earlier suffix.

    Suffixes with no match are omitted. The LCP array `entries` is scanned in blocks, by default a few per shuffle
    partition. Because symbols are hashes, only about log(block size) entries per block can match outside it. A second
    pass over those entries, grouped by first symbol, resolves the intervals that span blocks.
    """
    block_size = block_size or min(
        suffixes.count() // range_count(suffixes) + 1, MAX_BLOCK_SIZE
    )
    unmatched = entries.withColumn("matched", F.lit(0))
    block_matches = materialize_to_parquet(
        _scan_lcp_intervals(unmatched, F.floor(F.col("rank") / block_size)),
        "lcp-intervals",
    )
    global_matches = block_matches.filter("NOT exposed").unionByName(
        _scan_lcp_intervals(block_matches.filter("exposed"), F.col("symbol"))
    )
    first_occurrences = global_matches.select(
        "rank", F.struct("sequence", "position").alias("first"), "matched"
    )
    matched_expr = (
        "if(struct(sequence, position) = first, matched, remaining) AS matched"
    )
    return (
        lookup(suffixes, first_occurrences, "rank", "inner")
        .selectExpr("sequence", "position", matched_expr)
        .filter("matched > 0")
    )
