"""Exact similarity join that finds the catalog entries sharing the most trigrams with a query phrase.

An entry that shares `n` of a query's `m` catalog trigrams must contain at least one of any `m - n + 1` of them (prefix
filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006), so only the rarest are probed. An initial probe of the
two rarest gives a lower bound on the best entry's overlap, which shortens the prefix further.

Queries and entries are joined carrying only a bitmap of their trigrams, which prunes nearly all pairs during the join.
Full trigram arrays are fetched only for the remaining distinct pairs. Long posting lists are salted into tiles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import trigrams
from orderloom.operators.relational import lookup
from orderloom.sources.storage import checkpointed

TILE_SIZE = 1_000

_BITMAP_WORD_INDICES = range(4)


def hash_trigrams(normalized_col: str) -> Column:
    """Hash trigrams to integers for faster intersection. The hash is collision-free over all possible trigrams."""
    return F.transform(trigrams(normalized_col), lambda gram: F.xxhash64(gram))


def _bitmap_columns(grams_col: str, prefix: str) -> dict[str, Column]:
    """Build the columns of a 256-bit bitmap in which each trigram sets one bit."""
    set_bit_template = "(bits, gram) -> if((gram & 255) >> 6 = {}, bits | shiftleft(1L, int(gram & 63)), bits)"
    return {
        f"{prefix}_{word_index}": F.expr(
            f"aggregate({grams_col}, 0L, {set_bit_template.format(word_index)})"
        )
        for word_index in _BITMAP_WORD_INDICES
    }


def _bits(expr_template: str) -> str:
    """Return SQL that counts the set bits in an expression over the `wanted_#` and `listed_#` bitmap columns."""
    bit_counts = (
        f"bit_count({expr_template})".replace("#", str(word_index))
        for word_index in _BITMAP_WORD_INDICES
    )
    return f"({' + '.join(bit_counts)})"


def _build_trigram_probes(
    queries: DataFrame, frequencies: DataFrame, min_score: Fraction
) -> DataFrame:
    """Return each query with its catalog trigrams as `probes`, rarest first, and its minimum overlap as `needed`."""
    query_grams = queries.withColumn("grams", hash_trigrams("wording")).selectExpr(
        "wording", "size(grams) AS gram_count", "explode_outer(grams) AS gram"
    )
    min_overlap_sql = f"int((gram_count * {min_score.numerator} + {min_score.denominator - 1}) div {min_score.denominator})"
    return (
        lookup(query_grams, frequencies, "gram", "inner")
        .groupBy("wording", "gram_count")
        .agg(
            F.expr("sort_array(collect_list(struct(frequency, gram, tiles))) AS probes")
        )
        .withColumns(
            {
                "needed": F.expr(min_overlap_sql),
                **_bitmap_columns("probes.gram", "wanted"),
            }
        )
        .filter("size(probes) >= needed")
    )


def _probe_postings(
    probe_count: str, queries: DataFrame, postings: DataFrame
) -> DataFrame:
    """Join each query to the posting lists of its first `probe_count` trigrams."""
    prefix_sql = f"inline(slice(probes, 1, {probe_count}))"
    probes = queries.selectExpr(
        "* EXCEPT (probes)", "size(probes) AS known", prefix_sql
    )
    return probes.selectExpr("*", "explode(sequence(0L, tiles - 1)) AS tile").join(
        postings, ["gram", "tile"]
    )


def _with_shared_trigram_count(
    pairs: DataFrame, queries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join (`wording`, `entry_id`) pairs to their queries and entries, and add the `shared` trigram count."""
    joined_df = lookup(
        lookup(pairs, queries, "wording", "inner"), entries, "entry_id", "inner"
    )
    return joined_df.withColumn(
        "shared", F.size(F.array_intersect("probes.gram", "entry_grams"))
    )


def find_top_candidates(
    queries: DataFrame, entries: DataFrame, min_score: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Match distinct queries to entries (`entry_id`, `entry_phrase`, ...). The caller must normalize both.

    Each result row has `wording`, its `gram_count`, the `shared` trigram count and the entry's columns. The result
    includes every entry tied for the largest overlap, provided it covers at least `min_score` of the query's
    trigrams. Lower-scoring entries may also be included, so callers should take the maximum per query.
    """
    threshold = Fraction(str(min_score))
    if not 0 < threshold <= 1:
        raise ValueError(f"min_score must be above 0 and at most 1, not {min_score}")
    indexed_entries = checkpointed(
        entries.withColumn("entry_grams", hash_trigrams("entry_phrase"))
    )
    bitmap_cols = _bitmap_columns("entry_grams", "listed")
    entry_grams = indexed_entries.withColumns(bitmap_cols).select(
        "entry_id", *bitmap_cols, F.explode("entry_grams").alias("gram")
    )
    gram_counts = entry_grams.groupBy("gram").agg(F.count("*").alias("frequency"))
    frequencies = gram_counts.withColumn(
        "tiles", F.ceil(F.col("frequency") / tile_size)
    )
    postings = lookup(entry_grams, frequencies.filter("tiles > 1"), "gram").selectExpr(
        *entry_grams.columns, "pmod(xxhash64(entry_id), ifnull(tiles, 1)) AS tile"
    )

    query_probes = checkpointed(_build_trigram_probes(queries, frequencies, threshold))
    excess_overlap_sql = f"256 * {_bits('wanted_# & listed_#')} - {_bits('wanted_#')} * {_bits('listed_#')}"
    estimated_best_entry = F.expr(f"max_by(entry_id, {excess_overlap_sql}) AS entry_id")
    initial_matches = _with_shared_trigram_count(
        _probe_postings("2", query_probes, postings)
        .groupBy("wording")
        .agg(estimated_best_entry),
        query_probes,
        indexed_entries,
    )
    bounded_queries = initial_matches.withColumn(
        "needed", F.greatest("needed", "shared")
    ).select(*query_probes.columns)
    candidate_pairs = (
        _probe_postings("size(probes) - needed + 1", bounded_queries, postings)
        .filter(f"known - {_bits('wanted_# & ~listed_#')} >= needed")
        .select("wording", "entry_id", "needed")
        .distinct()
    )
    scored_pairs = _with_shared_trigram_count(
        candidate_pairs, query_probes.drop("needed"), indexed_entries
    )
    return scored_pairs.filter("shared >= needed").select(
        "wording", "gram_count", "shared", *entries.columns
    )
