"""An exact nearest-neighbour join on edit distance that avoids an all-pairs comparison.

Three filters prune candidates without false negatives:

* Pigeonhole blocking (Li, Deng, Wang and Feng, Pass-Join, VLDB 2011). Each indexed string is split into `edits + 1`
  segments. A string within `r` edits must contain one of any `r + 1` segments, near the same position.
* Two-pass search. Most misspellings are within one or two edits and only need to probe the last segments. This
  avoids the skewed blocks of the leading segments, where company names share industry terms. Only unresolved
  queries are searched at the full distance.
* Character and bigram bitmaps, which reject nearly all false candidates before the distance is computed.

Skewed blocks are salted into tiles so that no single task processes a whole large block.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.binding import sql_let
from orderloom.operators.relational import lookup
from orderloom.sources.storage import materialize_to_parquet

NEAR_EDITS = 2
TILE_SIZE = 1_000

_UNBOUNDED_EDITS = 2**31 - 1
_PAIR_BITMAPS = [f"pairs_{word}" for word in range(4)]
_SIGNATURE = ["text", "size", "letters", *_PAIR_BITMAPS]


def _with_bitmaps(texts: DataFrame) -> DataFrame:
    """Add character (up to three occurrences) and bigram bitmaps. An edit clears at most 1 and 2 bits respectively."""
    occurrence = (
        "int(letter <=> get(sorted, i - 1)) + int(letter <=> get(sorted, i - 2))"
    )
    char_bitmap = sql_let(
        f"""aggregate(transform(sorted, (letter, i) -> ascii(letter) + 26 * ({occurrence})),
            0L, (bits, bit) -> bits | shiftleft(1L, bit))""",
        sorted="sort_array(split(text, ''))",
    )
    bigrams = "transform(regexp_extract_all(concat('^', text, '$'), '(?s)(?=(..))'), pair -> hash(pair) & 255)"
    bigram_bitmaps = (
        f"aggregate(pairs, 0L, (bits, bit) -> if(bit >> 6 = {word}, bits | shiftleft(1L, bit), bits)) AS {name}"
        for word, name in enumerate(_PAIR_BITMAPS)
    )
    hashed = texts.selectExpr("text", f"{bigrams} AS pairs")
    return hashed.selectExpr(
        "text", "length(text) AS size", f"{char_bitmap} AS letters", *bigram_bitmaps
    )


def _bitmap_difference_sql(bitmaps: list[str]) -> str:
    """Build SQL that counts the bits set only in `wanted` and only in `known`, and takes the larger count."""

    def count_exclusive_bits(left: str, right: str) -> str:
        return " + ".join(
            f"bit_count({left}.{bitmap} & ~{right}.{bitmap})" for bitmap in bitmaps
        )

    return f"greatest({count_exclusive_bits('wanted', 'known')}, {count_exclusive_bits('known', 'wanted')})"


def _segment_block_sql(shift: str) -> str:
    """Build the blocking key SQL for the substring of `text` at segment `part` of a string of length `span`."""
    start = "part * span div (edits + 1)"
    end = "(part + 1) * span div (edits + 1)"
    substring = f"substr(text, int({start} + {shift} + 1), int({end} - {start}))"
    return f"if(is_cut, xxhash64(span, part, {substring}), span) AS block"


@dataclass(frozen=True)
class _EditDistanceSearch:
    """Edit distance search steps for a given similarity threshold and count of indexed strings per length."""

    similarity: Fraction
    known_lengths: Mapping[int, int]

    def segments(self, known: DataFrame) -> DataFrame:
        return (
            self._with_cuts(known.selectExpr("*", "bigint(size) AS span"))
            .selectExpr("*", "explode(sequence(0, if(is_cut, edits, 0))) AS part")
            .selectExpr(*_SIGNATURE, _segment_block_sql("0"))
        )

    def probes(self, queries: DataFrame, max_edits: int) -> DataFrame:
        """For each candidate length, generate probes for the query substrings that could match the last segments."""
        num, denom = self.similarity.as_integer_ratio()
        lengths = f"sequence((size * {num}L + {denom - 1}) div {denom}, size * {denom}L div {num})"
        spans = queries.selectExpr("*", f"explode({lengths}) AS span").filter(
            F.col("span").isin(*self.known_lengths)
        )
        shifts = "sequence(greatest(later - radius, surplus - later), least(radius - later, surplus + later))"
        return (
            self._with_cuts(spans)
            .filter(f"abs(size - span) <= {max_edits}")
            .selectExpr(
                "*",
                f"if(is_cut, least(edits, {max_edits}), 0) AS radius",
                "if(is_cut, size - span, 0) AS surplus",
            )
            .selectExpr("*", "explode(sequence(0, radius)) AS later")
            .selectExpr("*", "edits - later AS part", f"explode({shifts}) AS shift")
            .selectExpr(*_SIGNATURE, _segment_block_sql("shift"))
        )

    def closest(self, probes: DataFrame, segments: DataFrame) -> DataFrame:
        num, denom = (1 - self.similarity).as_integer_ratio()
        max_length = "greatest(wanted.size, known.size)"
        max_edits = f"int({max_length} * {num}L div {denom})"
        similarity_rank = F.rank().over(
            Window.partitionBy("wanted_text").orderBy(F.desc("similarity"))
        )
        return (
            probes.alias("wanted")
            .join(segments.alias("known"), ["block", "tile"])
            .filter(
                f"{_bitmap_difference_sql(_PAIR_BITMAPS)} <= 2 * {max_edits} AND {_bitmap_difference_sql(['letters'])} <= {max_edits}"
            )
            .selectExpr(
                "wanted.text AS wanted_text",
                "known.text AS known_text",
                f"{max_length} AS longer",
                f"explode(array(levenshtein(wanted.text, known.text, {max_edits}))) AS distance",
            )
            .filter("distance >= 0")
            .selectExpr(
                "wanted_text", "known_text", "1 - distance / longer AS similarity"
            )
            .withColumn("place", similarity_rank)
            .filter("place = 1")
            .drop("place")
            .distinct()
        )

    def _with_cuts(self, spans: DataFrame) -> DataFrame:
        """Add the maximum `edits` for an indexed string of length `span`, and whether it is segmented (`is_cut`).

        The probe count is quadratic in the number of edits, so a length with no more strings than edits (typical of
        very long strings) is not segmented and forms a single block.
        """
        edits_per_char = (1 - self.similarity) / self.similarity
        segmented_lengths = [
            length
            for length, count in self.known_lengths.items()
            if count > length * edits_per_char
        ]
        edits = F.expr(
            f"int(span * {edits_per_char.numerator} div {edits_per_char.denominator})"
        )
        return spans.withColumns(
            {"edits": edits, "is_cut": F.col("span").isin(segmented_lengths)}
        )


class TextIndex:
    """A reusable similarity index over distinct, non-empty `text` values. The input is read several times.

    Similarity is 1 minus the Levenshtein distance divided by the longer length, and must reach `min_similarity`.
    """

    def __init__(
        self, known: DataFrame, min_similarity: float, tile_size: int = TILE_SIZE
    ) -> None:
        threshold = Fraction(str(min_similarity))
        if not 0 < threshold <= 1:
            raise ValueError(
                f"min_similarity must be above 0 and at most 1, not {min_similarity}"
            )
        self._search = _EditDistanceSearch(
            threshold, dict(known.groupBy(F.length("text")).count().collect())
        )
        segments = materialize_to_parquet(
            self._search.segments(_with_bitmaps(known)), "segments"
        )
        skewed = (
            segments.groupBy("block")
            .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
            .filter("tiles > 1")
        )
        self._crowded = materialize_to_parquet(skewed, "crowded-blocks")
        tile = "pmod(xxhash64(text), ifnull(tiles, 1)) AS tile"
        self._segments = lookup(segments, self._crowded, "block").selectExpr("*", tile)

    def closest(self, queries: DataFrame) -> DataFrame:
        """Return the most similar indexed strings for each distinct `text`, including ties.

        The result has columns `wanted_text`, `known_text` and `similarity`. `queries` is read twice.
        """
        # A first-pass match is optimal if it exceeds the similarity upper bound for strings beyond NEAR_EDITS edits.
        is_optimal = f"similarity > 1 - {NEAR_EDITS + 1} / (length(wanted_text) + {NEAR_EDITS + 1})"
        resolved = materialize_to_parquet(
            self._closest_within(queries, NEAR_EDITS).filter(is_optimal), "near-matches"
        )
        unresolved = queries.join(
            resolved.selectExpr("wanted_text AS text"), "text", "left_anti"
        )
        return resolved.unionByName(self._closest_within(unresolved, _UNBOUNDED_EDITS))

    def _closest_within(self, queries: DataFrame, max_edits: int) -> DataFrame:
        probes = lookup(
            self._search.probes(_with_bitmaps(queries), max_edits),
            self._crowded,
            "block",
        )
        replicated_probes = probes.selectExpr(
            "*", "explode(sequence(0L, ifnull(tiles, 1) - 1)) AS tile"
        )
        return self._search.closest(replicated_probes, self._segments)
