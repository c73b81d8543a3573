"""Bloom filter for approximate key membership tests without shuffling the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 21


def with_bloom_filter_flag(
    df: DataFrame, keys: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column `name` that flags rows whose `key` may be in `keys`, with no false negatives.

    Keys are hashed into a bitmap of at most `BITMAP_WORDS` rows, so it can be broadcast regardless of key count.
    The false positive rate is about 1% at a million keys and grows with more; confirm matches with an exact join.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS)).alias(
        "_word"
    )
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    flag = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return (
        df.select("*", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
        .select(*df.columns, flag.alias(name))
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for `keys`. Rows with the same `key` stay together."""
    flagged = with_bloom_filter_flag(df, keys, key, "_possible")
    return flagged.filter("_possible").drop("_possible"), flagged.filter(
        "NOT _possible"
    ).drop("_possible")
