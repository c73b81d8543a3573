"""Strict parsing and lossless serialisation of the JSON that agents exchange."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import expr_with_bindings
from orderloom.functions.text import strip

_CODE_FENCE = "```"


def unfence(reply: Column) -> Column:
    """Trim a reply and, if it starts with a code fence, extract the first fenced block.

    A null reply is treated as an empty string.
    """
    text = strip(F.ifnull(reply, F.lit("")))
    block = F.regexp_replace(
        F.split_part(text, F.lit(_CODE_FENCE), F.lit(2)), "^json", ""
    )
    is_bare_json = reply.startswith("{") & reply.endswith("}")
    return (
        F.when(is_bare_json, reply)
        .when(text.startswith(_CODE_FENCE), strip(block))
        .otherwise(text)
    )


def parse_json_object(df: DataFrame, text: Column | str) -> Column:
    """Parse a string column of `df` as a variant, returning null unless it holds exactly one JSON object.

    Spark's parser ignores anything after the first complete value. To detect trailing content, the text is wrapped in
    an array whose second element must be a checksum of the text, which the input cannot have supplied itself.

    For duplicate keys, the last value is used. Spark only exposes this as a config option, so this function sets it
    on the session of `df` as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    unwrap_sql = "if(try_variant_get(sealed, '$[1]', 'bigint') = seal, variant_get(sealed, '$[0]'), NULL)"
    return F.when(
        F.rlike(text, F.lit(r"^\s*\{")),
        expr_with_bindings(unwrap_sql, sealed=wrapped, seal=checksum),
    )


def json_field(variant: Column | str, path: str, data_type: str = "string") -> Column:
    """Extract a variant field. Any JSON value casts to string; for other types, parts that fail to cast are null."""
    return F.try_variant_get(variant, f"$.{path}", data_type)


def to_json_string(value: Column | str) -> Column:
    """Serialise a struct to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
