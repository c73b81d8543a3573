"""Read and write folders of source documents as binary files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.named_files import write_named_files

PDF_FILES = "*.[pP][dD][fF]"

# File systems limit names to about 255 bytes, so longer names are split across nested folders.
_NAME_PART = r"(.{200})(?=.{8})"


def decoded_file_name() -> Column:
    """Return the decoded base name of the input file, which Spark reports percent-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _scan(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter=glob_pattern
    )
    return reader.load(folder)


def read_documents(
    spark: SparkSession, folder: str, glob_pattern: str = PDF_FILES
) -> DataFrame:
    """Read documents from any folder, with the base name as `file_name` and the content hash as `document_id`."""
    return _scan(spark, folder, glob_pattern).select(
        F.sha2("content", 256).alias("document_id"),
        decoded_file_name().alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def store_documents(
    documents: DataFrame, folder: str, num_subfolders: int = 32
) -> None:
    """Write each non-empty document to `<subfolder>/@<document id>~<file name>`, URL-encoded.

    The id prevents file name collisions, and the `@` prefix prevents names that start with a dot or an
    underscore from being skipped as hidden. Documents are hash-distributed evenly across the subfolders.
    """
    encoded_name = F.concat_ws(
        "~", F.url_encode("document_id"), F.url_encode("file_name")
    )
    path = F.concat(
        F.pmod(F.xxhash64("document_id"), F.lit(num_subfolders)),
        F.lit("/@"),
        F.regexp_replace(encoded_name, _NAME_PART, "$1/&"),
    )
    files = documents.filter(F.length("content") > 0).dropDuplicates(["document_id"])
    write_named_files(files.withColumn("path", path), folder)


def read_stored_documents(
    spark: SparkSession, folder: str, glob_pattern: str = PDF_FILES
) -> DataFrame:
    """Read a folder written by `store_documents`, parsing each document's id and original name from its path."""
    name_parts = F.split(
        F.replace(F.substring_index("path", "/@", -1), F.lit("/&")), "~"
    )
    return _scan(spark, folder, glob_pattern).select(
        F.url_decode(name_parts[0]).alias("document_id"),
        F.url_decode(name_parts[1]).alias("file_name"),
        "content",
    )
