"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the last
preserve the input columns, whatever their names. Texts are never truncated, and an empty input produces an empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.language_id import LETTER, train_language_model
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.queries import read_table, standard_mix, standard_vocabulary
from orderloom.sources.storage import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.4


def _wrap_rows(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in `original` to avoid column name collisions."""
    return docs.select(*required_columns, F.struct("*").alias("original"))


def _unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the original rows with the operator's `text`, recomputing `n_chars` where the text changed."""
    document = F.col("original").withField("text", F.col("text"))
    if "n_chars" in df.schema["original"].dataType.names:
        document = document.withField(
            "n_chars",
            F.expr("if(text <=> original.text, original.n_chars, length(text))"),
        )
    return df.select(document.alias("document")).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score too low for every labelled language in the corpus.

    Null and empty texts are dropped. Rows without `lang` are excluded from training but still scored. Rows with a null
    id and duplicates are scored normally. If no row has a `lang`, every text containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    return (
        model.identify(_wrap_rows(docs, "text"))
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("original.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines and drop documents that have no words left.

    The occurrence in the document with the smallest id is kept. Null and blank texts are dropped, rows with a null id
    keep all their lines, and rows with the same id and text get the same result.
    """
    deduplicated_df = remove_repeated_lines(_wrap_rows(docs, "doc_id", "text"))
    return _unwrap_rows(deduplicated_df.filter(F.col("text").rlike(r"\S")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Texts without words and rows with a null id never match and are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. A document sampled twice produces two rows.

    Null is treated as a separate source and texts without words are dropped. Duplicate and null-id rows all count.
    """
    return _unwrap_rows(
        standard_mix(_wrap_rows(docs, "doc_id", "text", "source")).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return the token ids as segments of 4,096-token sequences.

    A null or empty text yields only the end token id. Duplicate rows and rows with a null id are also packed.
    """
    return pack_documents(docs, standard_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents` in `sf_dir`, storing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
