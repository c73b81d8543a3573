"""Corpus operators with production settings, exposed as `(spark, data_dir)` functions over Parquet tables."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.counting import score_documents
from orderloom.llm.cover_tree import exact_top_k
from orderloom.llm.language_id import train_language_model
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.mixing import SourceMix
from orderloom.llm.near_dedup import near_duplicate_groups
from orderloom.llm.packing import pack_documents
from orderloom.llm.partition_index import PartitionIndex
from orderloom.llm.ppm import PartialMatchModel
from orderloom.llm.quality import train_quality_model
from orderloom.llm.tokenizing import Vocabulary
from orderloom.llm.warc import WebArchive
from orderloom.llm.word_frequencies import WordFrequencies
from orderloom.sources.storage import join_path, create_scratch_folder

# Pages have no timestamp, so use a fixed one to keep the records reproducible across runs.
CAPTURE_TIME = datetime(2026, 1, 15, tzinfo=UTC)
SOURCE_WEIGHT_CYCLE = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def reference_sql(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for the query `name`."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def held_out(num_folds: int) -> Column:
    """Return a predicate selecting the holdout fold, one of `num_folds` folds assigned by hashing `doc_id`."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


def standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus size, capped at two epochs.

    Sources are sorted by name, nulls last, and assigned the repeating weights 3, 1, 2.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHT_CYCLE))[source_index % len(SOURCE_WEIGHT_CYCLE)]
    weights = documents.select("source").distinct().withColumn("weight", weight)
    return SourceMix(documents, weights, share=1.5, max_epochs=2)


def standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.from_file(path, end_id=2, by_word=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a model trained only on heuristic labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_quality_model(documents).score(documents).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through its index and return each record's metadata."""
    archive = WebArchive(spark, create_scratch_folder(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"), CAPTURE_TIME)
    records = archive.records(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 by inner product for every 50th vector, with components quantized to floor(256 * x)."""
    quantized = F.expr(
        "transform(embedding, x -> if(abs(double(x)) < 1e15, floor(256 * double(x)), NULL))"
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus; return each document's remaining text and removed spans."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 by inner product for every 20th vector, using learned partitions."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PartitionIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences; return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), standard_vocabulary()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word-frequency and PPM models trained on 90% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    train_df = documents.filter(~held_out(10))
    scores = score_documents(
        documents, WordFrequencies(train_df), PartialMatchModel(train_df)
    )
    return scores.select("doc_id", held_out(10).alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return standard_mix(read_table(spark, data_dir, "documents")).allocation()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(5)
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return model.identify(documents.select("doc_id", "held_out", "text")).drop("text")
