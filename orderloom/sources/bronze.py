"""Bronze layer storage: master data and ERP history as CSV, and raw agent replies as JSON."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources import storage
from orderloom.sources.documents import decoded_file_name
from orderloom.sources.logs import JSON_OPTIONS
from orderloom.sources.schemas import EXTRACTION_REPLIES, SCHEMAS

# UTF-8 with a header row and quotes escaped by doubling; values are never trimmed.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so file size determines the size of each read task.
_RECORDS_PER_FILE = 100_000
_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class BronzeFolder:
    """A folder of `<table>.csv` and `<table>.json` datasets, each a single file or a folder of files.

    Extraction replies may instead be stored in an `extraction_replies.files` folder, one raw file per reply.
    """

    spark: SparkSession
    folder: str

    def has_csv(self, table_name: str) -> bool:
        return storage.exists(self.spark, self._path(table_name, "csv"))

    def has_replies(self, table_name: str = EXTRACTION_REPLIES) -> bool:
        return storage.exists(
            self.spark, self._path(table_name, "json")
        ) or self._has_reply_files(table_name)

    def read_csv(self, table_name: str) -> DataFrame:
        """Read a master or history table. Quoted fields may span lines and unquoted fields may contain a quote.

        Each file is read by a single task, so large files are repartitioned before any further processing.
        """
        path = self._path(table_name, "csv")
        df = (
            self.spark.read.schema(SCHEMAS[table_name])
            .options(**_CSV_OPTIONS, multiLine="true")
            .csv(path)
        )
        if storage.mean_file_size(self.spark, path) <= _TASK_BYTES:
            return df
        return df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    def land_csv(self, table_name: str, df: DataFrame) -> None:
        """Write a master or history table, overwriting any existing data."""
        writer = df.write.options(
            **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=_RECORDS_PER_FILE
        )
        writer.mode("overwrite").csv(self._path(table_name, "csv"))

    def read_replies(self, table_name: str = EXTRACTION_REPLIES) -> DataFrame:
        """Read raw replies stored as one file or one JSON record per reply, preserving line breaks."""
        if self._has_reply_files(table_name):
            return read_reply_files(self.spark, self._path(table_name, "files"))
        return (
            self.spark.read.schema(SCHEMAS[table_name])
            .options(**JSON_OPTIONS)
            .json(self._path(table_name, "json"))
        )

    def land_replies(self, df: DataFrame, table_name: str = EXTRACTION_REPLIES) -> None:
        """Append raw replies to the table."""
        df.write.options(**JSON_OPTIONS).mode("append").json(
            self._path(table_name, "json")
        )

    def _has_reply_files(self, table_name: str) -> bool:
        return table_name == EXTRACTION_REPLIES and storage.exists(
            self.spark, self._path(table_name, "files")
        )

    def _path(self, table_name: str, extension: str) -> str:
        return storage.join_path(self.folder, f"{table_name}.{extension}")


def read_reply_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read replies stored one per file as `<document file name>.json` into the replies table schema.

    The document's file name is used as `document_id`, and the reply file's modification time as `received_at`.
    """
    reader = spark.read.options(
        wholetext="true", recursiveFileLookup="true", pathGlobFilter="*.json"
    )
    document_name = F.regexp_replace(decoded_file_name(), r"\.json\z", "")
    return (
        reader.format("text")
        .load(folder)
        .select(
            F.xxhash64("_metadata.file_path", "value").alias("reply_id"),
            document_name.alias("document_id"),
            document_name.alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("reply"),
        )
    )
