"""Read and write CSV exports for the ERP and reporting tools: semicolon-delimited UTF-8 with a byte order mark (BOM)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
RECORDS_PER_FILE = 200_000

_DIALECT = {
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
# The CSV writer quotes the first field if it starts with the comment character. Using the quote character as the
# comment character avoids unnecessary quoting.
_WRITER_OPTIONS = {**_DIALECT, "emptyValue": "", "comment": '"'}

_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'
_FIRST_FIELD_PATTERN = r'^(?:[^";]++|"[^"]*+")*+'


def write_files(
    df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Overwrite `folder` with CSV files, each with a BOM and header. `records_per_file=0` writes one file per task."""
    boolean_columns = {
        name: F.initcap(df[name].cast("string"))
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    first_column, *other_columns = df.columns
    export_df = df.withColumns(boolean_columns).toDF(
        BYTE_ORDER_MARK + first_column, *other_columns
    )
    writer = export_df.write.options(
        **_WRITER_OPTIONS, header="true", maxRecordsPerFile=records_per_file
    )
    writer.mode("overwrite").csv(folder)


def encode_csv_file(header: Sequence[str], records: Column) -> Column:
    """Encode an array of structs as the bytes of one CSV file, including the BOM and header."""
    body = F.array_join(
        F.transform(records, lambda record: F.to_csv(record, _WRITER_OPTIONS)), "\n"
    )
    return F.concat(
        F.lit(BYTE_ORDER_MARK + ";".join(header) + "\n"), body, F.lit("\n")
    ).cast("binary")


def read_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read exported CSV files with the given schema. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, header="true", multiLine="true")
        .csv(folder)
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw data record (`csv_record`) with the value of its first field (`row_key`).

    Files are read whole, which is safe because the number of records per file is capped.
    """
    records = F.posexplode(
        F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 1)
    ).alias("position", "csv_record")
    first_field = F.regexp_extract("csv_record", _FIRST_FIELD_PATTERN, 0)
    return (
        spark.read.text(folder, wholetext=True)
        .select(records)
        .filter("position > 0")
        .select(
            F.regexp_replace(first_field, r'^"|"(")|"\z', "$1").alias("row_key"),
            "csv_record",
        )
    )
