"""Read and write named tables stored in a folder or a Spark catalog database."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.storage import PARQUET_CODEC, exists, join_path

CATALOG_PREFIX = "catalog:"
SEGMENT = "segment"


def _create_overwrite_writer(
    df: DataFrame, table_format: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = (
        df.write.format(table_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    if table_format == "parquet":
        writer = writer.option("compression", PARQUET_CODEC)
    return writer.partitionBy(*partition_by) if partition_by else writer


@dataclass(frozen=True)
class FolderTables:
    """Parquet tables at `<folder>/<name>.parquet`, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. `schema` is required unless the table is declared in `SCHEMAS`."""
        return (
            self.spark.read.schema(schema or SCHEMAS[name])
            .parquet(self.path(name))
            .drop(SEGMENT)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the entire table, including all existing partitions."""
        _create_overwrite_writer(df, "parquet", partition_by).save(self.path(name))


@dataclass(frozen=True)
class CatalogTables:
    """Tables in a catalog database, in any format that the cluster has a connector for."""

    spark: SparkSession
    database: str
    table_format: str = "parquet"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table using its catalog schema. `schema` is ignored."""
        return self.spark.read.table(f"{self.database}.{name}").drop(SEGMENT)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the entire table, including all existing partitions."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        partition_columns = [column for column in partition_by if column != SEGMENT]
        _create_overwrite_writer(
            df.drop(SEGMENT), self.table_format, partition_columns
        ).saveAsTable(f"{self.database}.{name}")


Tables = FolderTables | CatalogTables


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at `location`: a folder path, `catalog:<database>` or `catalog:<database>:<format>`."""
    if location.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, *location.removeprefix(CATALOG_PREFIX).split(":"))
    return FolderTables(spark, location)
