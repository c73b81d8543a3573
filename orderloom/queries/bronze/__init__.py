"""Queries that load the manually maintained master data and the ERP history."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators import bronze
from orderloom.plans.load_audit import audit_bronze
from orderloom.sources.bronze import BronzeFolder
from orderloom.sources.schemas import CUSTOMERS, HISTORY_TABLES, PRODUCTS
from orderloom.sources.storage import create_scratch_folder
from orderloom.sources.tables import FolderTables


def land_tables_as_csv(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> BronzeFolder:
    """Write the given tables to a new Bronze folder as CSV, their source format, and return the folder."""
    tables = FolderTables(spark, data_dir)
    bronze_folder = BronzeFolder(spark, create_scratch_folder(spark, "bronze"))
    run_concurrently(
        spark,
        *(
            partial(bronze_folder.land_csv, name, tables.read(name))
            for name in table_names
        )
    )
    return bronze_folder


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from the customer master CSV files."""
    return bronze.dim_customers(
        land_tables_as_csv(spark, data_dir, [CUSTOMERS]).read_csv(CUSTOMERS)
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension from the product catalog CSV files."""
    return bronze.dim_products(
        land_tables_as_csv(spark, data_dir, [PRODUCTS]).read_csv(PRODUCTS)
    )


def history_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines from the ERP's CSV exports and join them with their headers."""
    bronze_folder = land_tables_as_csv(spark, data_dir, HISTORY_TABLES)
    return bronze.history_order_lines(*map(bronze_folder.read_csv, HISTORY_TABLES))


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped and unparseable rows per Bronze table, and write those rows to a quarantine table."""
    return audit_bronze(spark, data_dir, create_scratch_folder(spark, "audit"))
