"""Loads a job's input tables from a Bronze folder, a folder of Parquet tables or a catalog database."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import bronze
from orderloom.operators.customer_matching import CustomerIndex
from orderloom.operators.document_text import union_with_letters
from orderloom.sources.bronze import BronzeFolder
from orderloom.sources.schemas import (
    CUSTOMERS,
    HISTORY_TABLES,
    INBOX,
    LETTERS,
    PRODUCTS,
    SCHEMAS,
    SILVER_TABLES,
)
from orderloom.sources.storage import checkpointed, create_empty_df
from orderloom.sources.tables import CATALOG_PREFIX, open_tables

logger = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """Raised when the requested table does not exist at the input location."""


class Masters(NamedTuple):
    """The customer and product dimensions."""

    customers: DataFrame
    products: DataFrame

    def checkpointed(self) -> "Masters":
        """The masters computed once, for a job that joins them again and again."""
        return Masters(*map(checkpointed, self))

    def indexed(self) -> "IndexedMasters":
        """Return the master data with a reusable customer index, for jobs that match more than once."""
        return IndexedMasters(CustomerIndex(self.customers), self.products)


class IndexedMasters(NamedTuple):
    """The customer index and product dimension used to match orders."""

    customers: CustomerIndex
    products: DataFrame


class Silver(NamedTuple):
    """The Silver validation and correction tables."""

    validations: DataFrame
    corrections: DataFrame


class History(NamedTuple):
    """Typed ERP order lines. `lines` is empty when `available` is false."""

    lines: DataFrame
    available: bool


def read_input(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, detecting the storage format at the location."""
    if not location.startswith(CATALOG_PREFIX):
        bronze_folder = BronzeFolder(spark, location)
        if bronze_folder.has_csv(name):
            return bronze_folder.read_csv(name)
        if bronze_folder.has_replies(name):
            return bronze_folder.read_replies(name)
    tables = open_tables(spark, location)
    if not tables.has(name):
        raise MissingInputError(f"No table {name} in {location}")
    return tables.read(name)


def load_masters(spark: SparkSession, location: str) -> Masters:
    return Masters(
        bronze.dim_customers(read_input(spark, location, CUSTOMERS)),
        bronze.dim_products(read_input(spark, location, PRODUCTS)),
    )


def load_inbox(spark: SparkSession, location: str) -> DataFrame:
    """Load the text of unprocessed inbox documents, unioned with the letters table if it exists."""
    try:
        letters = read_input(spark, location, LETTERS)
    except MissingInputError:
        letters = create_empty_df(spark, SCHEMAS[LETTERS])
    return union_with_letters(read_input(spark, location, INBOX), letters)


def load_silver(spark: SparkSession, location: str) -> Silver:
    return Silver(*(read_input(spark, location, name) for name in SILVER_TABLES))


def load_history(
    spark: SparkSession, location: str, customers: DataFrame | None = None
) -> History:
    """Load the optional ERP history. A missing table yields empty history, but an unreadable file fails the job.

    If `customers` is given, the lines also include `known_customer`.
    """
    try:
        raw_tables, available = [
            read_input(spark, location, name) for name in HISTORY_TABLES
        ], True
    except MissingInputError as exc:
        logger.warning(
            "ERP history is unavailable, going on with documents only. %s", exc
        )
        raw_tables, available = [
            create_empty_df(spark, SCHEMAS[name]) for name in HISTORY_TABLES
        ], False
    return History(bronze.history_order_lines(*raw_tables, customers), available)
