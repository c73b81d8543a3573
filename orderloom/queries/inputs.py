"""Input DataFrames shared across queries. They are built lazily, so a query scans only the tables it needs."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators import bronze, facts, routing, silver
from orderloom.operators.master_data import with_masters
from orderloom.plans.inputs import Masters, Silver
from orderloom.plans.intake import read_requests
from orderloom.sources import schemas
from orderloom.sources.storage import checkpointed
from orderloom.sources.tables import FolderTables
from orderloom.vocabulary import ORDER

# Use a fixed run timestamp so that query results are deterministic.
RUN_TIME = datetime(2026, 1, 15, tzinfo=UTC)


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self.table = FolderTables(spark, data_dir).read

    @cached_property
    def customers(self) -> DataFrame:
        return bronze.dim_customers(self.table(schemas.CUSTOMERS))

    @cached_property
    def products(self) -> DataFrame:
        return bronze.dim_products(self.table(schemas.PRODUCTS))

    @property
    def masters(self) -> Masters:
        return Masters(self.customers, self.products)

    @cached_property
    def history(self) -> DataFrame:
        return bronze.history_order_lines(*map(self.table, schemas.HISTORY_TABLES))

    @cached_property
    def silver_tables(self) -> Silver:
        return Silver(*map(self.table, schemas.SILVER_TABLES))

    @cached_property
    def final_orders(self) -> DataFrame:
        return silver.final_orders(*self.silver_tables)

    @cached_property
    def history_lines(self) -> DataFrame:
        """The subset of `lines` that comes from the order history."""
        return facts.history_lines(self.history)

    @cached_property
    def lines(self) -> DataFrame:
        """Fact table lines before validation against master data."""
        return facts.merge_document_and_history_lines(
            self.final_orders, self.history, RUN_TIME
        )

    @cached_property
    def requests(self) -> DataFrame:
        return read_requests(self.table(schemas.EXTRACTION_REPLIES))

    @cached_property
    def request_headers(self) -> DataFrame:
        """`requests` with line columns pruned. Much cheaper to read, but lines can only be counted."""
        return read_requests(self.table(schemas.EXTRACTION_REPLIES), line_columns=())

    @cached_property
    def orders(self) -> DataFrame:
        """Requests routed as orders, checkpointed because customer matching reads them twice."""
        return checkpointed(
            routing.filter_by_route(self.requests, ORDER).select(
                "document_id", "file_name", "request"
            )
        )

    @cached_property
    def orders_with_masters(self) -> DataFrame:
        orders, masters = run_concurrently(
            self._spark, lambda: self.orders, self.masters.indexed
        )
        return with_masters(orders, *masters)
