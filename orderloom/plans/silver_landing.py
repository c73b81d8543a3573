"""Upserts intake outcomes into the two Silver tables, using the schema that the Gold build expects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators import silver
from orderloom.plans.inputs import Silver, load_masters, read_input
from orderloom.plans.intake import process_orders, read_requests
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import (
    EXTRACTION_REPLIES,
    SCHEMAS,
    SILVER_CORRECTION,
    SILVER_VALIDATION,
)
from orderloom.sources.storage import PARQUET_CODEC, materialize_to_parquet
from orderloom.sources.tables import FolderTables


class SilverTables:
    """The Silver validation and correction tables, stored in one folder and upserted by `document_id`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.validations, self.corrections = (
            KeyedTable(
                spark,
                FolderTables(spark, folder).path(name),
                SCHEMAS[name],
                ["document_id"],
            )
            for name in (SILVER_VALIDATION, SILVER_CORRECTION)
        )

    def adopt(self, location: str) -> None:
        """Import externally written Silver tables into the storage layout required for upserts."""
        run_concurrently(
            self.spark,
            lambda: self.validations.upsert(
                read_input(self.spark, location, SILVER_VALIDATION)
            ),
            lambda: self.corrections.upsert(
                read_input(self.spark, location, SILVER_CORRECTION)
            ),
        )

    def recovered(self) -> Silver:
        """Complete any interrupted upsert on either table, then return both tables."""
        self.validations.recover()
        self.corrections.recover()
        return Silver(self.validations.read(), self.corrections.read())

    def land(self, outcomes: DataFrame, run_time: datetime) -> None:
        """Upsert materialized `outcomes` into both tables, replacing all existing rows for those orders.

        If an order needed no correction in this run, its previous correction is deleted. If the job is
        interrupted between the two writes, rerunning it completes the update.
        """
        run_concurrently(
            self.spark,
            lambda: self.validations.upsert(
                silver.build_validation_rows(outcomes, run_time), keys=outcomes
            ),
            lambda: self.corrections.upsert(
                silver.build_correction_rows(outcomes, run_time), keys=outcomes
            ),
        )

    def overview(self, documents: DataFrame) -> DataFrame:
        """Return the stored rows for the given documents, with summary fields extracted from their JSON."""
        columns = (
            "table_name",
            "document_id",
            "file_name",
            "status",
            "order_json",
            "validation_json",
            "landed_at",
        )
        validations = (
            self.validations.read().select(F.lit(SILVER_VALIDATION), "*").toDF(*columns)
        )
        corrections = (
            self.corrections.read().select(F.lit(SILVER_CORRECTION), "*").toDF(*columns)
        )
        rows = validations.unionByName(corrections).join(
            documents.select("document_id"), "document_id", "left_semi"
        )
        return silver.with_order_totals(silver.with_verdict(rows)).selectExpr(
            *columns[:4],
            "report_status",
            "customer_id",
            "line_count",
            "revenue AS line_total"
        )


def adopt_silver(spark: SparkSession, source_location: str, silver_folder: str) -> None:
    """Import externally written Silver tables into a folder that supports upserts."""
    SilverTables(spark, silver_folder).adopt(source_location)


def run_silver_landing(
    spark: SparkSession,
    replies_location: str,
    masters_location: str,
    silver_folder: str,
    run_time: datetime,
) -> DataFrame:
    """Validate and correct the orders in the replies, upsert them into Silver and return their outcomes."""
    requests = materialize_to_parquet(
        read_requests(read_input(spark, replies_location, EXTRACTION_REPLIES)),
        "requests",
        PARQUET_CODEC,
    )
    outcomes = process_orders(requests, load_masters(spark, masters_location))
    outcomes = materialize_to_parquet(
        outcomes.drop("customer", "catalog"), "outcomes", PARQUET_CODEC
    )
    SilverTables(spark, silver_folder).land(outcomes, run_time)
    return outcomes
