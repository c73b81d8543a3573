"""Audits the data quality of a Bronze load."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import load_audit
from orderloom.plans.inputs import read_input
from orderloom.sources.schemas import BRONZE_TABLES
from orderloom.sources.storage import checkpointed
from orderloom.sources.tables import open_tables

QUARANTINE = "bronze_quarantine"


def audit_bronze(
    spark: SparkSession, bronze_location: str, output_location: str
) -> DataFrame:
    """Overwrite the quarantine table with the dropped and unparseable rows, and return the counts per table."""
    raw_tables = {
        name: read_input(spark, bronze_location, name) for name in BRONZE_TABLES
    }
    load_outcomes = checkpointed(load_audit.classify_load_outcomes(raw_tables))
    open_tables(spark, output_location).replace(
        QUARANTINE, load_audit.filter_quarantined_rows(load_outcomes)
    )
    return load_audit.summarize_load(load_outcomes, BRONZE_TABLES)
