"""End-to-end pipelines: load replies or documents into Silver, build Gold from Silver and Bronze, compute metrics."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import TOTAL
from orderloom.learning.product_matcher import build_lexicon
from orderloom.operators.document_requests import parse_documents_with_prose
from orderloom.operators.facts import document_order_key
from orderloom.operators.measures import dashboard_figures, intake_figures
from orderloom.operators.silver import final_orders
from orderloom.plans.dispatch import dispatch_notices
from orderloom.plans.gold import GoldTables, build_gold
from orderloom.plans.inputs import load_inbox, load_masters
from orderloom.plans.intake import IntakeOutputs, ingest_texts
from orderloom.plans.silver_landing import SilverTables, run_silver_landing
from orderloom.sources import storage
from orderloom.sources.tables import FolderTables
from orderloom.vocabulary import FACT

logger = logging.getLogger(__name__)

FIGURES = "dashboard_figures"
FIGURES_SCHEMA = (
    "year_month string, data_origin string, validation_status string, order_count bigint, customer_count bigint, "
    f"line_count bigint, incomplete_lines bigint, revenue {TOTAL}"
)
INTAKE_FIGURES = "intake_figures"
INTAKE_FIGURES_SCHEMA = (
    f"year_month string, data_origin string, order_count bigint, line_count bigint, revenue {TOTAL}, "
    f"inbox_orders bigint, inbox_revenue {TOTAL}, prose_orders bigint, prose_revenue {TOTAL}"
)

_LANDED = "landed_orders"
_LANDED_SCHEMA = "order_key string, is_prose boolean"


def _run_folder(gold_folder: str, run_time: datetime, job_name: str) -> str:
    return storage.join_path(
        gold_folder, "_runs", f"{run_time.astimezone(UTC):%Y%m%dT%H%M%S%f}-{job_name}"
    )


def _run_stages(
    spark: SparkSession, run_folder: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run the stages in order, skipping those that have a completion marker in `run_folder`."""
    for name, run_stage in stages.items():
        marker_path = storage.join_path(run_folder, name)
        if storage.exists(spark, marker_path):
            logger.info("Stage %s of this run is already done", name)
            continue
        run_stage()
        storage.write_marker(spark, marker_path)


def run_end_to_end(
    spark: SparkSession,
    replies_location: str,
    bronze_location: str,
    silver_folder: str,
    gold_folder: str,
    run_time: datetime,
) -> DataFrame:
    """Process the extraction agent's replies through Silver and Gold, and return the stored dashboard metrics.

    `run_time` identifies the run. Rerunning with the same value resumes from the first incomplete
    stage.
    """
    gold = FolderTables(spark, gold_folder)
    stages = {
        "silver": lambda: run_silver_landing(
            spark, replies_location, bronze_location, silver_folder, run_time
        ),
        "gold": lambda: build_gold(
            spark, bronze_location, silver_folder, gold_folder, run_time
        ),
        "dashboard": lambda: gold.replace(
            FIGURES, dashboard_figures(GoldTables(spark, gold_folder).read(FACT))
        ),
    }
    _run_stages(spark, _run_folder(gold_folder, run_time, "replies"), stages)
    return gold.read(FIGURES, FIGURES_SCHEMA)


def run_documents_to_dashboard(
    spark: SparkSession,
    inbox_location: str,
    bronze_location: str,
    output_folder: str,
    silver_folder: str,
    gold_folder: str,
    sender: str,
    run_time: datetime,
) -> DataFrame:
    """Process raw documents and letters through intake, notifications, Silver and Gold; return the stored metrics.

    Free text is parsed using a product lexicon learned from the other Silver orders. See `dispatch_notices` for
    `sender`. `run_time` identifies the run. Rerunning with the same value resumes from the first incomplete stage.
    """
    gold = FolderTables(spark, gold_folder)
    silver = SilverTables(spark, silver_folder)
    run_tables = FolderTables(spark, _run_folder(gold_folder, run_time, "documents"))

    def run_intake_stage() -> None:
        documents = load_inbox(spark, inbox_location)
        masters = load_masters(spark, bronze_location).checkpointed()
        # Exclude the current batch from the lexicon so a rerun parses its documents the same way.
        other_orders = final_orders(*silver.recovered()).join(
            documents, "document_id", "left_anti"
        )
        lexicon = build_lexicon(other_orders, masters.products)
        outputs = IntakeOutputs(spark, output_folder)
        outcomes = ingest_texts(
            parse_documents_with_prose(documents), masters, outputs, run_time, lexicon
        )
        run_tables.replace(_LANDED, outcomes.select(document_order_key(), "is_prose"))
        silver.land(outcomes, run_time)

    def run_dashboard_stage() -> None:
        fact = GoldTables(spark, gold_folder).read(FACT)
        gold.replace(
            INTAKE_FIGURES,
            intake_figures(fact, run_tables.read(_LANDED, _LANDED_SCHEMA)),
        )

    stages = {
        "intake": run_intake_stage,
        "notices": lambda: dispatch_notices(spark, output_folder, sender),
        "gold": lambda: build_gold(
            spark, bronze_location, silver_folder, gold_folder, run_time
        ),
        "dashboard": run_dashboard_stage,
    }
    _run_stages(spark, run_tables.folder, stages)
    return gold.read(INTAKE_FIGURES, INTAKE_FIGURES_SCHEMA)
