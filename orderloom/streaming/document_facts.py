"""Incrementally update the fact table's document lines from the Silver validation and correction streams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import facts, silver
from orderloom.plans.inputs import Masters
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import SILVER_TABLES
from orderloom.sources.storage import checkpointed, join_path
from orderloom.streaming.arrivals import LandingZone, start


class DocumentFactStream:
    """Maintains `lines` (the fact rows of all documents) and `winners` (the source version of each document's lines)."""

    def __init__(
        self, spark: SparkSession, folder: str, masters: Masters, run_time: datetime
    ) -> None:
        self.folder = folder
        self.masters = masters.checkpointed()
        self.run_time = run_time
        self.winners = KeyedTable(
            spark,
            join_path(folder, "winners"),
            silver.FINAL_ORDER_SCHEMA,
            ["document_id"],
        )
        self.lines = KeyedTable(
            spark, join_path(folder, "lines"), facts.FACT_SCHEMA, ["order_key"]
        )

    def start(
        self, landing_zone: LandingZone, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            silver.get_gold_candidates(*map(landing_zone.stream, SILVER_TABLES)),
            self.apply,
            self.folder,
            interval,
        )

    def apply(self, candidates: DataFrame, batch_id: int) -> None:
        """Upsert the fact lines of documents that are new or have a higher-ranked version in this batch.

        `lines` is written before `winners`, so if the job stops in between, the replay selects the same versions.
        """
        self.winners.recover()
        stored_versions = self.winners.rows_of(candidates)
        all_versions = candidates.withColumn("stored", F.lit(False)).unionByName(
            stored_versions.withColumn("stored", F.lit(True))
        )
        new_versions = checkpointed(
            silver.winners(all_versions).filter("NOT stored").drop("stored")
        )
        fact_rows = facts.to_fact(
            facts.build_document_lines(new_versions, self.run_time), *self.masters
        )
        self.lines.upsert(
            fact_rows, keys=new_versions.select(facts.document_order_key())
        )
        self.winners.upsert(new_versions)
