"""Incrementally updates the Gold fact table from Silver."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.dates import utc_date
from orderloom.operators import facts, silver
from orderloom.operators.relational import lookup
from orderloom.plans.gold import FACT_KEY, FACT_PARTITIONS, OF_DOCUMENTS, GoldTables
from orderloom.plans.inputs import (
    Masters,
    Silver,
    load_history,
    load_masters,
    load_silver,
)
from orderloom.sources import storage
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.storage import checkpointed
from orderloom.sources.tables import FolderTables
from orderloom.vocabulary import DIM_CUSTOMERS, DIM_DATES, DIM_PRODUCTS, FACT

PROGRESS = "silver_progress"
_PROGRESS_SCHEMA = (
    "landed_on date, row_count bigint, checksum decimal(38,0), last_landed_at timestamp"
)


def _combine_landed_rows(silver_data: Silver) -> DataFrame:
    """Union and hash Silver rows of every status, since a rejection may have replaced an accepted version."""
    rows = silver_data.validations.unionByName(
        silver_data.corrections, allowMissingColumns=True
    )
    # xxhash64 skips nulls, so include null flags to distinguish the same value in different columns.
    row_hash = (
        F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
        .cast("decimal(28,0)")
        .alias("row_hash")
    )
    return rows.select(
        "document_id", "landed_at", row_hash, utc_date("landed_at").alias("landed_on")
    )


def _compute_daily_checksums(silver_data: Silver) -> DataFrame:
    """Compute a checksum per landing date. Unlike a single high-water mark, this also detects late-arriving rows."""
    return (
        _combine_landed_rows(silver_data)
        .groupBy("landed_on")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("row_hash").alias("checksum"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def _get_changed_orders(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the old and new lines of changed orders, flagged by `is_new`. Ignores differences in `processed_at`."""
    combined_rows = checkpointed(
        old_rows.withColumn("is_new", F.lit(False)).union(
            new_rows.withColumn("is_new", F.lit(True))
        )
    )
    unmatched_rows = (
        combined_rows.groupBy(*old_rows.drop("processed_at").columns)
        .count()
        .filter("count = 1")
    )
    changed_keys = unmatched_rows.select(
        F.struct("order_key").alias("_order")
    ).distinct()
    return lookup(
        combined_rows.withColumn("_order", F.struct("order_key")),
        changed_keys,
        "_order",
        "left_semi",
    ).drop("_order")


class IncrementalGold:
    """Folder-based Gold tables, with a progress table that tracks which Silver data has been applied.

    Assumes master data and history are unchanged. Call `initialize` again after Bronze changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.gold = GoldTables(spark, folder)
        self._tables = FolderTables(spark, folder)
        self.fact = KeyedTable(
            spark, self._tables.path(FACT), facts.FACT_SCHEMA, FACT_KEY, FACT_PARTITIONS
        )
        # Overwriting the progress table, the last step of every run, also clears this marker.
        self._unfinished = storage.join_path(self._tables.path(PROGRESS), "_UNFINISHED")

    def is_initialized(self) -> bool:
        return self._tables.has(PROGRESS)

    def progress(self) -> DataFrame:
        """Return the row count and checksum, per landing date, of the Silver data applied to the fact table."""
        return self._tables.read(PROGRESS, _PROGRESS_SCHEMA)

    def initialize(
        self,
        masters: Masters,
        history: DataFrame,
        silver_data: Silver,
        run_time: datetime,
    ) -> None:
        """Run a full load of all tables."""
        checksums, *_ = run_concurrently(
            self.spark,
            lambda: checkpointed(_compute_daily_checksums(silver_data)),
            lambda: self.gold.replace(DIM_CUSTOMERS, masters.customers),
            lambda: self.gold.replace(DIM_PRODUCTS, masters.products),
        )
        self.gold.replace(
            FACT,
            self._fact_rows(
                silver.get_gold_candidates(*silver_data), history, run_time
            ),
        )
        self._finish(facts.dim_dates(self.fact.read()), checksums)

    def update(
        self, history: DataFrame, silver_data: Silver, run_time: datetime
    ) -> DataFrame:
        """Upsert the lines of documents whose final order has changed, and delete their obsolete lines.

        Returns `facts.diff_fact_rows` for those documents' lines; all other lines keep their `processed_at`.
        Progress is committed last, so a run interrupted at any point can safely be retried.
        """
        self.fact.recover()
        existing_rows = self.fact.read(OF_DOCUMENTS)
        checksums = checkpointed(_compute_daily_checksums(silver_data))
        affected_documents = checkpointed(
            self._touched_documents(silver_data, checksums)
        )
        min_document_id = affected_documents.agg(F.min("document_id")).first()[0]
        if min_document_id is None:
            return facts.diff_fact_rows(existing_rows.limit(0), existing_rows.limit(0))

        # Only the document with an empty ID can introduce or clear collisions with negative history line IDs.
        may_collide = F.lit(min_document_id == "") & F.col("line_id").cast(
            "string"
        ).startswith("-")
        stale_rows = existing_rows.join(
            affected_documents.select(facts.document_order_key()),
            "order_key",
            "left_semi",
        )
        old_rows = (
            self.fact.read(f"NOT {OF_DOCUMENTS}")
            .filter(may_collide)
            .unionByName(stale_rows)
        )
        candidates = lookup(
            silver.get_gold_candidates(*silver_data),
            affected_documents,
            "document_id",
            "left_semi",
        )
        changed_rows = checkpointed(
            _get_changed_orders(
                old_rows,
                self._fact_rows(candidates, history.filter(may_collide), run_time),
            )
        )
        removed_rows, added_rows = (
            changed_rows.filter(F.col("is_new") == is_new).drop("is_new")
            for is_new in (False, True)
        )

        was_interrupted = storage.exists(self.spark, self._unfinished)
        storage.write_marker(self.spark, self._unfinished)
        self.fact.upsert(
            added_rows,
            keys=changed_rows,
            within="true" if min_document_id == "" else OF_DOCUMENTS,
        )
        self._finish(
            (
                facts.dim_dates(self.fact.read())
                if was_interrupted
                else self._dates_after(removed_rows, added_rows)
            ),
            checksums,
        )
        return facts.diff_fact_rows(removed_rows, added_rows)

    def _dates_after(self, removed_rows: DataFrame, added_rows: DataFrame) -> DataFrame:
        """Return the updated date dimension, querying the fact table only for dates that may no longer have rows.

        Those dates are safe to collect because their number is bounded by the calendar.
        """
        removed_date_ids = [
            date_id
            for (date_id,) in removed_rows.select("date_id")
            .dropna()
            .subtract(added_rows.select("date_id"))
            .collect()
        ]
        needs_recheck = F.col("date_id").isin(removed_date_ids)
        years = {f"'{date_id // 10_000}'" for date_id in removed_date_ids} or {"NULL"}
        remaining_rows = self.fact.read(f"order_year IN ({', '.join(years)})").filter(
            needs_recheck
        )
        unaffected_dates = (
            self.gold.read(DIM_DATES)
            .filter(~needs_recheck)
            .selectExpr("date AS order_date")
        )
        return checkpointed(
            facts.dim_dates(
                unaffected_dates.union(
                    remaining_rows.unionByName(added_rows).select("order_date")
                )
            )
        )

    def _touched_documents(
        self, silver_data: Silver, checksums: DataFrame
    ) -> DataFrame:
        """Return document IDs from new or changed landing dates. The broadcast is small: at most one row per date."""
        changed_dates = checksums.join(
            self.progress(), checksums.columns, "left_anti"
        ).select("landed_on")
        return (
            _combine_landed_rows(silver_data)
            .join(F.broadcast(changed_dates), "landed_on")
            .select("document_id")
            .distinct()
        )

    def _fact_rows(
        self, candidates: DataFrame, history: DataFrame, run_time: datetime
    ) -> DataFrame:
        lines = facts.merge_document_and_history_lines(
            silver.winners(candidates), history, run_time
        )
        return facts.to_fact(lines, *self.gold.masters())

    def _finish(self, dates: DataFrame, checksums: DataFrame) -> None:
        self.gold.replace(DIM_DATES, dates)
        self._tables.replace(PROGRESS, checksums)


def update_gold(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    gold_folder: str,
    run_time: datetime,
) -> None:
    """Apply Silver changes since the last run to Gold. The first run performs a full load."""
    gold = IncrementalGold(spark, gold_folder)
    history = load_history(spark, bronze_location).lines
    silver_data = load_silver(spark, silver_location)
    if gold.is_initialized():
        gold.update(history, silver_data, run_time)
    else:
        gold.initialize(
            load_masters(spark, bronze_location), history, silver_data, run_time
        )
