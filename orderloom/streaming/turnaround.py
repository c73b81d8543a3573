"""Match rejected orders to their correction results, and flag those with no result by the deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.governance import (
    CORRECTION_DEADLINE,
    TURNAROUND_SCHEMA,
    compute_correction_turnaround,
    filter_rejected_validations,
)
from orderloom.operators.relational import lookup
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import SILVER_CORRECTION, SILVER_VALIDATION
from orderloom.sources.storage import checkpointed, join_path
from orderloom.streaming.arrivals import LandingZone, start
from orderloom.streaming.event_log import EventLog

_EVENT_SCHEMA = "document_id string, landed_at timestamp, is_rejection boolean, correction_status string"


class TurnaroundStream:
    """Maintains `pairs`, the rejections matched to their correction results.

    A rejection stays overdue until it has a result with an event time within the deadline, however late that arrives.
    A stream-stream outer join would require a watermark, which would drop late rows and delay the output of the
    most recent rejections.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = CORRECTION_DEADLINE,
    ) -> None:
        self.folder = folder
        self.deadline = deadline
        self.events = EventLog(
            spark, join_path(folder, "events"), _EVENT_SCHEMA, "landed_at"
        )
        self.pairs = KeyedTable(
            spark,
            join_path(folder, "pairs"),
            TURNAROUND_SCHEMA,
            ["document_id", "rejected_at"],
        )

    def start(
        self, landing_zone: LandingZone, interval: str | None = None
    ) -> StreamingQuery:
        rejections = filter_rejected_validations(
            landing_zone.stream(SILVER_VALIDATION)
        ).selectExpr(
            "document_id",
            "landed_at",
            "true AS is_rejection",
            "string(NULL) AS correction_status",
        )
        corrections = landing_zone.stream(SILVER_CORRECTION).selectExpr(
            "document_id", "landed_at", "false AS is_rejection", "correction_status"
        )
        return start(
            rejections.unionByName(corrections), self.apply, self.folder, interval
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute turnaround for the rejections that this batch's events may affect."""
        period = self.events.add(batch)
        if period is None:
            return
        events_in_range = self.events.during(
            period.widened(self.deadline, self.deadline)
        )
        events = checkpointed(
            lookup(
                events_in_range,
                batch.select("document_id").distinct(),
                "document_id",
                "left_semi",
            )
        )
        affected_rejections = events.filter("is_rejection").filter(
            period.widened(self.deadline).contains("landed_at")
        )
        pairs = compute_correction_turnaround(
            affected_rejections, events.filter("NOT is_rejection"), self.deadline
        )
        self.pairs.upsert(checkpointed(pairs))
