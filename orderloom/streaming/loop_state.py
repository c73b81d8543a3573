"""Track the state and next pending call of each order's validation and correction loop as agent replies arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.loop import MAX_ATTEMPTS
from orderloom.operators.recorded_agents import (
    latest_reply_aggregates,
    replay_correction_loop,
    with_verdict_only_replies,
)
from orderloom.sources.schemas import REVIEW_REPLIES
from orderloom.sources.storage import join_path
from orderloom.streaming.arrivals import LandingZone, start
from orderloom.streaming.running_totals import RunningTotalsTable, SeenIds

LOOP_STATE_SCHEMA = (
    "document_id string, reply_count bigint, last_received_at timestamp, final_status string, attempts int, "
    "stop_reason string, next_stage string, next_attempt int"
)

_REPLY_COLUMNS = ("validation_replies", "correction_replies")
_REPLY_COLUMNS_DDL = ", ".join(
    f"{name} array<struct<received_at timestamp, reply_id bigint, reply string>>"
    for name in _REPLY_COLUMNS
)


class LoopStateStream:
    """Maintains one row per document, storing only the verdict of the latest reply to each call.

    State never expires, because a newer reply may reopen a finished loop, so it is kept in a table, not on executors.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS
    ) -> None:
        self.folder = folder
        self.max_attempts = max_attempts
        self.replies = SeenIds(
            spark, join_path(folder, "replies"), "reply_id", "bigint", "received_at"
        )
        schema = f"{LOOP_STATE_SCHEMA}, verdicts struct<{_REPLY_COLUMNS_DDL}>"
        self.states = RunningTotalsTable(
            spark, join_path(folder, "loops"), schema, ["document_id"]
        )

    def loops(self) -> DataFrame:
        """Return the current loop state of each document."""
        return self.states.read().drop("verdicts")

    def start(
        self, landing_zone: LandingZone, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            landing_zone.stream(REVIEW_REPLIES), self.apply, self.folder, interval
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute the loop state of documents that received a new reply."""
        self.replies.admit(with_verdict_only_replies(batch), batch_id, self._add)

    def _add(self, replies: DataFrame, batch_id: int) -> None:
        batch_aggregates = replies.groupBy("document_id").agg(
            F.count("*").alias("reply_count"),
            F.max("received_at").alias("last_received_at"),
            *latest_reply_aggregates(self.max_attempts),
        )
        latest_replies_sql = "zip_with({0}, ifnull(stored.verdicts.{0}, array()), (new, old) -> greatest(new, old))"
        merged = self.states.with_stored(batch_aggregates, batch_id).withColumns(
            {
                "reply_count": F.col("reply_count")
                + F.zeroifnull("stored.reply_count"),
                "last_received_at": F.greatest(
                    "last_received_at", "stored.last_received_at"
                ),
                **{
                    name: F.expr(latest_replies_sql.format(name))
                    for name in _REPLY_COLUMNS
                },
            }
        )
        loop_states = replay_correction_loop(
            merged.withColumn("verdicts", F.struct(*_REPLY_COLUMNS)), self.max_attempts
        )
        status = F.when(F.isnotnull("report"), F.col("final_status"))
        self.states.save(
            loop_states.withColumns(
                {"final_status": status, "attempts": F.size("history") - 1}
            ),
            batch_id,
        )
