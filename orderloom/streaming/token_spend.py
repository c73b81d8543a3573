"""Monitor model calls, token usage and cost per hour and agent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.costs import (
    HOURLY_SPEND_SCHEMA,
    STANDARD_RATES,
    TokenRates,
    hourly_spend,
)
from orderloom.sources.schemas import TOKEN_USAGE
from orderloom.sources.storage import join_path
from orderloom.streaming.arrivals import LandingZone, start
from orderloom.streaming.running_totals import RunningTotalsTable, SeenIds

_COUNT_COLUMNS = ("call_count", "input_tokens", "output_tokens")


class TokenSpendStream:
    """Maintains the `hourly` totals. Late records count toward their event-time hour, and duplicates are ignored."""

    def __init__(
        self, spark: SparkSession, folder: str, rates: TokenRates = STANDARD_RATES
    ) -> None:
        self.folder = folder
        self.rates = rates
        self.calls = SeenIds(
            spark, join_path(folder, "calls"), "call_id", "bigint", "called_at"
        )
        self.hourly = RunningTotalsTable(
            spark,
            join_path(folder, "hourly"),
            HOURLY_SPEND_SCHEMA,
            ["hour_start", "agent"],
        )

    def start(
        self, landing_zone: LandingZone, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            landing_zone.stream(TOKEN_USAGE), self.apply, self.folder, interval
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's new calls into the hourly totals."""
        self.calls.admit(batch, batch_id, self._add)

    def _add(self, calls: DataFrame, batch_id: int) -> None:
        spend = self.hourly.with_stored(hourly_spend(calls, self.rates), batch_id)
        totals = spend.withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"stored.{name}")
                for name in _COUNT_COLUMNS
            }
        )
        self.hourly.save(totals.withColumn("cost_usd", self.rates.cost()), batch_id)
