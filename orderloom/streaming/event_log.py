"""Persistent event history for recomputing streaming results when late events arrive."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.logs import AppendLog

_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds, in microseconds since the epoch."""

    start: int
    end: int

    def widened(self, before: timedelta, after: timedelta = timedelta()) -> "Period":
        return Period(
            self.start - before // _MICROSECOND, self.end + after // _MICROSECOND
        )

    def contains(self, time_column: str) -> Column:
        return F.col(time_column).between(
            F.timestamp_micros(F.lit(self.start)), F.timestamp_micros(F.lit(self.end))
        )


class EventLog:
    """Stores events in files rather than in the state store, which would grow unbounded without a watermark.

    Each file holds events from one batch, so Parquet statistics let reads skip files outside the requested period.
    Replayed batches are logged again, so readers must deduplicate, as they already must for redelivered events.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str
    ) -> None:
        self._log = AppendLog(spark, path, f"{schema}, _micros bigint")
        self._time = time_column

    def add(self, events: DataFrame) -> Period | None:
        """Append a batch and return its event-time range, or None if it is empty."""
        events = events.withColumn("_micros", F.unix_micros(self._time))
        start, end = events.agg(F.min("_micros"), F.max("_micros")).first()
        if start is None:
            return None
        self._log.append(events)
        return Period(start, end)

    def during(self, period: Period) -> DataFrame:
        """Return the logged events within `period`.

        Filters on `_micros` because Spark's default timestamp encoding has no Parquet statistics.
        """
        return (
            self._log.read()
            .filter(F.col("_micros").between(period.start, period.end))
            .drop("_micros")
        )
