"""Forward as-of join: finds the first event with the same key at or after a given time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.relational import lookup
from orderloom.sources.storage import checkpointed

_MICROSECOND = timedelta(microseconds=1)


def with_next_event(
    anchors: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    *,
    anchor_time: str,
    event_time: str,
    within: timedelta,
    strictly_later: bool = False,
    bucket_size: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Add `next_event`: the earliest event with the same join keys at most `within` after the anchor, or null.

    The struct holds the event time followed by the remaining event columns, which break ties in column order.

    To avoid generating every anchor-event pair, both inputs are unioned into one timeline per key, with one row
    per timestamp. The timeline is split into time buckets, so a skewed key is spread across many tasks. Each anchor
    takes the next event in its own bucket, falling back to the first event in a later bucket.
    """
    payload_columns = [
        name for name in events.columns if name not in (*join_keys, event_time)
    ]
    anchors = anchors.withColumn(
        "_instant", F.unix_micros(anchor_time) + int(strictly_later)
    )
    event_rows = events.select(
        *join_keys,
        F.unix_micros(event_time).alias("_instant"),
        F.struct(event_time, *payload_columns).alias("event"),
    )
    timeline = checkpointed(
        event_rows.unionByName(
            anchors.select(*join_keys, "_instant", F.lit(True).alias("anchored")), True
        )
        .groupBy(*join_keys, "_instant")
        .agg(F.min("event").alias("event"), F.max("anchored").alias("anchored"))
        .withColumn("slice", F.floor(F.col("_instant") / (bucket_size // _MICROSECOND)))
    )

    def find_next_event(
        partition_columns: Sequence[str], sort_column: str, frame_end: int
    ) -> Column:
        descending_window = Window.partitionBy(*partition_columns).orderBy(
            F.desc(sort_column)
        )
        return F.min("event").over(
            descending_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    bucket_keys = [*join_keys, "slice"]
    next_in_bucket = timeline.withColumn(
        "event", find_next_event(bucket_keys, "_instant", 0)
    ).filter("anchored")
    next_after_bucket = (
        timeline.groupBy(*bucket_keys)
        .agg(F.min("event").alias("event"))
        .select(
            *bucket_keys, find_next_event(join_keys, "slice", -1).alias("later_event")
        )
    )
    next_events = next_in_bucket.join(next_after_bucket, bucket_keys).select(
        *join_keys, "_instant", F.coalesce("event", "later_event").alias("next_event")
    )
    gap_micros = F.unix_micros(f"next_event.{event_time}") - F.unix_micros(anchor_time)
    return (
        lookup(anchors, next_events, [*join_keys, "_instant"])
        .withColumn(
            "next_event",
            F.when(gap_micros <= within // _MICROSECOND, F.col("next_event")),
        )
        .drop("_instant")
    )
