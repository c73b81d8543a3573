"""Replays the correction loop using the replies recorded from hosted agents so far."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import let
from orderloom.functions.json_text import parse_json_object, to_json_string, unfence
from orderloom.operators.loop import (
    MAX_ATTEMPTS,
    run_correction_loop,
    with_pending_call,
)
from orderloom.operators.replies import NEWEST_FIRST, as_correction, as_report
from orderloom.vocabulary import CORRECTION_STAGE, VALIDATION_STAGE


def latest_reply_aggregates(max_attempts: int = MAX_ATTEMPTS) -> list[Column]:
    """Return aggregate expressions that select a document's latest review reply per stage and attempt.

    The resulting arrays have a fixed size, regardless of how many replies a document has.
    """

    def build_latest_reply_sql(stage: str, attempt: int) -> str:
        return f"max(if(stage = '{stage}' AND attempt = {attempt}, struct({', '.join(NEWEST_FIRST)}, reply), NULL))"

    return [
        F.expr(
            f"array({', '.join(build_latest_reply_sql(stage, n) for n in range(max_attempts + 1))}) AS {stage}_replies"
        )
        for stage in (VALIDATION_STAGE, CORRECTION_STAGE)
    ]


def _parse_recorded_reply(
    df: DataFrame,
    stage: str,
    attempt: Column,
    parser: Callable[[Column, Column], Column],
) -> Column:
    recorded_call = F.get(f"{stage}_replies", attempt)
    return F.when(recorded_call.isNotNull(), _read(df, recorded_call["reply"], parser))


def _read(
    df: DataFrame, reply: Column, parser: Callable[[Column, Column], Column]
) -> Column:
    return let(
        unfence(reply),
        lambda text: let(parse_json_object(df, text), lambda body: parser(text, body)),
    )


def with_verdict_only_replies(review_replies: DataFrame) -> DataFrame:
    """Reduce each `reply` to the single field that controls the loop, for jobs that retain replies indefinitely."""

    def build_status_json(text: Column, body: Column) -> Column:
        return to_json_string(
            F.struct(
                as_report(text, body)["validation_status"].alias("validation_status")
            )
        )

    def build_correctable_json(text: Column, body: Column) -> Column:
        return to_json_string(
            F.struct(as_correction(text, body)["correctable"].alias("correggibile"))
        )

    validation_reply, correction_reply = (
        _read(review_replies, F.col("reply"), parser)
        for parser in (build_status_json, build_correctable_json)
    )
    minimal_reply = F.when(
        F.col("stage") == VALIDATION_STAGE, validation_reply
    ).otherwise(correction_reply)
    return review_replies.withColumn("reply", minimal_reply)


def replay_correction_loop(
    recorded_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Compute each document's outcome and pending agent call from its `latest_reply_aggregates` columns.

    Only replies that the loop reaches are parsed. The submitted order (`request`) is optional.
    """
    orders = (
        recorded_df
        if "request" in recorded_df.columns
        else recorded_df.withColumn("request", F.lit(None))
    )
    outcomes = run_correction_loop(
        orders,
        lambda request, attempt: _parse_recorded_reply(
            orders, VALIDATION_STAGE, attempt, as_report
        ),
        lambda request, report, attempt: _parse_recorded_reply(
            orders, CORRECTION_STAGE, attempt, as_correction
        ),
        max_attempts,
    )
    return with_pending_call(
        outcomes.drop(f"{VALIDATION_STAGE}_replies", f"{CORRECTION_STAGE}_replies")
    )
