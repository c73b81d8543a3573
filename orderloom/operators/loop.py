"""The validate-and-correct loop.

Each order's loop depends only on its own row, so it runs as a fold over the attempt numbers in a single
projection. It needs no shuffle or checkpoint, and the plan size is independent of the attempt limit.

Callers may supply a custom validator and corrector. Each receives columns for the current order and the attempt
number, may read any other column of the DataFrame, and returns a `REPORT_TYPE` or `CORRECTION_TYPE` struct
respectively, or null while its result is pending.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import let, expr_with_bindings
from orderloom.functions.messages import CORRECTION_TYPE, REPORT_TYPE, REQUEST_TYPE
from orderloom.functions.numbers import sum_amounts
from orderloom.operators.correction import correct_by_rules
from orderloom.operators.relational import with_column_computed_once
from orderloom.operators.validation import STANDARD_RULES

# (request, attempt) -> report, and (request, report, attempt) -> correction.
Validator = Callable[[Column, Column], Column]
Corrector = Callable[[Column, Column, Column], Column]

MAX_ATTEMPTS = 2

# The history stores every correction field except the corrected order.
HISTORY_TYPE = f"""array<struct<attempt int, report {REPORT_TYPE}, correction struct<
    correctable boolean, changes array<string>, lines_changed int, blockers string, reason string>>>"""

_INITIAL_STATE = f"""struct(
    CAST(request AS {REQUEST_TYPE}) AS request,
    CAST(NULL AS {REPORT_TYPE}) AS report,
    CAST(array() AS {HISTORY_TYPE}) AS history,
    CAST(NULL AS string) AS stop_reason)"""

_NEXT_STATE = """struct(
    made.request AS request,
    coalesce(made.report, state.report) AS report,
    if(made.attempt > 0 AND made.correction IS NULL, state.history, concat(state.history, array(struct(
        made.attempt AS attempt,
        made.report AS report,
        CASE WHEN made.attempt > 0 THEN struct(
            made.correction.correctable AS correctable,
            made.correction.changes AS changes,
            made.correction.lines_changed AS lines_changed,
            made.correction.blockers AS blockers,
            made.correction.reason AS reason) END AS correction)))) AS history,
    CASE WHEN made.correction IS NOT NULL AND made.correction.correctable IS NOT TRUE THEN 'refused'
         WHEN made.report IS NULL THEN 'waiting'
         WHEN made.report.validation_status IS NULL THEN 'no_status'
         WHEN made.report.validation_status != 'INVALID' THEN 'settled' END AS stop_reason)"""


def run_correction_loop(
    orders: DataFrame,
    validator: Validator = STANDARD_RULES,
    corrector: Corrector = correct_by_rules,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Validate each order, then correct and revalidate it while it is invalid and attempts remain.

    The result keeps the input columns, with `request` replaced by the final order. It adds the original order as
    `received`, the last `report`, the `history` of (attempt, report, correction) starting at attempt 0,
    `final_status`, and a `stop_reason`: settled, refused, exhausted, no_status or waiting.
    """
    if max_attempts < 0:
        raise ValueError(f"max_attempts cannot be negative, but is {max_attempts}")

    def run_attempt(state: Column, attempt: Column) -> Column:
        def revalidate(correction: Column) -> Column:
            is_correctable = correction["correctable"]
            request = F.coalesce(
                F.when(is_correctable, correction["request"]), state["request"]
            )
            report = F.when(
                (attempt == 0) | is_correctable, validator(request, attempt)
            ).cast(REPORT_TYPE)
            fields = {
                "attempt": attempt,
                "correction": correction,
                "request": request,
                "report": report,
            }
            return F.struct(*(column.alias(name) for name, column in fields.items()))

        proposed_correction = F.when(
            attempt > 0, corrector(state["request"], state["report"], attempt)
        )
        result = let(proposed_correction.cast(CORRECTION_TYPE), revalidate)
        return F.when(
            state["stop_reason"].isNull(),
            expr_with_bindings(_NEXT_STATE, state=state, made=result),
        ).otherwise(state)

    final_state = F.aggregate(
        F.expr(f"sequence(0, {max_attempts:d})"), F.expr(_INITIAL_STATE), run_attempt
    )
    return with_column_computed_once(orders, "_end", final_state).selectExpr(
        "* EXCEPT (request, _end)",
        "request AS received",
        "_end.request",
        "_end.report",
        "_end.history",
        "coalesce(_end.report.validation_status, 'INVALID') AS final_status",
        "coalesce(_end.stop_reason, 'exhausted') AS stop_reason",
    )


def adapt_validator(validator: Validator) -> Validator:
    """Wrap a validator so its partial reports conform to `REPORT_TYPE`, with missing fields set to null."""
    return lambda *args: F.to_variant_object(validator(*args)).cast(REPORT_TYPE)


def adapt_corrector(corrector: Corrector) -> Corrector:
    """Wrap a corrector so its partial corrections conform to `CORRECTION_TYPE`, with missing fields set to null."""
    return lambda *args: F.to_variant_object(corrector(*args)).cast(CORRECTION_TYPE)


def with_pending_call(outcomes: DataFrame) -> DataFrame:
    """Add `next_stage` and `next_attempt` to identify a waiting order's pending call; null for other orders."""
    needs_correction = "try_element_at(history, -1).report IS NOT NULL"
    return outcomes.selectExpr(
        "*",
        f"if(stop_reason = 'waiting', if({needs_correction}, 'correction', 'validation'), NULL) AS next_stage",
        f"if(stop_reason = 'waiting', size(history) - if({needs_correction}, 0, 1), NULL) AS next_attempt",
    )


def summarize_outcomes(outcomes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten the outcomes into one summary row per order, keeping `passthrough_columns`."""
    open_rules = "flatten(array_compact(array(report.summary.blocking_issues, report.summary.review_required)))"
    return outcomes.withColumn(
        "final_total", sum_amounts("request.lines.amount")
    ).selectExpr(
        "document_id",
        *passthrough_columns,
        "history[0].report.customer_validation.matched_customer_id AS customer_id",
        "size(request.lines) AS line_count",
        "history[0].report.validation_status AS first_status",
        "final_status",
        "size(history) - 1 AS attempts",
        "stop_reason = 'refused' AS refused",
        "stop_reason",
        "size(flatten(filter(history.correction, verdict -> verdict.correctable).changes)) AS change_count",
        f"array_join(sort_array(array_distinct({open_rules})), ',') AS open_rules",
        "final_total",
    )


def explode_attempt_history(outcomes: DataFrame) -> DataFrame:
    """Return one row per order and attempt. Attempt 0 has no correction; a refused correction has no validation."""
    return outcomes.selectExpr("document_id", "inline(history)").selectExpr(
        "document_id",
        "attempt",
        "report.validation_status",
        "report.summary.total_errors",
        "report.summary.total_warnings",
        "correction.correctable",
        "correction.lines_changed",
        "correction.blockers",
    )
