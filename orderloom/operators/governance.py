"""Silver governance reports: auto-approval rates, review backlog and agent compliance with the rules."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import seconds_between, utc_date, year_month
from orderloom.functions.json_text import json_field, parse_json_object, to_json_string
from orderloom.functions.messages import parse_request_lines, parse_request_variant
from orderloom.functions.numbers import TOTAL, ratio, sum_amounts
from orderloom.operators import silver
from orderloom.operators.master_data import with_masters
from orderloom.operators.next_event import with_next_event
from orderloom.operators.relational import keep_greatest, lookup, with_grand_total
from orderloom.operators.validation import STANDARD_RULES, RuleSet
from orderloom.sources.storage import checkpointed
from orderloom.vocabulary import APPROVED, INVALID, REJECTED, VALID, WARNING

OUTCOMES = ("first_pass", "after_correction", "review", "rejected")
CORRECTION_DEADLINE = timedelta(hours=1)
TURNAROUND_SCHEMA = "document_id string, rejected_at timestamp, correction_status string, turnaround_seconds bigint, overdue boolean"


def classify_order_outcomes(
    validations: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return each Silver document's `outcome` (one of `OUTCOMES`) and the UTC month it first landed (`period`)."""
    silver_rows = validations.unionByName(corrections, allowMissingColumns=True)
    periods = silver_rows.groupBy("document_id").agg(
        year_month(utc_date(F.min("landed_at"))).alias("period")
    )
    outcome = (
        F.when(F.col("report_status") != VALID, "review")
        .when(F.col("from_correction"), "after_correction")
        .otherwise("first_pass")
    )
    accepted_orders = silver.with_verdict(silver.final_orders(validations, corrections))
    outcomes = accepted_orders.select("document_id", outcome.alias("outcome"))
    return periods.join(outcomes, "document_id", "left").fillna({"outcome": "rejected"})


def auto_approval_rate(outcomes: DataFrame) -> DataFrame:
    """Compute monthly and overall rates of approval without manual review from `classify_order_outcomes` output."""
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    per_month = outcomes.groupBy("period").agg(
        F.count("*").alias("order_count"), *counts
    )
    first_pass = F.col("first_pass")
    order_count = F.col("order_count")
    return with_grand_total(per_month, "period").withColumns(
        {
            "first_pass_rate": ratio(first_pass, order_count),
            "auto_approval_rate": ratio(
                first_pass + F.col("after_correction"), order_count
            ),
        }
    )


def gate_warnings(final_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's latest `decision` and an `admitted` flag. Orders with warnings require operator approval."""
    latest = keep_greatest(
        reviews, ["document_id"], ["decided_at", "review_id"]
    ).select("document_id", "decision")
    is_admitted = (F.col("report_status") != WARNING) | F.col("decision").eqNullSafe(
        APPROVED
    )
    orders = silver.with_order_totals(silver.with_verdict(final_orders))
    return orders.join(latest, "document_id", "left").withColumn(
        "admitted", is_admitted
    )


def compute_review_backlog(final_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the daily count and revenue of orders with warnings that are awaiting operator review.

    Opening or closing a case emits one delta. Deltas are summed per day, so the running totals only scan daily rows.
    """
    warning_orders = silver.with_verdict(final_orders).filter(
        F.col("report_status") == WARNING
    )
    cases = silver.with_order_totals(warning_orders).select(
        "document_id", "landed_at", "revenue"
    )
    cases = checkpointed(cases)
    decisions = lookup(
        reviews.filter(F.col("decision").isin(APPROVED, REJECTED)),
        cases,
        "document_id",
        "inner",
    )
    closures = (
        decisions.filter("decided_at >= landed_at")
        .groupBy("document_id", "revenue")
        .agg(F.min("decided_at").alias("instant"))
        .selectExpr("instant", "-1 AS change", "-revenue AS revenue")
    )
    deltas = cases.selectExpr(
        "landed_at AS instant", "1 AS change", "revenue"
    ).unionByName(closures)
    day_window = Window.orderBy("active_day")
    active_days = (
        deltas.groupBy(utc_date("instant").alias("active_day"))
        .agg(
            F.expr("count_if(change > 0) AS opened"),
            F.expr("count_if(change < 0) AS closed"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "backlog": F.sum(F.col("opened") - F.col("closed")).over(day_window),
                "backlog_revenue": F.sum("revenue").over(day_window).cast(TOTAL),
                "days": F.datediff(F.lead("active_day").over(day_window), "active_day"),
            }
        )
    )
    return active_days.selectExpr(
        "*", "explode(sequence(0, ifnull(days, 1) - 1)) AS days_after"
    ).selectExpr(
        "date_add(active_day, days_after) AS day",
        "if(days_after = 0, opened, 0) AS opened",
        "if(days_after = 0, closed, 0) AS closed",
        "backlog",
        "backlog_revenue",
    )


def filter_rejected_validations(validations: DataFrame) -> DataFrame:
    """Return the validations with status `INVALID`, which routes an order to correction."""
    return validations.filter(F.col("validation_status") == INVALID)


def compute_correction_turnaround(
    rejected_validations: DataFrame,
    corrections: DataFrame,
    deadline: timedelta = CORRECTION_DEADLINE,
) -> DataFrame:
    """Match each rejected validation to its first correction result within `deadline`, or flag it as overdue."""
    matched = with_next_event(
        rejected_validations.selectExpr(
            "document_id", "landed_at AS rejected_at"
        ).distinct(),
        corrections.selectExpr(
            "document_id",
            "landed_at",
            "correction_status IS NULL AS blank",
            "correction_status",
        ),
        ["document_id"],
        anchor_time="rejected_at",
        event_time="landed_at",
        within=deadline,
    )
    return matched.select(
        "document_id",
        "rejected_at",
        "next_event.correction_status",
        seconds_between("rejected_at", "next_event.landed_at").alias(
            "turnaround_seconds"
        ),
        F.isnull("next_event").alias("overdue"),
    )


def revalidate_orders(
    final_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Revalidate orders against `rules` and current master data, and compare with the hosted validator's results."""
    parsed = silver.with_order_body(silver.with_verdict(final_orders)).filter(
        "body IS NOT NULL"
    )
    orders = parsed.select(
        "document_id",
        "report_status",
        "customer_id",
        parse_request_variant("body").alias("request"),
    )
    return rules.validate(
        with_masters(checkpointed(orders), customers, products)
    ).selectExpr(
        "document_id",
        "report_status AS recorded_status",
        "report.validation_status AS rule_status",
        "report_status = report.validation_status AS status_agrees",
        "customer_id AS recorded_customer_id",
        "customer.customer_id AS rule_customer_id",
        "customer_id <=> customer.customer_id AS customer_agrees",
        "array_join(report.summary.blocking_issues, ',') AS blocking_issues",
    )


def check_correction_invariants(
    validations: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Check that each corrected order preserves its rejected original's line count, product codes and valid lines."""
    corrected = silver.winners(silver.get_corrected_orders(corrections))
    originals = keep_greatest(
        filter_rejected_validations(validations).select(
            "document_id", "landed_at", "order_json", "validation_json"
        ),
        ["document_id"],
    )
    compared_fields = ("product_code", "quantity", "unit", "unit_price", "amount")
    report = parse_json_object(originals, "validation_json")
    statuses = json_field(
        report, "line_validations", "array<struct<line_number int, status string>>"
    )

    def parse_lines(orders: DataFrame) -> Column:
        return parse_request_lines(
            parse_json_object(orders, "order_json"), compared_fields
        )

    before = originals.select(
        "document_id",
        parse_lines(originals).alias("before"),
        statuses.alias("statuses"),
    )
    after = corrected.select("document_id", parse_lines(corrected).alias("after"))
    fields_match = " AND ".join(f"a.{name} <=> b.{name}" for name in compared_fields)
    return (
        before.join(after, "document_id")
        .selectExpr(
            "document_id",
            "size(before) AS lines_before",
            "size(after) AS lines_after",
            f"""slice(zip_with(before, after, (a, b) ->
                    struct(NOT ({fields_match}) AS changed, NOT a.product_code <=> b.product_code AS recoded)
                ), 1, least(size(before), size(after))) AS pairs""",
            "ifnull(filter(statuses, line -> line.status = 'VALID').line_number, array()) AS valid",
        )
        .selectExpr(
            "*",
            "array_compact(transform(pairs, (pair, i) -> if(pair.changed, i + 1, NULL))) AS changed",
        )
        .selectExpr(
            "document_id",
            "lines_before",
            "lines_after",
            "size(changed) AS changed_lines",
            "size(filter(pairs, pair -> pair.recoded)) AS changed_codes",
            "size(array_intersect(changed, valid)) AS changed_valid_lines",
        )
        .selectExpr(
            "*",
            "lines_before != lines_after OR changed_codes + changed_valid_lines > 0 AS violates",
        )
    )


def reconcile_silver_to_gold(
    validations: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return each Silver document's Gold load status (`fate`), fact table contribution and `outdated` flag.

    Gold is outdated when Silver has a newer row than the version in use. Rows are deduplicated by hash,
    so counting them does not shuffle the JSON payloads.
    """

    def hash_rows(df: DataFrame, status_column: str, is_correction: bool) -> DataFrame:
        digest = F.sha2(to_json_string(F.struct(*df.drop("landed_at").columns)), 256)
        hashed = df.select(
            "document_id", "landed_at", F.lit(is_correction), status_column, digest
        )
        return hashed.toDF(
            "document_id", "landed_at", "is_correction", "status", "digest"
        )

    history = (
        hash_rows(validations, "validation_status", False)
        .union(hash_rows(corrections, "correction_status", True))
        .distinct()
        .groupBy("document_id")
        .agg(
            F.count("*").alias("silver_rows"),
            F.max(F.struct("landed_at", "is_correction", "status")).alias("latest"),
        )
    )
    final_orders = silver.with_order_body(
        silver.final_orders(validations, corrections)
    ).select(
        "document_id",
        "landed_at",
        F.isnotnull("body").alias("readable"),
        parse_request_lines("body", ["amount"])["amount"].alias("amounts"),
    )
    totals = final_orders.withColumns(
        {"fact_lines": F.size("amounts"), "revenue": sum_amounts("amounts")}
    )
    return history.join(totals, "document_id", "left").selectExpr(
        "document_id",
        "silver_rows",
        """CASE WHEN readable IS NULL THEN 'not_accepted'
                WHEN NOT readable THEN 'unreadable'
                WHEN fact_lines = 0 THEN 'no_lines'
                ELSE 'loaded' END AS fate""",
        "zeroifnull(fact_lines) AS fact_lines",
        "zeroifnull(revenue) AS revenue",
        "latest.status AS latest_status",
        "(latest.landed_at > landed_at) IS TRUE AS outdated",
    )
