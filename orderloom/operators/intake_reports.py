"""Sales and operations reports on intake requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import seconds_between
from orderloom.functions.numbers import TOTAL, sum_or_zero, sum_amounts
from orderloom.functions.text import normalize_phrase
from orderloom.operators.next_event import with_next_event
from orderloom.operators.relational import lookup
from orderloom.operators.replies import explode_request_lines
from orderloom.operators.routing import filter_by_route
from orderloom.sources.storage import checkpointed
from orderloom.vocabulary import INVALID, NOT_FOUND, ORDER, QUOTE, VALID, WARNING

QUOTE_VALIDITY = timedelta(days=30)


def reconcile_request_totals(requests: DataFrame) -> DataFrame:
    """Reconcile the sum of line amounts with the agent's declared total for each order and quote."""
    totals = filter_by_route(requests, ORDER, QUOTE).withColumn(
        "computed_total", sum_amounts("request.lines.amount")
    )
    return totals.selectExpr(
        "document_id",
        "route",
        "size(request.lines) AS line_count",
        "size(filter(request.lines, line -> line.amount IS NULL)) AS unpriced_lines",
        "computed_total",
        "request.declared_total",
        f"CAST(request.declared_total - computed_total AS {TOTAL}) AS difference",
        "request.declared_total <=> computed_total AS agrees",
    )


def summarize_unmatched_demand(requests: DataFrame) -> DataFrame:
    """Aggregate demand for products missing from the catalog, grouped by normalized description."""
    lines = explode_request_lines(
        filter_by_route(requests, ORDER, QUOTE), "route", "received_at"
    )
    normalized_description = normalize_phrase(
        F.ifnull("description_raw", F.lit(""))
    ).alias("wording")
    return (
        lines.filter(F.col("product_code") == NOT_FOUND)
        .groupBy(normalized_description, "document_id", "route", "received_at")
        .agg(
            F.count("*").alias("lines"),
            F.expr("sum(if(quantity > 0, quantity, NULL)) AS quantity"),
        )
        .groupBy("wording")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_if(F.col("route") == ORDER).alias("order_count"),
            F.count_if(F.col("route") == QUOTE).alias("quote_count"),
            sum_or_zero("quantity").cast("decimal(28,3)").alias("quantity"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def build_rule_scorecard(outcomes: DataFrame) -> DataFrame:
    """Summarize how often each rule fired at first validation and the final status of the affected orders.

    `outcomes` must include the `findings` for each order as received. Every order is also counted under a null
    rule, which gives the total order count in the same pass.
    """
    fired_rules = """transform(array_distinct(arrays_zip(findings.rule, findings.severity)), fired -> struct(
        fired.rule AS rule,
        fired.severity AS severity,
        size(filter(findings, finding -> finding.rule = fired.rule)) AS findings,
        NOT array_contains(concat(report.summary.blocking_issues, report.summary.review_required), fired.rule)
            AS cleared))"""
    final_statuses = {
        "ended_valid": VALID,
        "ended_warning": WARNING,
        "ended_invalid": INVALID,
    }
    total_orders = F.max("order_count").over(Window.partitionBy())
    return (
        outcomes.selectExpr(
            "final_status", f"inline(concat({fired_rules}, array(NULL)))"
        )
        .groupBy("rule", "severity")
        .agg(
            F.sum("findings").alias("finding_count"),
            F.count("*").alias("order_count"),
            F.count_if("cleared").alias("cleared_orders"),
            *(
                F.count_if(F.col("final_status") == status).alias(name)
                for name, status in final_statuses.items()
            ),
        )
        .withColumn("order_share", F.col("order_count") / total_orders)
        .dropna(subset="rule")
    )


def quote_conversion(
    requests: DataFrame, validity: timedelta = QUOTE_VALIDITY
) -> DataFrame:
    """Match each quote to the customer's first subsequent order for a quoted product within `validity`.

    `requests` must be enriched with master data. The as-of join avoids generating every quote-order pair;
    see `with_next_event`.
    """
    documents = checkpointed(
        filter_by_route(requests, ORDER, QUOTE).selectExpr(
            "document_id",
            "route",
            "received_at",
            "customer.customer_id",
            "array_distinct(array_compact(catalog.product_code)) AS codes",
        )
    )
    requested_products = documents.dropna(subset="customer_id").selectExpr(
        "route",
        "customer_id",
        "explode(codes) AS product_code",
        "received_at",
        "document_id",
    )
    matched = with_next_event(
        filter_by_route(requested_products, QUOTE),
        filter_by_route(requested_products, ORDER).drop("route"),
        ["customer_id", "product_code"],
        anchor_time="received_at",
        event_time="received_at",
        within=validity,
        strictly_later=True,
    )
    first_orders = matched.groupBy("document_id").agg(
        F.min("next_event").alias("first_order")
    )
    quotes = filter_by_route(documents, QUOTE).join(first_orders, "document_id", "left")
    conversions = quotes.withColumns(
        {
            "order_document_id": F.col("first_order.document_id"),
            "seconds_to_order": seconds_between(
                "received_at", "first_order.received_at"
            ),
        }
    )
    orders = filter_by_route(documents, ORDER).selectExpr(
        "document_id AS order_document_id", "codes AS ordered_codes"
    )
    return lookup(conversions, orders, "order_document_id").selectExpr(
        "document_id",
        "customer_id",
        "order_document_id",
        "seconds_to_order",
        "size(codes) AS quoted_products",
        "zeroifnull(array_size(array_intersect(codes, ordered_codes))) AS ordered_products",
    )
