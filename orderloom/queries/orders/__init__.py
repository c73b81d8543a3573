"""Queries that match, validate and correct the orders in the extraction agent's replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators import correction, intake_reports, loop, master_data
from orderloom.operators.relational import with_column_computed_once
from orderloom.operators.routing import filter_by_route
from orderloom.operators.validation import STANDARD_RULES, summarize_reports
from orderloom.queries.inputs import Inputs
from orderloom.sources.storage import checkpointed
from orderloom.vocabulary import ORDER, QUOTE


def _load_orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    orders = filter_by_route(inputs.request_headers, ORDER).select(
        "document_id", "request"
    )
    checkpointed_orders, masters = run_concurrently(
        spark, lambda: checkpointed(orders), inputs.masters.indexed
    )
    return masters.customers.match(checkpointed_orders)


def _load_corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction.correct_invalid(
        STANDARD_RULES.validate(Inputs(spark, data_dir).orders_with_masters)
    )


def match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order's customer name to a customer master record."""
    return _load_orders_with_customers(spark, data_dir).select(
        "document_id",
        "request.customer_raw",
        "customer.customer_id",
        "customer.customer_name",
        "customer.confidence",
    )


def master_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the master records a model needs to validate each order as prompt context."""
    orders_with_context = master_data.with_prompt_context(
        Inputs(spark, data_dir).orders_with_masters
    )
    return orders_with_context.select(
        "document_id", "product_count", "catalog_context", "customer_context"
    )


def order_header_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation findings for each order's customer, VAT number, date and presence of lines."""
    return STANDARD_RULES.header_findings(_load_orders_with_customers(spark, data_dir))


def order_line_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation findings for each line's product, unit, quantity, price and amount."""
    inputs = Inputs(spark, data_dir)
    orders = filter_by_route(inputs.requests, ORDER).select("document_id", "request")
    return STANDARD_RULES.line_findings(
        master_data.with_catalog(orders, inputs.products)
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation report per order."""
    return summarize_reports(
        STANDARD_RULES.validate(Inputs(spark, data_dir).orders_with_masters)
    )


def recover_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing quantities, with the recovered value where the order's notes state it unambiguously."""
    return correction.recovered_quantities(
        filter_by_route(Inputs(spark, data_dir).requests, ORDER)
    )


def assess_correctability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each invalid order can be corrected unambiguously, with any blockers."""
    corrected = _load_corrected_orders(spark, data_dir)
    return corrected.select(
        "document_id",
        "correction.correctable",
        "correction.blockers",
        "correction.reason",
    )


def normalize_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each order's customer name, reference and date."""
    return correction.normalized_headers(_load_orders_with_customers(spark, data_dir))


def correct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of invalid orders before and after correction."""
    return correction.line_changes(_load_corrected_orders(spark, data_dir))


def correction_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's outcome after validation and at most two correction attempts."""
    return loop.summarize_outcomes(
        loop.run_correction_loop(Inputs(spark, data_dir).orders_with_masters)
    ).select(
        "document_id",
        "customer_id",
        "first_status",
        "final_status",
        "attempts",
        "refused",
        "open_rules",
        "final_total",
    )


def applied_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every corrected field, for notifying customers of the changes."""
    return correction.applied_changes(
        loop.run_correction_loop(Inputs(spark, data_dir).orders_with_masters)
    )


def attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation and correction attempts for each order."""
    return loop.explode_attempt_history(
        loop.run_correction_loop(Inputs(spark, data_dir).orders_with_masters)
    )


def validation_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule is triggered and how often correction resolves the finding."""
    orders = Inputs(spark, data_dir).orders_with_masters
    orders_with_findings = with_column_computed_once(
        orders, "findings", STANDARD_RULES.findings(F.col("request"))
    )
    return intake_reports.build_rule_scorecard(
        loop.run_correction_loop(orders_with_findings)
    )


def quote_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each quote to the customer's first subsequent order for a quoted product."""
    inputs = Inputs(spark, data_dir)
    requests = filter_by_route(inputs.requests, ORDER, QUOTE).select(
        "document_id", "route", "received_at", "request"
    )
    return intake_reports.quote_conversion(
        master_data.with_masters(checkpointed(requests), *inputs.masters)
    )
