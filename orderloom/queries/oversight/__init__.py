"""Queries that monitor the automated intake's quality, manual review workload and cost."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import costs, governance
from orderloom.plans.warning_gate import run_warning_gate
from orderloom.queries.inputs import Inputs
from orderloom.sources.schemas import OPERATOR_REVIEWS, TOKEN_USAGE
from orderloom.sources.storage import create_scratch_folder


def auto_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders that need no manual review, per month and overall."""
    return governance.auto_approval_rate(
        governance.classify_order_outcomes(*Inputs(spark, data_dir).silver_tables)
    )


def resolved_warning_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders are admitted to Gold and which are pending operator approval, with their revenue."""
    decisions = run_warning_gate(
        spark, data_dir, data_dir, create_scratch_folder(spark, "warning-gate")
    )
    return decisions.select(
        "document_id", "report_status", "decision", "admitted", "line_count", "revenue"
    )


def review_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of orders with warnings pending operator review, and their revenue."""
    inputs = Inputs(spark, data_dir)
    return governance.compute_review_backlog(
        inputs.final_orders, inputs.table(OPERATOR_REVIEWS)
    )


def silver_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the orders accepted by the hosted model, using rule-based checks and current master data."""
    inputs = Inputs(spark, data_dir)
    return governance.revalidate_orders(inputs.final_orders, *inputs.masters)


def correction_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each Silver correction added or removed lines, changed codes or modified valid lines."""
    return governance.check_correction_invariants(
        *Inputs(spark, data_dir).silver_tables
    )


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each Silver order's outcome in Gold and whether it was later rejected or superseded in Silver."""
    return governance.reconcile_silver_to_gold(*Inputs(spark, data_dir).silver_tables)


def token_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls, tokens and cost by document and agent."""
    return costs.token_costs(Inputs(spark, data_dir).table(TOKEN_USAGE))


def cost_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average model cost per order, by outcome and overall."""
    inputs = Inputs(spark, data_dir)
    return costs.cost_per_order(
        inputs.table(TOKEN_USAGE),
        governance.classify_order_outcomes(*inputs.silver_tables),
    )


def token_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each agent's cost per call as a fixed cost plus a variable cost per order line."""
    inputs = Inputs(spark, data_dir)
    return costs.cost_model(inputs.table(TOKEN_USAGE), inputs.final_orders)
