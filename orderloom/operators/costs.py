"""Token usage and cost reporting for the hosted agents."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import utc_hour
from orderloom.functions.numbers import ratio, sum_or_zero
from orderloom.functions.text import or_unknown
from orderloom.operators.relational import lookup, with_grand_total
from orderloom.operators.silver import with_order_totals

COST = "decimal(28,8)"
HOURLY_SPEND_SCHEMA = f"hour_start timestamp, agent string, call_count bigint, input_tokens bigint, output_tokens bigint, cost_usd {COST}"


@dataclass(frozen=True)
class TokenRates:
    """Prices in USD per million tokens, applied to the `input_tokens` and `output_tokens` columns."""

    input_usd: Decimal = Decimal("0.44")
    output_usd: Decimal = Decimal("1.76")

    def input_cost(self) -> Column:
        return (F.col("input_tokens") * F.lit(self.input_usd / 1_000_000)).cast(COST)

    def output_cost(self) -> Column:
        return (F.col("output_tokens") * F.lit(self.output_usd / 1_000_000)).cast(COST)

    def cost(self) -> Column:
        return (self.input_cost() + self.output_cost()).cast(COST)


STANDARD_RATES = TokenRates()


def _calls(usage: DataFrame) -> DataFrame:
    """Deduplicate redelivered usage records. A repeated call has its own `call_id`, so it is still counted."""
    calls = usage.selectExpr(
        "call_id",
        "document_id",
        "agente AS agent",
        "called_at",
        "input_tokens",
        "output_tokens",
    )
    return calls.distinct()


def _token_totals() -> list[Column]:
    sums = (sum_or_zero(name).alias(name) for name in ("input_tokens", "output_tokens"))
    return [F.count("*").alias("call_count"), *sums]


def token_costs(usage: DataFrame, rates: TokenRates = STANDARD_RATES) -> DataFrame:
    """Aggregate calls, tokens and cost by document and agent."""
    totals = (
        _calls(usage)
        .groupBy(or_unknown("document_id").alias("document_id"), "agent")
        .agg(*_token_totals())
    )
    return totals.withColumns(
        {
            "total_tokens": F.col("input_tokens") + F.col("output_tokens"),
            "input_cost_usd": rates.input_cost(),
            "output_cost_usd": rates.output_cost(),
            "total_cost_usd": rates.cost(),
        }
    )


def hourly_spend(usage: DataFrame, rates: TokenRates = STANDARD_RATES) -> DataFrame:
    """Aggregate calls, tokens and cost by UTC hour and agent."""
    totals = (
        _calls(usage)
        .groupBy(utc_hour("called_at").alias("hour_start"), "agent")
        .agg(*_token_totals())
    )
    return totals.withColumn("cost_usd", rates.cost())


def cost_per_order(
    usage: DataFrame, order_outcomes: DataFrame, rates: TokenRates = STANDARD_RATES
) -> DataFrame:
    """Aggregate order costs across all agents and attempts by `outcome`, with a grand total."""
    per_document = _calls(usage).groupBy("document_id").agg(*_token_totals())
    per_outcome = (
        per_document.join(order_outcomes, "document_id")
        .groupBy("outcome")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("call_count").alias("call_count"),
            F.sum(rates.cost()).cast(COST).alias("total_cost_usd"),
            F.max(rates.cost()).alias("max_cost_usd"),
        )
    )
    avg_cost = ratio(F.col("total_cost_usd"), F.col("order_count")).alias(
        "avg_cost_usd"
    )
    totals = with_grand_total(per_outcome, "outcome", maxima=["max_cost_usd"])
    return totals.select(
        "outcome",
        "order_count",
        "call_count",
        "total_cost_usd",
        avg_cost,
        "max_cost_usd",
    )


def cost_model(
    usage: DataFrame, final_orders: DataFrame, rates: TokenRates = STANDARD_RATES
) -> DataFrame:
    """Fit a least-squares linear regression of call cost on order line count for each agent."""
    line_counts = with_order_totals(final_orders).select("document_id", "line_count")
    calls_with_tokens = _calls(usage).dropna(subset=["input_tokens", "output_tokens"])
    cost = rates.cost().cast("double")
    line_count = F.col("line_count")
    line_counts_vary = F.min(line_count) < F.max(line_count)
    costs_vary = F.min(cost) < F.max(cost)
    return (
        lookup(calls_with_tokens, line_counts, "document_id", "inner")
        .groupBy("agent")
        .agg(
            F.count("*").alias("call_count"),
            F.when(line_counts_vary, F.regr_intercept(cost, line_count)).alias(
                "base_cost_usd"
            ),
            F.when(line_counts_vary, F.regr_slope(cost, line_count)).alias(
                "cost_per_line_usd"
            ),
            F.when(line_counts_vary & costs_vary, F.regr_r2(cost, line_count)).alias(
                "r_squared"
            ),
        )
    )
