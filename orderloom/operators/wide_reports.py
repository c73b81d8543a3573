"""Reports pivoted by category, and column name sanitization for table formats and reporting tools."""

import itertools
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.numbers import TOTAL, sum_or_zero
from orderloom.operators.relational import lookup


def sanitize_names(names: Iterable[str]) -> list[str]:
    """Replace every character other than ASCII letters and digits with `_` in each name.

    Case-insensitive collisions get the first available numeric suffix, starting at `_2`.
    """
    used_names: dict[str, str] = {}
    for name in names:
        base = re.sub(r"\W", "_", name, flags=re.ASCII)
        candidates = itertools.chain(
            [base], (f"{base}_{suffix}" for suffix in itertools.count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns using `sanitize_names`. Earlier columns take precedence when names collide."""
    return df.toDF(*sanitize_names(df.columns))


def collect_category_names(products: DataFrame) -> list[str]:
    """Collect the distinct categories, sorted by code point. The driver needs them to define the report schema."""
    return sorted(
        row.category
        for row in products.select("category").dropna().distinct().collect()
    )


def pivot_monthly_revenue_by_category(
    lines: DataFrame, products: DataFrame, categories: list[str]
) -> DataFrame:
    """Return one row per month, with one revenue column per category followed by `order_month`."""
    lines_with_category = lookup(
        lines, products.select("product_code", "category"), "product_code"
    )
    category_revenue = lines_with_category.groupBy(
        year_month(F.col("order_date")).alias("order_month"), "category"
    ).agg(F.sum("amount").alias("revenue"))
    revenue_map = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("category"), F.struct("category", "revenue")))
    )
    pivot_columns = (
        F.try_element_at("cells", F.lit(category)).alias(category)
        for category in categories
    )
    return (
        category_revenue.groupBy("order_month")
        .agg(revenue_map.alias("cells"))
        .select(*pivot_columns, "order_month")
    )


def compute_column_totals(report: DataFrame, original_names: list[str]) -> DataFrame:
    """Return the original name, sanitized name and sum of each column in `original_names`, matched by position."""
    total_structs = (
        F.struct(
            F.lit(original_name),
            F.lit(sanitized_name),
            sum_or_zero(sanitized_name).cast(TOTAL),
        )
        for original_name, sanitized_name in zip(original_names, report.columns)
    )
    totals_array = F.array(*total_structs).cast(
        f"array<struct<original_name string, safe_name string, column_total {TOTAL}>>"
    )
    return report.agg(totals_array.alias("totals")).selectExpr("inline(totals)")
