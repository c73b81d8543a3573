"""Enriches each request row with its customer and product master data.

Once enriched, an order can be validated, corrected and exported without further joins or shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import or_not_available
from orderloom.operators.customer_matching import (
    CUSTOMER_FIELDS,
    CustomerIndex,
    with_customer,
)
from orderloom.operators.relational import lookup, posexplode_once

PRODUCT_FIELDS = ("product_code", "description", "category", "unit", "list_price")


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product`: the catalog record for each row's `product_code`, or null if there is no match."""
    records = products.select(
        "product_code", F.struct(*PRODUCT_FIELDS).alias("product")
    )
    return lookup(lines, records, "product_code")


def with_catalog(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add `catalog`: an array with the product record for each request line, or null for an unknown code.

    The full request row is attached to its first exploded line, so `requests` is read only once. Each group
    collects the lines of a single input row, which bounds its size.
    """
    row = F.array(F.struct(*requests.drop("catalog").columns)).alias("row")
    zipped = F.arrays_zip(
        F.col("request.lines.product_code").alias("product_code"), row
    )
    lines = posexplode_once(
        requests.select("document_id", zipped.alias("paired")), "paired", "line"
    )
    return (
        with_product(lines.select("document_id", "position", "line.*"), products)
        .groupBy("document_id")
        .agg(
            F.expr("sort_array(collect_list(struct(position, product, row))) AS lines")
        )
        .selectExpr("lines[0].row AS row", "lines.product AS products")
        .selectExpr("row.*", "slice(products, 1, size(row.request.lines)) AS catalog")
    )


def with_masters(
    requests: DataFrame, customers: DataFrame | CustomerIndex, products: DataFrame
) -> DataFrame:
    """Add both `customer` and `catalog`. `requests` is read twice."""
    return with_catalog(with_customer(requests, customers), products)


def with_reported_customer(outcomes: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer`: the master record for the customer ID in the order's `report`, or null if there is no match."""
    records = customers.select(
        F.col("customer_id").alias("_reported"),
        F.struct(*CUSTOMER_FIELDS).alias("customer"),
    )
    keyed_outcomes = outcomes.withColumn(
        "_reported", F.col("report.customer_validation.matched_customer_id")
    )
    return lookup(keyed_outcomes, records, "_reported").drop("_reported")


def _format_record(record: Column, fields: Sequence[str]) -> Column:
    return F.concat_ws(" | ", *(or_not_available(record[name]) for name in fields))


def distinct_products(catalog: Column | str) -> Column:
    """Return the distinct non-null products in a `catalog` array, sorted by product code."""
    return F.sort_array(F.array_distinct(F.array_compact(catalog)))


def format_catalog(products: Column) -> Column:
    """Format an array of product records as text, with one pipe-delimited line per product."""
    return F.array_join(
        F.transform(products, lambda product: _format_record(product, PRODUCT_FIELDS)),
        "\n",
    )


def with_prompt_context(requests: DataFrame) -> DataFrame:
    """Render `with_masters` output as prompt text, since the full master tables would exceed the model's context."""
    products = distinct_products("catalog")
    customer = F.col("customer")
    return requests.withColumns(
        {
            "product_count": F.size(products),
            "catalog_context": format_catalog(products),
            "customer_context": F.when(customer.isNull(), "").otherwise(
                _format_record(customer, CUSTOMER_FIELDS)
            ),
        }
    )
