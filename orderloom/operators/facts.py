"""Builds the star schema's fact table, at order-line grain, and its date dimension.

Lines are first conformed to one schema (`build_document_lines`, `history_lines`, `merge_document_and_history_lines`)
and then validated against master data (`to_fact`). Measures that need no quality flags skip validation and its joins.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import date_key, iso_date, year_month
from orderloom.functions.json_text import parse_json_object
from orderloom.functions.messages import (
    header_field,
    extract_raw_lines,
    order_number,
    cast_line_fields,
)
from orderloom.functions.numbers import AMOUNT, PRICE, QUANTITY
from orderloom.operators import silver
from orderloom.operators.relational import lookup, posexplode_once
from orderloom.vocabulary import DOCUMENT_ORIGIN, HISTORY_ORIGIN

DRIFT_TYPE = "decimal(24,1)"
FACT_TYPES = {
    "line_id": "string",
    "order_key": "string",
    "order_number": "string",
    "order_date": "date",
    "date_id": "int",
    "customer_id": "string",
    "product_code": "string",
    "line_description": "string",
    "quantity": QUANTITY,
    "unit_price": PRICE,
    "amount": AMOUNT,
    "validation_status": "string",
    "data_origin": "string",
    "is_incomplete": "boolean",
    "price_drift_pct": DRIFT_TYPE,
    "processed_at": "timestamp",
    "source_document": "string",
    "lineage": "string",
    "version": "string",
}
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_TYPES.items())
DATE_SCHEMA = (
    "date date, date_id int, year int, quarter string, month int, month_name string, year_month string, day int, "
    "day_name string"
)
DOCUMENT_KEY_PREFIX = "D:"
HISTORY_KEY_PREFIX = "H:"

# Lineage metadata for each source of fact rows.
DOCUMENT_LABELS = {
    "data_origin": DOCUMENT_ORIGIN,
    "lineage": "Agent1->Agent2->Agent3",
    "version": "1.2",
}
HISTORY_LABELS = {
    "validation_status": "STORICO",
    "data_origin": HISTORY_ORIGIN,
    "source_document": "Storico ERP",
    "lineage": "Storico",
    "version": "Pre-Pipeline",
}


def _literal_exprs(labels: dict[str, str]) -> list[str]:
    return [f"'{value}' AS {name}" for name, value in labels.items()]


def document_order_key() -> Column:
    """Build `order_key` from `document_id`. Orders are counted by key because customers reuse order numbers."""
    return F.concat(F.lit(DOCUMENT_KEY_PREFIX), "document_id").alias("order_key")


def build_document_lines(
    final_orders: DataFrame,
    run_time: datetime | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Explode Silver's final orders into lines, keeping the `carried` columns. Amounts are copied, never recomputed."""
    headers = silver.with_order_body(silver.with_verdict(final_orders)).select(
        "document_id",
        "customer_id",
        "report_status",
        document_order_key(),
        order_number(header_field("body", "customer_ref")).alias("order_number"),
        iso_date(header_field("body", "order_date_raw")).alias("order_date"),
        F.ifnull(header_field("body", "source"), "file_name").alias("source_document"),
        F.lit(run_time).cast("timestamp").alias("processed_at"),
        extract_raw_lines("body").alias("lines"),
        *carried,
    )
    lines = posexplode_once(headers, "lines", "line").select(
        "*", *cast_line_fields(F.col("line"))
    )
    return lines.selectExpr(
        "concat(document_id, '-', position) AS line_id",
        "order_key",
        "order_number",
        "order_date",
        "customer_id",
        "product_code",
        "if(description_raw != '', description_raw, description) AS line_description",
        "quantity",
        "unit_price",
        "amount",
        "report_status AS validation_status",
        "processed_at",
        "source_document",
        *_literal_exprs(DOCUMENT_LABELS),
        *carried,
    )


def history_lines(history: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Conform ERP history lines to the `build_document_lines` schema, keeping the `carried` columns."""
    return history.selectExpr(
        "string(line_id) AS line_id",
        f"concat('{HISTORY_KEY_PREFIX}', order_id) AS order_key",
        "customer_ref AS order_number",
        "order_date",
        "customer_id",
        "product_code",
        "description AS line_description",
        "quantity",
        "unit_price",
        "amount",
        "CAST(NULL AS timestamp) AS processed_at",
        *_literal_exprs(HISTORY_LABELS),
        *carried,
    )


def merge_document_and_history_lines(
    final_orders: DataFrame,
    history: DataFrame,
    run_time: datetime | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Union document and history lines into one row per `line_id`. Document lines take precedence on collision.

    A document line id contains a hyphen, so it can only collide with a negative history id, and only when the
    document id is empty. Checking just that document's lines avoids shuffling the whole fact table.

    Pass the `customers` that the history was validated against to include `known_customer` for both sources.
    """
    lines = extract_raw_lines(parse_json_object(final_orders, "order_json"), [])
    empty_id_lines = final_orders.filter("document_id = ''").select(F.posexplode(lines))
    reserved_ids = empty_id_lines.filter("pos > 0").selectExpr(
        "-bigint(pos) AS line_id"
    )
    filtered_history = history.join(F.broadcast(reserved_ids), "line_id", "left_anti")
    # Union branches are allocated tasks by size in bytes, so the expensive JSON parsing would run in very few tasks.
    # Rebalancing the parsed lines moves the parsing into its own stage.
    document_lines = build_document_lines(final_orders, run_time).hint(
        "rebalance", "order_key"
    )
    if customers is None:
        return document_lines.unionByName(history_lines(filtered_history))
    return with_customer_columns(document_lines, customers).unionByName(
        history_lines(filtered_history, ["known_customer"])
    )


def with_product_columns(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `known_product`, `category`, `list_price` and, for history lines, `price_drift_pct`."""
    catalog = products.selectExpr(
        "product_code", "true AS known_product", "category", "list_price"
    )
    drift = F.when(
        F.col("data_origin") == HISTORY_ORIGIN,
        price_drift(F.col("unit_price"), F.col("list_price")),
    )
    return lookup(lines, catalog, "product_code").withColumn("price_drift_pct", drift)


def with_customer_columns(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `known_customer`: true if the customer exists in `customers`, otherwise null."""
    return lookup(
        lines,
        customers.selectExpr("customer_id", "true AS known_customer"),
        "customer_id",
    )


def price_drift(unit_price: Column, list_price: Column) -> Column:
    """Return the signed percentage deviation from list price, to one decimal place; null if the list price is zero."""
    return F.try_divide((unit_price - list_price) * 100, list_price).cast(DRIFT_TYPE)


def to_fact(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Build fact rows by adding the date key and data quality flags. Unmatched lines are flagged, not dropped.

    The customer join is skipped if `lines` already has `known_customer`.
    """
    derived = {
        "date_id": date_key("order_date"),
        "is_incomplete": F.isnull("known_customer") | F.isnull("category"),
    }
    enriched = with_product_columns(lines, products)
    if "known_customer" not in lines.columns:
        enriched = with_customer_columns(enriched, customers)
    return enriched.withColumns(derived).select(*FACT_TYPES)


def dim_dates(lines: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct order dates. It is not a dense calendar."""
    dates = lines.selectExpr("order_date AS date").dropna().distinct()
    return dates.withColumns(
        {"date_id": date_key("date"), "year_month": year_month(F.col("date"))}
    ).selectExpr(
        "date",
        "date_id",
        "year(date) AS year",
        "concat('Q', quarter(date)) AS quarter",
        "month(date) AS month",
        "date_format(date, 'MMMM') AS month_name",
        "year_month",
        "day(date) AS day",
        "date_format(date, 'EEEE') AS day_name",
    )


def diff_fact_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of fact rows and classify each line as inserted, deleted, updated or unchanged."""
    old, new = (
        df.selectExpr("line_id", f"struct(*) AS {name}")
        for df, name in ((before, "old"), (after, "new"))
    )
    return old.join(new, "line_id", "full").selectExpr(
        "line_id",
        "coalesce(new, old).order_key AS order_key",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'deleted'
                WHEN old != new THEN 'updated'
                ELSE 'unchanged' END AS change""",
        "old.amount AS old_amount",
        "new.amount AS new_amount",
    )


def add_unchanged_lines(changes: DataFrame, fact: DataFrame) -> DataFrame:
    """Extend a partial `diff_fact_rows` result with the remaining fact rows, marked as unchanged."""
    unchanged = fact.join(changes.select("line_id"), "line_id", "left_anti").selectExpr(
        "line_id",
        "order_key",
        "'unchanged' AS change",
        "amount AS old_amount",
        "amount AS new_amount",
    )
    return changes.unionByName(unchanged)
