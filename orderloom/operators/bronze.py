"""Convert manually maintained master data and ERP exports into typed tables, deduplicated by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import iso_date
from orderloom.functions.numbers import AMOUNT, PRICE, QUANTITY, parse_number
from orderloom.operators.facts import with_customer_columns
from orderloom.operators.key_filter import split_by_bloom_filter
from orderloom.operators.relational import keep_greatest, lookup

CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, vat_number string, address string, postcode string, "
    "city string, province string, email string, phone string"
)
PRODUCT_SCHEMA = f"product_code string, description string, category string, unit string, list_price {PRICE}"

# Target data type of each raw numeric or date column.
TYPED_COLUMNS = {
    "prezzo_listino": PRICE,
    "data_ordine": "date",
    "quantita": QUANTITY,
    "prezzo_unitario": PRICE,
    "importo_riga": AMOUNT,
}


def typed(name: str) -> Column:
    """Parse one of the `TYPED_COLUMNS` to its target type, returning null if parsing fails."""
    data_type = TYPED_COLUMNS[name]
    return (
        iso_date(F.col(name))
        if data_type == "date"
        else parse_number(F.col(name), data_type)
    )


def empty_text_as_null(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings with null. CSV cannot distinguish them, so Bronze treats them alike in every format."""
    return raw_df.replace("", None)


def deduplicate_by_key(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty key (the first column) and keep the greatest row per key in sort order.

    The files have no version column, so any choice is arbitrary; this one is independent of input row order.
    """
    key = raw_df.columns[0]
    return keep_greatest(empty_text_as_null(raw_df).filter(F.isnotnull(key)), [key])


def _deduplicate_large_export(raw_df: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_key` to a large export, using two full scans and one key-only scan.

    Duplicates are detected on the keys alone, so only candidate rows are sorted and shuffled. This requires a
    broadcast Bloom filter; if broadcasting is disabled, all rows are compared.
    """
    if raw_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return deduplicate_by_key(raw_df)
    key = raw_df.columns[0]
    keyed = empty_text_as_null(raw_df).filter(F.isnotnull(key))
    possible_duplicates, unique_rows = split_by_bloom_filter(
        keyed, keyed.groupBy(key).count().filter("count > 1"), key
    )
    return unique_rows.unionByName(deduplicate_by_key(possible_duplicates))


def dim_customers(raw_customers: DataFrame) -> DataFrame:
    """Build the customer dimension. Columns stay strings so postcodes and phone numbers keep leading zeros."""
    return deduplicate_by_key(raw_customers).selectExpr(
        "id AS customer_id",
        "ragione_sociale AS customer_name",
        "partita_iva AS vat_number",
        "indirizzo AS address",
        "cap AS postcode",
        "citta AS city",
        "provincia AS province",
        "email",
        "telefono AS phone",
    )


def dim_products(raw_products: DataFrame) -> DataFrame:
    """Build the product dimension. Products with an unparseable price are kept with a null price."""
    return deduplicate_by_key(raw_products).select(
        F.col("codice").alias("product_code"),
        F.col("descrizione").alias("description"),
        F.col("categoria").alias("category"),
        F.col("unita_misura").alias("unit"),
        typed("prezzo_listino").alias("list_price"),
    )


def history_order_lines(
    raw_orders: DataFrame, raw_lines: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and parse ERP order lines, then join them to their headers. Lines without a header are kept.

    If `customers` is provided, also add `known_customer`, which is looked up once per header.
    """
    headers = _deduplicate_large_export(raw_orders).select(
        F.col("id_ordine").alias("order_id"),
        F.lit(True).alias("has_header"),
        F.col("riferimento_cliente").alias("customer_ref"),
        F.col("id_cliente").alias("customer_id"),
        typed("data_ordine").alias("order_date"),
    )
    enriched_headers = (
        headers if customers is None else with_customer_columns(headers, customers)
    )
    lines = _deduplicate_large_export(raw_lines).select(
        F.col("id_riga").alias("line_id"),
        F.col("id_ordine").alias("order_id"),
        F.col("codice_articolo").alias("product_code"),
        F.col("descrizione_articolo").alias("description"),
        typed("quantita").alias("quantity"),
        typed("prezzo_unitario").alias("unit_price"),
        typed("importo_riga").alias("amount"),
    )
    return lookup(lines, enriched_headers, "order_id").selectExpr(
        "line_id",
        "order_id",
        "has_header IS NOT NULL AS has_header",
        "customer_ref",
        "customer_id",
        "order_date",
        "product_code",
        "description",
        "quantity",
        "unit_price",
        "amount",
        *enriched_headers.drop(*headers.columns).columns,
    )
