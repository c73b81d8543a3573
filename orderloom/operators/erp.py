"""Builds ERP import records, one per line of each order whose final status is valid."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import iso_date
from orderloom.functions.messages import order_number
from orderloom.functions.numbers import AMOUNT, PRICE, QUANTITY, TOTAL, sum_amounts
from orderloom.operators.relational import posexplode_once
from orderloom.sources.semicolon_files import encode_csv_file
from orderloom.vocabulary import VALID

# Lineage metadata for exported records, and the import columns as (name, type, header).
LINEAGE = "Agent1->Agent2->Agent3->Agent2"
VERSION = "1.0"
_IMPORT_COLUMNS = (
    ("order_number", "string", "Numero Ordine"),
    ("order_date", "date", "Data Ordine"),
    ("customer_id", "string", "Cliente ID"),
    ("customer_name", "string", "Cliente"),
    ("vat_number", "string", "Partita IVA"),
    ("product_code", "string", "Codice Articolo"),
    ("description", "string", "Descrizione"),
    ("category", "string", "Categoria"),
    ("quantity", QUANTITY, "Quantità"),
    ("unit", "string", "UM"),
    ("unit_price", PRICE, "Prezzo Unitario"),
    ("amount", AMOUNT, "Importo Riga"),
    ("validation_status", "string", "Stato Validazione"),
    ("processed_at", "timestamp", "Data Elaborazione"),
    ("source_document", "string", "Documento Origine"),
    ("lineage", "string", "Pipeline"),
    ("version", "string", "Versione"),
)
IMPORT_HEADERS = {name: header for name, _, header in _IMPORT_COLUMNS}
ERP_SCHEMA = "document_id string, line_number int, " + ", ".join(
    f"{name} {dtype}" for name, dtype, _ in _IMPORT_COLUMNS
)

EXPORTED = "exported"
AMENDED = "amended"
WITHDRAWN = "withdrawn"

_CAUSE_TYPES = {
    "run_number": "int",
    "reply_id": "bigint",
    "previous_reply_id": "bigint",
    "destination": "string",
}
CHANGE_SCHEMA = (
    "run_number int, document_id string, change string, reply_id bigint, previous_reply_id bigint, "
    f"destination string, old_total {TOTAL}, new_total {TOTAL}, lines array<struct<{ERP_SCHEMA}>>"
)

_MAX_FILENAME_ORDER_NUMBER_LENGTH = 80


def build_erp_lines(outcomes: DataFrame, run_time: datetime) -> DataFrame:
    """Build ERP lines from valid orders enriched with master data. Orders with warnings are held for human review."""
    orders = outcomes.filter(F.col("final_status") == VALID).select(
        "document_id",
        order_number(F.col("request.customer_ref")).alias("order_number"),
        iso_date(F.col("request.order_date_raw")).alias("order_date"),
        "customer.customer_id",
        "customer.customer_name",
        "customer.vat_number",
        F.col("final_status").alias("validation_status"),
        F.lit(run_time).alias("processed_at"),
        F.col("file_name").alias("source_document"),
        F.lit(LINEAGE).alias("lineage"),
        F.lit(VERSION).alias("version"),
        F.arrays_zip(
            F.col("request.lines").alias("line"),
            F.col("catalog.category").alias("category"),
        ).alias("items"),
    )
    lines = posexplode_once(orders, "items", "item").select(
        "*", "item.line.*", "item.category"
    )
    return lines.selectExpr(
        "document_id", "position + 1 AS line_number", *IMPORT_HEADERS
    )


def detect_export_changes(
    old_lines: DataFrame, new_lines: DataFrame, documents: DataFrame | None = None
) -> DataFrame:
    """Return one row per order whose ERP lines changed, ignoring `processed_at`, with its new `lines`.

    `documents` optionally supplies the cause of each change: the run, the previous and current reply, and the new
    destination. An order's lines come from one input row, which bounds the group size.
    """
    old, new = (
        df.select(
            "document_id",
            F.struct("document_id", "line_number", *IMPORT_HEADERS).alias(name),
        )
        for df, name in ((old_lines, "old"), (new_lines, "lines"))
    )
    combined = old.unionByName(new, allowMissingColumns=True)
    combined = combined.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _CAUSE_TYPES.items()}
    )
    if documents is not None:
        combined = combined.unionByName(
            documents.select("document_id", *_CAUSE_TYPES), allowMissingColumns=True
        )
    versions = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("old", "lines")
    )

    def drop_processed_at(lines_col: str) -> Column:
        return F.transform(lines_col, lambda line: line.dropFields("processed_at"))

    def compute_total(lines_col: str) -> Column:
        return F.when(F.size(lines_col) > 0, sum_amounts(f"{lines_col}.amount"))

    change_type = (
        F.when(F.size("old") == 0, EXPORTED)
        .when(F.size("lines") == 0, WITHDRAWN)
        .otherwise(AMENDED)
    )
    return (
        combined.groupBy("document_id")
        .agg(*versions, *(F.max(name).alias(name) for name in _CAUSE_TYPES))
        .filter(drop_processed_at("old") != drop_processed_at("lines"))
        .withColumns(
            {
                "change": change_type,
                "old_total": compute_total("old"),
                "new_total": compute_total("lines"),
            }
        )
        .drop("old")
    )


def changed_lines(changes: DataFrame) -> DataFrame:
    """Explode the new ERP lines from `detect_export_changes`, keeping each order's lines contiguous and sorted."""
    return changes.select(F.inline("lines"))


def to_import_records(changes: DataFrame) -> DataFrame:
    """Return `changed_lines` with the ERP import headers as column names."""
    return changed_lines(changes).select(*IMPORT_HEADERS).toDF(*IMPORT_HEADERS.values())


def build_order_files(lines: DataFrame) -> DataFrame:
    """Serialize ERP lines to one CSV file per order, returning `document_id`, `path` and `content`.

    Files are named by order number and run time, plus a hash of the document id because customers reuse order numbers.
    """
    safe_number = F.regexp_replace("order_number", "[^A-Za-z0-9-]", "_").substr(
        1, _MAX_FILENAME_ORDER_NUMBER_LENGTH
    )
    run_time = F.to_csv(
        F.struct("processed_at"),
        {"timestampFormat": "yyyyMMdd_HHmmss", "timeZone": "UTC"},
    )
    digest = F.sha2("document_id", 256).substr(1, 32)
    records = F.sort_array(
        F.collect_list(
            F.struct("line_number", F.struct(*IMPORT_HEADERS).alias("record"))
        )
    )
    return (
        lines.groupBy("document_id", "order_number", "processed_at")
        .agg(records["record"].alias("records"))
        .select(
            "document_id",
            F.format_string(
                "ERP_ORDINE_%s_%s_%s.csv", safe_number, run_time, digest
            ).alias("path"),
            encode_csv_file(list(IMPORT_HEADERS.values()), F.col("records")).alias(
                "content"
            ),
        )
    )
