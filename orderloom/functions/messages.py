"""Schemas and struct helpers for the three JSON messages that agents exchange: request, report and correction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.json_text import json_field
from orderloom.functions.numbers import AMOUNT, PRICE, QUANTITY, parse_number

# Struct field name -> (JSON key, data type).
_LINE_FIELDS = {
    "description_raw": ("descrizione_raw", "string"),
    "product_code": ("codice", "string"),
    "description": ("descrizione", "string"),
    "quantity": ("quantita", QUANTITY),
    "unit": ("unita", "string"),
    "unit_price": ("prezzo_unitario", PRICE),
    "amount": ("importo", AMOUNT),
}
_HEADER_FIELDS = {
    "kind": ("tipo", "string"),
    "confidence": ("confidenza", "double"),
    "customer_raw": ("cliente_raw", "string"),
    "vat_number": ("partita_iva", "string"),
    "customer_ref": ("riferimento_cliente", "string"),
    "order_date_raw": ("data_ordine", "string"),
    "declared_total": ("totale", AMOUNT),
    "notes": ("note", "string"),
    "answer": ("risposta", "string"),
    "reason": ("motivo", "string"),
    "source": ("fonte", "string"),
}
_LINES_KEY = "righe"

LINE_COLUMNS = tuple(_LINE_FIELDS)
GENERATED_NUMBER_PREFIX = "ORD-"


def _build_request_type(field_template: str, lines_name: str) -> str:
    header_ddl, line_ddl = (
        ", ".join(
            field_template.format(name=name, key=key, type=dtype)
            for name, (key, dtype) in fields.items()
        )
        for fields in (_HEADER_FIELDS, _LINE_FIELDS)
    )
    return f"struct<{header_ddl}, {lines_name} array<struct<{line_ddl}>>>"


REQUEST_TYPE = _build_request_type("{name} {type}", "lines")
REQUEST_JSON_TYPE = _build_request_type("{key} {type}", _LINES_KEY)

REPORT_TYPE = f"""struct<
    validation_status string,
    customer_validation struct<
        status string, matched_customer_id string, matched_customer_name string, confidence double,
        issues array<string>>,
    line_validations array<struct<
        line_number int, status string, product_code string, matched_product_code string,
        matched_product_description string, price_expected {PRICE}, price_received {PRICE}, confidence double,
        issues array<string>>>,
    warnings array<string>,
    errors array<string>,
    summary struct<
        total_lines int, valid_lines int, warning_lines int, error_lines int, total_warnings int,
        total_errors int, blocking_issues array<string>, review_required array<string>,
        recommended_action string, notes string>>"""

CORRECTION_TYPE = f"""struct<
    correctable boolean, request {REQUEST_TYPE}, changes array<string>, lines_changed int, blockers string,
    reason string>"""


def _cast_text(text: Column, data_type: str) -> Column:
    """Cast a string to `data_type`. Values are read as strings first because agents sometimes quote numbers."""
    return text if data_type == "string" else parse_number(text, data_type)


def header_field(variant: Column | str, name: str) -> Column:
    """Extract a typed header field from a request variant."""
    key, data_type = _HEADER_FIELDS[name]
    return _cast_text(json_field(variant, key), data_type)


def extract_raw_lines(
    variant: Column | str, columns: Sequence[str] = LINE_COLUMNS
) -> Column:
    """Extract the lines of a request variant with the given fields as strings, or null if it has no lines array."""
    fields = ", ".join(f"{_LINE_FIELDS[name][0]} string" for name in columns)
    return json_field(variant, _LINES_KEY, f"array<struct< {fields} >>")


def cast_line_fields(
    raw_line: Column, columns: Sequence[str] = LINE_COLUMNS
) -> list[Column]:
    """Cast one element of `extract_raw_lines` to typed columns."""
    return [
        _cast_text(raw_line[_LINE_FIELDS[name][0]], _LINE_FIELDS[name][1]).alias(name)
        for name in columns
    ]


def parse_request_lines(
    variant: Column | str, columns: Sequence[str] = LINE_COLUMNS
) -> Column:
    """Parse the lines of a request variant. The array and its elements are never null."""
    lines = F.transform(
        extract_raw_lines(variant, columns),
        lambda line: F.struct(*cast_line_fields(line, columns)),
    )
    return F.ifnull(lines, F.array())


def parse_request_variant(
    variant: Column | str, line_columns: Sequence[str] = LINE_COLUMNS
) -> Column:
    """Parse a request variant into a struct. Line parsing dominates the cost, so callers can prune `line_columns`."""
    header = (header_field(variant, name).alias(name) for name in _HEADER_FIELDS)
    return F.struct(*header, parse_request_lines(variant, line_columns).alias("lines"))


def build_request(lines: Column, **header: Column) -> Column:
    """Build a request struct. Header fields that are not provided default to null."""
    fields = (
        header.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, (_, dtype) in _HEADER_FIELDS.items()
    )
    return F.struct(*fields, lines.alias("lines"))


def json_struct_with_source(request_column: str) -> Column:
    """Set a request's source to the row's `file_name` and rename its fields to their JSON keys."""
    return (
        F.col(request_column)
        .withField("source", F.col("file_name"))
        .cast(REQUEST_JSON_TYPE)
    )


def order_number(customer_ref: Column) -> Column:
    """Return the customer's order reference, or generate one from `document_id` if it is null or empty."""
    generated = F.concat(F.lit(GENERATED_NUMBER_PREFIX), "document_id")
    return F.when(customer_ref != "", customer_ref).otherwise(generated)
