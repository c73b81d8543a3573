"""Builders for small test datasets. All companies, VAT numbers, addresses and agent replies are fictional."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.plans.intake import read_requests
from orderloom.sources.schemas import CUSTOMERS, EXTRACTION_REPLIES, PRODUCTS, SCHEMAS
from orderloom.sources.storage import checkpointed

START = datetime(2025, 3, 1, tzinfo=UTC)
RUN_TIME = datetime(2026, 2, 3, 4, 5, 6, tzinfo=UTC)

BELLANI = "Officina Bellani Torretta S.r.l."
CUSTOMER_ROWS = [
    (
        "C1",
        BELLANI,
        "IT001",
        "Via Uno, 1",
        "00184",
        "Torretta",
        "TR",
        "ordini@bellani.example",
        "0511",
    ),
    (
        "C2",
        "Fonderia Marzò & Figli S.p.A.",
        "IT002",
        'Via "Due"; 2\r\nscala B',
        "00200",
        "Marzo",
        "MZ",
        None,
        None,
    ),
    (
        "C3",
        "Gemelli Impianti Srl",
        "IT003",
        None,
        None,
        None,
        None,
        "uno@gemelli.example",
        None,
    ),
    (
        "C4",
        "Gemelli Impianti S.n.c.",
        "IT004",
        None,
        None,
        None,
        "TR",
        "due@gemelli.example",
        None,
    ),
]
PRODUCT_ROWS = [
    ("DAD-10", "Dado M10 inox", "Fissaggi", "nr", "3.40"),
    ("FAS-200", "Fascetta nylon 200mm", "Cablaggio", "conf", "10"),
    ("FAS-300", "Fascetta nylon 300mm", "Cablaggio", "conf", "100"),
    ("TUB-1", 'Tubo flessibile 1/2"', None, "m", None),
    ("SCO-1", "Sconto fedeltà", "Abbuoni", None, "-5"),
]


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table given an input table name or a DDL schema. Missing trailing values default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write Parquet tables and return their directory. Master data defaults to the samples, other tables to empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    rows_by_table = {CUSTOMERS: CUSTOMER_ROWS, PRODUCTS: PRODUCT_ROWS, **tables}
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def line(**changes: object) -> dict:
    """Build a valid order line (ten M10 nuts at list price) with optional field overrides."""
    defaults = {
        "descrizione_raw": "dadi M10",
        "codice": "DAD-10",
        "descrizione": "Dado M10 inox",
        "quantita": 10,
    }
    return {**defaults, "unita": "nr", "prezzo_unitario": 3.4, "importo": 34, **changes}


def order(*lines: object, **changes: object) -> str:
    """Build a valid order as JSON with optional field overrides. Defaults to a single valid line."""
    defaults = {
        "tipo": "ordine",
        "confidenza": 0.95,
        "cliente_raw": BELLANI,
        "riferimento_cliente": "PO-1",
    }
    return json.dumps(
        {
            **defaults,
            "data_ordine": "2025-03-05",
            "righe": lines or [line()],
            **changes,
        },
        ensure_ascii=False,
    )


def report(
    status: str | None = "VALID", customer_id: str | None = "C1", **extra_fields: object
) -> str:
    customer = {"matched_customer_id": customer_id}
    return json.dumps(
        {"validation_status": status, "customer_validation": customer, **extra_fields}
    )


def make_reply_rows(replies: Mapping[str, str | None]) -> list[tuple]:
    """Build one extraction reply row per document ID, with timestamps one hour apart."""
    return [
        (n, doc_id, f"{doc_id}.pdf", at(n), text)
        for n, (doc_id, text) in enumerate(replies.items())
    ]


def requests(spark: SparkSession, replies: Mapping[str, str | None]) -> DataFrame:
    return checkpointed(
        read_requests(
            create_dataframe(spark, EXTRACTION_REPLIES, make_reply_rows(replies))
        )
    )


def collect_by_key(df: DataFrame, key: str = "document_id") -> dict[object, Row]:
    """Collect rows into a dict indexed by the `key` column, asserting that its values are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
