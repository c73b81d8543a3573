"""Tests that jobs avoid unnecessary shuffles and minimize the data written."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.operators import bronze, facts, key_filter
from orderloom.plans.gold import GoldTables, build_gold
from orderloom.plans.silver_landing import SilverTables
from orderloom.sources.logs import AppendLog
from orderloom.sources.schemas import HISTORY_LINES, HISTORY_ORDERS, SILVER_VALIDATION
from orderloom.sources.storage import PARQUET_CODEC, materialize_to_parquet
from orderloom.vocabulary import DIM_CUSTOMERS, FACT, HISTORY_ORIGIN
from tests.samples import (
    RUN_TIME,
    at,
    create_dataframe,
    order,
    report,
    settings,
    collect_sorted_tuples,
    write_tables,
)


def get_compression_codecs(df):
    footers = (
        pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def get_ranges_per_file(spark, path, column):
    df = spark.read.parquet(str(path)).selectExpr(
        "_metadata.file_path", f"int({column}) AS number"
    )
    return collect_sorted_tuples(
        df.groupBy("file_path")
        .agg(F.min("number"), F.max("number"), F.count("*"))
        .drop("file_path")
    )


def test_history_deduplication_compares_only_reexported_rows(spark, monkeypatch):
    headers = [
        (1, "PO-1", "C1", "2024-01-02"),
        (2, "PO-2", "C1", "2024-01-03"),
        (2, "PO-3", "C2", "2024-01-03"),
    ]
    initial_lines = [(n, 1, "DAD-10", "") for n in range(2_000)]
    reexported_lines = [
        initial_lines[5],
        (6, 2, "AAA-1", "moved"),
        (7, None, "ZZZ-1", "orphan"),
        (8, 1, "DAD-10", "new"),
        (None, 1),
    ]
    dedup_inputs = []
    original_dedup = bronze.keep_greatest
    monkeypatch.setattr(
        bronze,
        "keep_greatest",
        lambda df, key: dedup_inputs.append(df) or original_dedup(df, key),
    )
    raw_dfs = create_dataframe(spark, HISTORY_ORDERS, headers), create_dataframe(
        spark, HISTORY_LINES, initial_lines + reexported_lines
    )
    history_df = bronze.history_order_lines(*raw_dfs)

    updated_rows = {6: (6, "PO-3", "moved"), 8: (8, "PO-1", "new")}
    expected = [updated_rows.get(n, (n, "PO-1", None)) for n in range(2_000)]
    assert (
        collect_sorted_tuples(history_df, "line_id", "customer_ref", "description")
        == expected
    )
    assert [df.count() for df in dedup_inputs] == [2, 8]


def test_history_lines_are_written_without_shuffle(spark, tmp_path):
    values = {
        "line_id": "id",
        "order_date": "'2024-01-02'",
        "date_id": 20240102,
        "data_origin": f"'{HISTORY_ORIGIN}'",
    }
    columns = (
        f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in facts.FACT_TYPES.items()
    )
    gold = GoldTables(spark, str(tmp_path))
    gold.replace(FACT, spark.range(0, 300, 1, 3).selectExpr(*columns))
    assert get_ranges_per_file(spark, gold.tables.path(FACT), "line_id") == [
        (0, 99, 100),
        (100, 199, 100),
        (200, 299, 100),
    ]


def test_silver_and_staged_data_use_zstd_compression(spark, tmp_path):
    df = create_dataframe(
        spark, SILVER_VALIDATION, [("a", "a.pdf", "VALID", order(), report(), at(0))]
    )
    staged_df = materialize_to_parquet(df, "orders", PARQUET_CODEC)
    validations = SilverTables(spark, str(tmp_path)).validations
    for _ in range(2):
        validations.upsert(staged_df)
        assert (
            get_compression_codecs(staged_df)
            == get_compression_codecs(validations.read())
            == {"ZSTD"}
        )
    assert collect_sorted_tuples(validations.read()) == collect_sorted_tuples(df)


def test_gold_tables_use_zstd_compression(spark, masters, tmp_path):
    gold = GoldTables(spark, str(tmp_path))
    gold.replace(DIM_CUSTOMERS, masters.customers)
    assert get_compression_codecs(gold.read(DIM_CUSTOMERS)) == {"ZSTD"}
    assert collect_sorted_tuples(gold.read(DIM_CUSTOMERS)) == collect_sorted_tuples(
        masters.customers
    )


def test_append_missing_avoids_shuffling_new_rows_for_large_log(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), "id bigint")
    log.append(spark.range(0, 50, 1, 1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        log.append_missing(spark.range(0, 300, 1, 3), ["id"])
    assert get_ranges_per_file(spark, log.path, "id") == [
        (0, 49, 50),
        (50, 99, 50),
        (100, 199, 100),
        (200, 299, 100),
    ]


def test_saturated_bitmaps_do_not_drop_or_duplicate_log_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 1)
    schema = "id int, version int, note string"
    keys = [(n, version) for n in range(100) for version in (None, 1)]
    log = AppendLog(spark, str(tmp_path / "log"), schema)
    for note, batch_keys in (
        ("first", keys[::3]),
        ("second", keys[1:]),
        ("third", keys),
    ):
        log.append_missing(
            create_dataframe(spark, schema, [(*key, note) for key in batch_keys]),
            ["id", "version"],
        )
    assert collect_sorted_tuples(log.read()) == [
        (*key, "second" if n % 3 else "first") for n, key in enumerate(keys)
    ]


def test_history_joins_customers_once_per_order(spark, tmp_path, monkeypatch):
    headers = [(0, "PO-1", "C1", "2024-01-02"), (1, "PO-2", "retired", "2024-01-03")]
    lines = [(n, n % 3, "DAD-10", "Dado", "1", "3.40", "3.40") for n in range(300)]
    data_dir = write_tables(
        tmp_path / "in", {HISTORY_ORDERS: headers, HISTORY_LINES: lines}
    )
    lookup_calls, original_lookup = [], facts.lookup
    monkeypatch.setattr(
        facts,
        "lookup",
        lambda df, table, key: lookup_calls.append((key, df))
        or original_lookup(df, table, key),
    )
    result = build_gold(spark, data_dir, data_dir, str(tmp_path / "gold"), RUN_TIME)
    assert (result.history_lines, result.incomplete_history_lines) == (300, 200)
    assert sum(df.count() for key, df in lookup_calls if key == "customer_id") == 2
