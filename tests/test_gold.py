"""Tests for building, incrementally updating and exporting the gold star schema."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom import cli
from orderloom.operators import facts, quality, wide_reports
from orderloom.plans import end_to_end
from orderloom.plans.dashboard import refresh_dashboard
from orderloom.plans.gold import (
    GOLD_SCHEMAS,
    GoldTables,
    build_gold,
    export_service_files,
)
from orderloom.plans.gold_update import IncrementalGold, update_gold
from orderloom.plans.load_audit import audit_bronze
from orderloom.queries import gold as gold_queries
from orderloom.queries.inputs import Inputs
from orderloom.sources import semicolon_files
from orderloom.sources.schemas import (
    EXTRACTION_REPLIES,
    SILVER_CORRECTION,
    SILVER_VALIDATION,
)
from orderloom.vocabulary import DIM_DATES, FACT
from tests import awkward
from tests.plain import assert_same_rows, run_plain_sql
from tests.samples import (
    RUN_TIME,
    at,
    collect_by_key,
    line,
    order,
    make_reply_rows,
    settings,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("data"), awkward.TABLES)


@pytest.fixture(scope="module")
def gold_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("gold"))


@pytest.fixture(scope="module")
def built(spark, data, gold_folder):
    return build_gold(spark, data, data, gold_folder, RUN_TIME)


@pytest.fixture(scope="module")
def gold(spark, gold_folder, built):
    return GoldTables(spark, gold_folder)


def stop(*arguments):
    raise InterruptedError


def test_build_report_counts_match_written_rows(built, gold):
    assert built.row_counts == {name: gold.read(name).count() for name in GOLD_SCHEMAS}
    assert (
        built.history_lines,
        built.incomplete_history_lines,
        built.drifted_history_lines,
    ) == (12, 5, 3)


def test_fact_table_retains_and_flags_unmatched_lines(gold):
    fact_rows = collect_by_key(gold.read(FACT), "line_id")
    drifts = [fact_rows[line_id].price_drift_pct for line_id in ("1", "2", "3", "5")]
    assert drifts == [Decimal("5.0"), Decimal("5.1"), Decimal("-5.1"), None]
    assert (
        fact_rows["10"].order_date,
        fact_rows["10"].is_incomplete,
        fact_rows["11"].order_key,
    ) == (None, True, None)
    no_report_row = fact_rows["S8-0"]
    assert (no_report_row.order_number, no_report_row.validation_status) == (
        "ORD-S8",
        "VALID",
    ) and no_report_row.is_incomplete
    assert (
        fact_rows["S1-0"].amount,
        fact_rows["S1-0"].source_document,
        "S1-1" in fact_rows,
    ) == (1, "altro.pdf", False)
    assert (fact_rows["-1"].data_origin, fact_rows["-2"].data_origin) == (
        "Pipeline Agentica",
        "Storico",
    )


def test_date_dimension_has_calendar_attributes(gold):
    day = date(2025, 3, 5)
    row = collect_by_key(gold.read(DIM_DATES), "date")[day]
    assert tuple(row) == (
        day,
        20250305,
        2025,
        "Q1",
        3,
        "March",
        "2025-03",
        5,
        "Wednesday",
    )


def test_one_sided_drift_returns_only_overpriced_lines(spark, data):
    inputs = Inputs(spark, data)
    overpriced_df = quality.drifted_lines(
        inputs.history_lines, inputs.products, two_sided=False
    )
    assert collect_by_key(overpriced_df, "line_id").keys() == {"2", "4", "11"}


def test_catalog_build_with_reviews_excludes_unapproved_orders(spark, data, gold):
    build_gold(
        spark, data, data, "catalog:gated_gold:orc", RUN_TIME, reviews_location=data
    )
    excluded_df = gold.read(FACT).subtract(
        GoldTables(spark, "catalog:gated_gold").read(FACT)
    )
    assert {row.order_key for row in excluded_df.collect()} == {"D:S3", "D:S5"}
    assert {
        table.name for table in spark.catalog.listTables("gated_gold")
    } == GOLD_SCHEMAS.keys()


def test_service_file_export_overwrites_and_round_trips(
    spark, gold, gold_folder, tmp_path
):
    for _ in range(2):
        export_service_files(spark, gold_folder, str(tmp_path))
    for name, schema in GOLD_SCHEMAS.items():
        exported_df = semicolon_files.read_files(spark, str(tmp_path / name), schema)
        assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(
            gold.read(name).replace("", None)
        )
    assert all(
        path.read_bytes().startswith(b"\xef\xbb\xbf")
        for path in tmp_path.glob("*/*.csv")
    )


def test_cli_exports_with_dashboard_names(
    gold, gold_folder, tmp_path, spark, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "export-gold",
            "--gold-location",
            gold_folder,
            "--folder",
            str(tmp_path),
            "--dashboard-names",
        ]
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "dim_clienti",
        "dim_articoli",
        "dim_data",
        "fact_ordini",
    }
    assert (
        next(tmp_path.glob("fact_ordini/*.csv"))
        .read_text("utf-8-sig")
        .startswith("Riga_ID;Numero_Ordine;")
    )


def test_dashboard_measures_match_reference_sql(
    spark, data, gold, gold_folder, tmp_path
):
    refresh_dashboard(spark, gold_folder, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 7
    for table_path in tmp_path.iterdir():
        assert_same_rows(
            spark.read.parquet(str(table_path)), run_plain_sql(table_path.stem, data)
        )


def test_incremental_update_matches_full_rebuild_after_late_rows_and_interruption(
    spark, data, gold, tmp_path, monkeypatch
):
    # Load every other row first, so the rest arrive late relative to any high-water mark.
    partial_silver = {
        name: awkward.TABLES[name][::2]
        for name in (SILVER_VALIDATION, SILVER_CORRECTION)
    }
    initial_data = write_tables(tmp_path / "earlier", awkward.TABLES | partial_silver)
    folder = tmp_path / "gold"
    update_gold(spark, initial_data, initial_data, str(folder), RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "dim_dates", stop)
        update_gold(spark, data, data, str(folder), RUN_TIME)
    update_gold(spark, data, data, str(folder), RUN_TIME)

    updated = IncrementalGold(spark, str(folder))
    assert all(
        collect_sorted_tuples(updated.gold.read(name))
        == collect_sorted_tuples(gold.read(name))
        for name in GOLD_SCHEMAS
    )
    files_before = set(folder.rglob("*"))
    update_gold(spark, data, data, str(folder), RUN_TIME)
    assert set(folder.rglob("*")) == files_before


def test_order_reingested_as_invalid_is_deleted_from_fact_table(spark, tmp_path):
    for hours, status in ((0, "VALID"), (48, "INVALID")):
        data = write_tables(
            tmp_path / status,
            {SILVER_VALIDATION: [("a", "a.pdf", status, order(), None, at(hours))]},
        )
        update_gold(spark, data, data, str(tmp_path / "gold"), RUN_TIME)
        gold = GoldTables(spark, str(tmp_path / "gold"))
        assert (
            gold.read(FACT).count()
            == gold.read(DIM_DATES).count()
            == (status == "VALID")
        )


def test_fact_table_partition_count_is_independent_of_task_count(spark, gold, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        GoldTables(spark, str(tmp_path)).replace(FACT, gold.read(FACT).repartition(40))
    partition_count = (
        gold.read(FACT).selectExpr("data_origin", "year(order_date)").distinct().count()
    )
    assert (
        len(list(tmp_path.glob("*/origin=*/order_year=*/segment=*"))) == partition_count
    )


def test_incremental_update_replaces_only_changed_orders(spark, tmp_path):
    def run_update(changed_order, run_time):
        orders = {"changed": changed_order, "same": order()}
        rows = [
            (document_id, "a.pdf", "VALID", order_json, None, at(0))
            for document_id, order_json in orders.items()
        ]
        data = write_tables(
            tmp_path / "in",
            awkward.TABLES | {SILVER_VALIDATION: rows, SILVER_CORRECTION: []},
        )
        update_gold(spark, data, data, str(tmp_path / "gold"), run_time)
        return set(tmp_path.glob("gold/*/origin=history/*/*/*.parquet"))

    history_files = run_update(order(data_ordine="2019-01-01"), at(1))
    assert (
        run_update(order(line(importo=340), data_ordine="2019-01-02"), at(2))
        == history_files
        != set()
    )
    gold = GoldTables(spark, str(tmp_path / "gold"))
    lines_df = (
        gold.read(FACT)
        .filter("order_key LIKE 'D:%'")
        .selectExpr("line_id", "amount", "unix_seconds(processed_at)")
    )
    assert collect_sorted_tuples(lines_df) == [
        ("changed-0", 340, at(2).timestamp()),
        ("same-0", 34, at(1).timestamp()),
    ]
    assert collect_sorted_tuples(gold.read(DIM_DATES)) == collect_sorted_tuples(
        facts.dim_dates(gold.read(FACT))
    )


def test_end_to_end_run_resumes_from_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    data = write_tables(
        tmp_path / "in",
        {
            EXTRACTION_REPLIES: make_reply_rows(
                {"a": order(), "b": order(cliente_raw=None)}
            )
        },
    )
    arguments = (
        spark,
        data,
        data,
        str(tmp_path / "silver"),
        str(tmp_path / "gold"),
        RUN_TIME,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "build_gold", stop)
        end_to_end.run_end_to_end(*arguments)
    monkeypatch.setattr(end_to_end, "run_silver_landing", stop)
    assert collect_sorted_tuples(end_to_end.run_end_to_end(*arguments)) == [
        ("2025-03", "Pipeline Agentica", "VALID", 1, 1, 1, 0, 34)
    ]


def test_quarantine_records_reason_for_each_row(spark, data, tmp_path):
    audit_bronze(spark, data, str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "bronze_quarantine.parquet")
    ).filter("table_name = 'articoli'")
    assert collect_sorted_tuples(
        quarantine_df.selectExpr(
            "get_json_object(row_json, '$.codice') AS code", "reason", "row_count"
        )
    ) == [
        (None, "keyless", 1),
        ("BIG-2", "unreadable", 1),
        ("DAD-10", "superseded", 1),
        ("VIT-2", "unreadable", 1),
    ]


def test_wide_report_sanitizes_names_without_dropping_columns(spark, data):
    report_df = gold_queries.sanitize_column_names(spark, data)
    assert_same_rows(report_df, run_plain_sql("category_totals", data), ("safe_name",))
    assert [
        name
        for _, name in collect_sorted_tuples(report_df, "original_name", "safe_name")
    ] == [
        *(
            "Abbuoni",
            "Cablaggio",
            "FISSAGGI",
            "Fissaggi_2",
            "Fissaggi_2_2",
            "Pi___grandi___",
            "UNKNOWN",
            "order_month",
        )
    ]


@given(st.lists(st.text("aA_2 è-", min_size=1, max_size=3)))
def test_sanitize_names_is_idempotent_and_returns_unique_ascii_names(names):
    sanitized = wide_reports.sanitize_names(names)
    assert len({name.lower() for name in sanitized}) == len(names)
    assert all(
        name.isascii() and name.replace("_", "a").isalnum() for name in sanitized
    )
    assert wide_reports.sanitize_names(sanitized) == sanitized
