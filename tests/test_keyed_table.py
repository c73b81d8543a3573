import shutil

import pyarrow.parquet as pq
import pytest

from orderloom.sources import storage
from orderloom.sources.keyed_table import KeyedTable
from tests.samples import (
    create_arrow_table,
    create_dataframe,
    settings,
    collect_sorted_tuples,
)

SCHEMA = "id string, value int"


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with two segments: one with keys a and b, and one with key c."""
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["id"],
        {"size": "if(value < 100, 'small', 'big')"},
    )
    table.upsert(
        create_dataframe(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3)]).coalesce(1)
    )
    table.upsert(create_dataframe(spark, SCHEMA, [("c", 4)]))
    return table


def get_file_paths(table, key):
    df = table.spark.read.parquet(table.path).filter(f"id = '{key}'")
    return {path for (path,) in df.select("_metadata.file_path").collect()}


def stop(*arguments):
    raise InterruptedError


def test_upsert_replaces_all_rows_for_key_and_rewrites_only_affected_files(
    spark, table
):
    unaffected_files = get_file_paths(table, "c")
    for _ in range(2):
        table.upsert(create_dataframe(spark, SCHEMA, [("a", 500), ("d", 6)]))
        assert collect_sorted_tuples(table.read()) == [
            ("a", 500),
            ("b", 3),
            ("c", 4),
            ("d", 6),
        ]
    assert get_file_paths(table, "c") == unaffected_files


def test_upsert_deletes_keys_without_replacement_rows(spark, table):
    table.upsert(
        create_dataframe(spark, SCHEMA, []),
        keys=create_dataframe(spark, "id string", ["b", "c"]),
    )
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 2)]


@pytest.mark.parametrize("path", ["", "plain.parquet"])
def test_upsert_rejects_incompatible_partition_layout(spark, tmp_path, path):
    pq.write_table(create_arrow_table(SCHEMA, [("a", 1)]), tmp_path / "plain.parquet")
    with pytest.raises(ValueError, match="not partitioned"):
        KeyedTable(spark, str(tmp_path / path), SCHEMA, ["id"]).upsert(
            create_dataframe(spark, SCHEMA, [("a", 2)])
        )


def test_interrupted_partition_overwrite_loses_no_data(spark, table, monkeypatch):
    (file_with_b,) = get_file_paths(table, "b")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_apply", stop)
        table.upsert(create_dataframe(spark, SCHEMA, [("a", 5)]))
    # Simulate a crash after Spark deletes the old partition but before it moves the new one in.
    shutil.rmtree(file_with_b.removeprefix("file:").rpartition("/")[0])

    table.upsert(create_dataframe(spark, SCHEMA, [("a", 6)]))
    table.recover()
    assert collect_sorted_tuples(table.read()) == [("a", 6), ("b", 3), ("c", 4)]


def test_compaction_preserves_rows_in_single_file(table):
    rows_before = collect_sorted_tuples(table.read())
    table.compact()
    assert (collect_sorted_tuples(table.read()), len(table.read().inputFiles())) == (
        rows_before,
        1,
    )


def test_interrupted_compaction_loses_no_data(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_apply", stop)
        table.compact()
    # Simulate a crash after Spark deletes the old table but before it writes the new one.
    shutil.rmtree(table.path)

    table.upsert(create_dataframe(spark, SCHEMA, [("a", 6)]))
    table.recover()
    assert collect_sorted_tuples(table.read()) == [("a", 6), ("b", 3), ("c", 4)]


def test_staging_failure_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_tuples(table.read())
    keys_df = create_dataframe(spark, "id string", ["a"])
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            keys_df.repartition(1).selectExpr(
                "id", "int(raise_error('made-up failure')) AS value"
            ),
            keys_df,
        )
    assert storage.list_names(spark, f"{table.path}/_staging")
    table.recover()
    assert collect_sorted_tuples(table.read()) == rows_before


def test_files_are_clustered_by_key_regardless_of_input_partitioning(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])
    df = spark.range(200_000).selectExpr(
        "format_string('%06d', id) AS id", "int(id) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.upsert(df.repartition(24, "value"))
    files_before = set(table.read().inputFiles())
    table.upsert(
        df.filter("value BETWEEN 70000 AND 70199").selectExpr("id", "-value AS value")
    )
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) <= 2
    )
    assert collect_sorted_tuples(
        table.read().selectExpr("count(*)", "count_if(value < 0)")
    ) == [(200_000, 200)]
