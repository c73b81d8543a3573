import csv
import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom.plans.inputs import (
    MissingInputError,
    load_history,
    load_masters,
    read_input,
)
from orderloom.sources import documents, semicolon_files, storage
from orderloom.sources.bronze import BronzeFolder, read_reply_files
from orderloom.sources.logs import AppendLog
from orderloom.sources.schemas import CUSTOMERS, EXTRACTION_REPLIES, INBOX, PRODUCTS
from tests import awkward
from tests.samples import (
    RUN_TIME,
    create_dataframe,
    collect_by_key,
    collect_sorted_tuples,
    write_tables,
)


def generate_adversarial_texts(count):
    """Generate random strings consisting mostly of delimiters, quotes and line breaks."""
    rng = random.Random(7)
    return [
        "".join(rng.choices('a,;"\\\n\r #è', k=rng.randint(1, 6))) for _ in range(count)
    ]


def test_bronze_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = generate_adversarial_texts(1000)
    products_df = create_dataframe(spark, PRODUCTS, zip(*[iter(texts)] * 5))
    bronze = BronzeFolder(spark, str(tmp_path))
    bronze.land_csv(PRODUCTS, products_df)
    assert collect_sorted_tuples(bronze.read_csv(PRODUCTS)) == collect_sorted_tuples(
        products_df
    )


def test_load_masters_preserves_unescaped_quotes_and_leading_zeros(spark, tmp_path):
    catalog_csv = 'c,d,e,f,g\r\nT1,Tubo 1/2" inox,Tubi,m,2.5\r\nT2,"a, b",,m,\r\n'
    (tmp_path / "articoli.csv").write_bytes(catalog_csv.encode("utf-8-sig"))
    (tmp_path / "clienti.csv").write_text(
        "id,a,b,c,d,e,f,g,h\n007,Prova Srl,,,00184,,,,0511\n"
    )
    customers_df, products_df = load_masters(spark, str(tmp_path))
    assert collect_sorted_tuples(products_df) == [
        ("T1", 'Tubo 1/2" inox', "Tubi", "m", Decimal("2.5")),
        ("T2", "a, b", None, "m", None),
    ]
    assert collect_sorted_tuples(customers_df, "customer_id", "postcode", "phone") == [
        ("007", "00184", "0511")
    ]


def test_raw_replies_round_trip_through_bronze(spark, tmp_path):
    replies_df = create_dataframe(spark, EXTRACTION_REPLIES, awkward.EXTRACTION_REPLIES)
    BronzeFolder(spark, str(tmp_path)).land_replies(replies_df)
    assert collect_sorted_tuples(
        read_input(spark, str(tmp_path), EXTRACTION_REPLIES)
    ) == collect_sorted_tuples(replies_df)


def test_reads_one_reply_per_file(spark, tmp_path):
    (tmp_path / "ordine 1+2.pdf.json").write_text('{\n "tipo": "info"\n}')
    replies_df = read_reply_files(spark, str(tmp_path))
    assert collect_sorted_tuples(replies_df, "file_name", "reply") == [
        ("ordine 1+2.pdf", '{\n "tipo": "info"\n}')
    ]


def test_history_is_optional_and_customers_are_required(spark, tmp_path):
    assert not load_history(spark, str(tmp_path)).available
    with pytest.raises(MissingInputError):
        read_input(spark, str(tmp_path), CUSTOMERS)


def test_corrupt_history_raises_instead_of_being_treated_as_missing(spark, tmp_path):
    write_tables(tmp_path, {})
    (tmp_path / "righe_ordini_storici.parquet").write_text(
        "made-up text that is no Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_history(spark, str(tmp_path)).lines.collect()


def test_read_documents_derives_ids_from_content(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a (1).pdf", "sub/B.PDF", "c.txt"):
        (tmp_path / name).write_bytes(b"%PDF")
    actual = collect_sorted_tuples(
        documents.read_documents(spark, str(tmp_path)), "file_name", "document_id"
    )
    assert [name for name, _ in actual] == ["B.PDF", "a (1).pdf"]
    assert actual[0][1] == actual[1][1]


def test_store_documents_preserves_ids_names_and_content(spark, tmp_path):
    folder = tmp_path / "a folder"
    inbox_df = create_dataframe(spark, INBOX, awkward.INBOX)
    for _ in range(2):
        documents.store_documents(inbox_df, str(folder))
    expected_df = (
        inbox_df.filter(F.length("content") > 0)
        .select("document_id", "file_name", "content")
        .distinct()
    )
    assert collect_sorted_tuples(
        documents.read_stored_documents(spark, str(folder), "*")
    ) == collect_sorted_tuples(expected_df)
    assert list(tmp_path.iterdir()) == [folder]


def test_semicolon_files_use_minimal_quoting(spark, tmp_path):
    schema = (
        "name string, note string, flag boolean, price decimal(18,4), stamp timestamp"
    )
    rows = [("#a ", 'b;"c"', True, Decimal(2), RUN_TIME), ("x\ry", "", False)]
    semicolon_files.write_files(
        create_dataframe(spark, schema, rows).coalesce(1),
        str(tmp_path),
        records_per_file=1,
    )
    header = "\N{BYTE ORDER MARK}name;note;flag;price;stamp\n"
    assert [path.read_bytes().decode() for path in sorted(tmp_path.glob("*.csv"))] == [
        header + '#a ;"b;""c""";True;2.0000;2026-02-03 04:05:06\n',
        header + '"x\ry";;False;;\n',
    ]


def test_semicolon_files_round_trip_with_spark_and_csv_module(spark, tmp_path):
    texts = generate_adversarial_texts(600)
    pairs = sorted(zip(texts[::2], texts[1::2]))
    semicolon_files.write_files(
        create_dataframe(spark, "a string, b string", pairs).coalesce(1), str(tmp_path)
    )
    assert (
        collect_sorted_tuples(
            semicolon_files.read_files(spark, str(tmp_path), "a string, b string")
        )
        == pairs
    )
    assert collect_sorted_tuples(
        semicolon_files.read_records(spark, str(tmp_path)), "row_key"
    ) == [pair[:1] for pair in pairs]
    with next(tmp_path.glob("*.csv")).open(encoding="utf-8-sig", newline="") as file:
        assert list(map(tuple, csv.reader(file, delimiter=";"))) == [("a", "b"), *pairs]


def test_log_appends_only_missing_keys(spark, tmp_path):
    schema = "id string, version int, note string"
    log = AppendLog(spark, str(tmp_path / "log"), schema, "json")
    log.append_missing(
        create_dataframe(spark, schema, [("a", None, "first")]), ["id", "version"]
    )
    log.append_missing(
        create_dataframe(spark, schema, [("a", None, "again"), ("b", 1, None)]),
        ["id", "version"],
    )
    assert {key: row.note for key, row in collect_by_key(log.read(), "id").items()} == {
        "a": "first",
        "b": None,
    }


def test_log_does_not_commit_temporary_files_from_interrupted_append(spark, tmp_path):
    stale_task_folder = (
        tmp_path / "_temporary/0/task_202501010000000000000000000000000_0001_m_000000"
    )
    stale_task_folder.mkdir(parents=True)
    (stale_task_folder / "part-00000.json").write_text('{"id": "a"}')
    log = AppendLog(spark, str(tmp_path), "id string", "json")
    log.append_missing(create_dataframe(spark, "id string", ["a"]), ["id"])
    assert collect_sorted_tuples(log.read()) == [("a",)]


def test_scratch_folder_is_created_under_shared_checkpoint_folder(spark):
    folder = storage.create_scratch_folder(spark, "test")
    assert folder.startswith(storage.get_shared_folder(spark).rstrip("/") + "/")
    assert Path(folder.removeprefix("file:")).is_dir()


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
