"""Tests for intake job outputs and idempotency: reruns must not lose or duplicate data."""

import json
from functools import partial

import pytest

from orderloom import cli
from orderloom.operators import erp, notices
from orderloom.plans import intake
from orderloom.plans.dispatch import DRY_RUN, DeliveryLog
from orderloom.plans.erp_export import ErpExport
from orderloom.plans.silver_landing import SilverTables, run_silver_landing
from orderloom.sources import semicolon_files
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import (
    EXTRACTION_REPLIES,
    INBOX,
    SILVER_CORRECTION,
    SILVER_VALIDATION,
)
from orderloom.sources.storage import checkpointed
from tests import awkward
from tests.samples import (
    RUN_TIME,
    at,
    create_dataframe,
    collect_by_key,
    line,
    order,
    make_reply_rows,
    report,
    requests,
    collect_sorted_tuples,
    write_tables,
)

REPLIES = {
    "valid": order(line(), line(quantita=1, importo=3.4), note="già pagato"),
    "corrected": order(line(prezzo_unitario=9), riferimento_cliente=None),
    "warning": order(line(unita="kg")),
    "refused": order(cliente_raw="Mai Visti Srl"),
    "quote": order(tipo="quotazione", totale=34),
    "garbled": "{",
}
ERP_HEADER = (
    "\N{BYTE ORDER MARK}Numero Ordine;Data Ordine;Cliente ID;Cliente;Partita IVA;Codice Articolo;Descrizione;Categoria;"
    "Quantità;UM;Prezzo Unitario;Importo Riga;Stato Validazione;Data Elaborazione;Documento Origine;Pipeline;Versione"
)


def stop(*arguments, **options):
    raise InterruptedError


def read_erp_records(folder):
    files = [
        path.read_text().splitlines() for path in sorted(folder.glob("files/*/*.csv"))
    ]
    assert {lines[0] for lines in files} == {ERP_HEADER}
    return [record for lines in files for record in lines[1:]]


def read_json_records(folder):
    return [
        json.loads(text)
        for path in folder.glob("*.json")
        for text in path.read_text().splitlines()
    ]


def test_reply_intake_recovers_from_interruption_and_applies_newer_replies(
    spark, tmp_path, monkeypatch
):
    data = write_tables(tmp_path / "in", {EXTRACTION_REPLIES: make_reply_rows(REPLIES)})
    output_folder = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(semicolon_files, "write_files", stop)
        intake.run_reply_intake(spark, data, data, str(output_folder), RUN_TIME)
    outputs = intake.run_reply_intake(spark, data, data, str(output_folder), RUN_TIME)

    assert collect_sorted_tuples(
        outputs.review_queue.read(), "document_id", "cause", "detail"
    ) == [
        ("garbled", "bad_reply", "{"),
        ("refused", "order_invalid", "customer_unknown"),
        ("warning", "order_warning", "unit_mismatch"),
    ]
    assert list(collect_by_key(outputs.outbox.read())) == ["quote"]
    assert (
        collect_by_key(outputs.documents.read()).keys()
        == collect_by_key(outputs.audit.requests.read()).keys()
        == REPLIES.keys()
    )
    assert len(read_erp_records(output_folder / "erp")) == 3
    assert min(read_erp_records(output_folder / "erp")) == (
        "ORD-corrected;2025-03-05;C1;Officina Bellani Torretta S.r.l.;IT001;DAD-10;Dado M10 inox;Fissaggi;10.000;nr;"
        "3.4000;34.00;VALID;2026-02-03 04:05:06;corrected.pdf;Agent1->Agent2->Agent3->Agent2;1.0"
    )
    archived = {
        record["document_id"]: record
        for record in read_json_records(output_folder / "audit/outcomes")
    }
    assert [entry["report"] for entry in archived["refused"]["history"]][1:] == [None]
    assert archived["valid"]["final_order"]["note"] == "già pagato"

    newer_data = write_tables(
        tmp_path / "later",
        {EXTRACTION_REPLIES: [(50, "garbled", "g.pdf", at(50), order())]},
    )
    intake.run_reply_intake(spark, newer_data, data, str(output_folder), RUN_TIME)
    assert collect_by_key(outputs.review_queue.read()).keys() == {"refused", "warning"}
    assert len(read_erp_records(output_folder / "erp")) == 4
    assert len(read_json_records(output_folder / "audit/requests")) == len(REPLIES) + 1
    assert (
        collect_by_key(outputs.audit.overview())["garbled"].history_statuses == "VALID"
    )


def test_later_batches_amend_and_withdraw_orders_but_ignore_stale_replies(
    spark, masters, tmp_path, monkeypatch
):
    outputs = intake.IntakeOutputs(spark, str(tmp_path))
    invalid_order = order(cliente_raw=None)

    def ingest_batch(replies, hours):
        rows = [
            (reply_id, document_id, "a.pdf", at(reply_id), text)
            for reply_id, document_id, text in replies
        ]
        intake.ingest_replies(
            create_dataframe(spark, EXTRACTION_REPLIES, rows),
            masters,
            outputs,
            at(hours),
        )

    first_batch = [
        (2, "stale", invalid_order),
        (3, "amended", order()),
        (4, "withdrawn", order()),
        (5, "same", order()),
    ]
    amended_order = order(line(quantita=100, importo=340))
    second_batch = [
        (1, "stale", order()),
        (6, "amended", amended_order),
        (7, "withdrawn", invalid_order),
        (8, "same", order()),
    ]
    ingest_batch(first_batch, 100)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ErpExport, "deliver", stop)
        ingest_batch(second_batch, 101)
    ingest_batch(first_batch + second_batch, 102)

    assert collect_sorted_tuples(outputs.erp.changes().filter("run_number > 1")) == [
        (2, "amended", "amended", 6, 3, "erp", 34, 340),
        (2, "withdrawn", "withdrawn", 7, 4, "review", 34, None),
    ]
    assert collect_sorted_tuples(
        outputs.erp.exported_lines(), "document_id", "quantity"
    ) == [("amended", 100), ("same", 10)]
    assert collect_by_key(outputs.review_queue.read()).keys() == {"stale", "withdrawn"}
    assert len(read_erp_records(tmp_path / "erp")) == 3
    assert ";100.000;" in "".join(
        path.read_text() for path in tmp_path.glob("erp/amendments/*/*.csv")
    )


def test_cli_ingests_reply_files_and_dispatches_notices(spark, tmp_path, monkeypatch):
    data = write_tables(tmp_path / "in", {})
    output_folder = str(tmp_path / "out")
    (tmp_path / "extraction_replies.files").mkdir()
    (tmp_path / "extraction_replies.files" / "offerta.pdf.json").write_text(
        order(tipo="quotazione")
    )
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    input_args = [f"--replies-location={tmp_path}", f"--masters-location={data}"]
    cli.main(["reply-intake", *input_args, "--output-folder", output_folder])
    cli.main(
        ["dispatch-notices", "--output-folder", output_folder, "--sender", DRY_RUN]
    )
    deliveries_df = DeliveryLog(spark, f"{output_folder}/deliveries").results()
    assert collect_sorted_tuples(deliveries_df, "document_id", "outcome") == [
        ("offerta.pdf", "ok")
    ]


def test_document_intake_writes_standard_outputs(spark, tmp_path):
    data = write_tables(tmp_path / "in", {INBOX: awkward.INBOX})
    outputs = intake.run_document_intake(
        spark, data, data, str(tmp_path / "out"), RUN_TIME
    )
    assert [
        record.split(";")[8] for record in read_erp_records(tmp_path / "out/erp")
    ] == ["2.500", "4.000", "3.000"]
    assert collect_sorted_tuples(outputs.outbox.read(), "kind") == [
        ("info",),
        ("info",),
        ("quotazione",),
    ]
    assert (
        collect_by_key(outputs.review_queue.read())["D7"].detail
        == "bad_date,customer_missing,no_lines"
    )
    archived = {
        record["document_id"]: record["request"]
        for record in read_json_records(tmp_path / "out/audit/requests")
    }
    assert (archived["D1"]["tipo"], archived["D1"]["fonte"]) == ("ordine", "ordine.pdf")
    assert archived["D1"]["righe"][2]["codice"] == "FAS-200"


def test_orders_with_duplicate_number_are_exported_to_separate_files(
    spark, masters, tmp_path
):
    orders_df = requests(
        spark,
        {
            document_id: order(riferimento_cliente="../OA 1")
            for document_id in ("a", "b")
        },
    )
    lines_df = checkpointed(
        erp.build_erp_lines(intake.process_orders(orders_df, masters), RUN_TIME)
    )
    for _ in range(2):
        ErpExport(spark, str(tmp_path), file_per_order=True).deliver(lines_df)
    file_names = [path.name for path in tmp_path.glob("files/*/*.csv")]
    assert len(set(file_names)) == len(read_erp_records(tmp_path)) == 2
    assert all(
        name.startswith("ERP_ORDINE____OA_1_20260203_040506_") for name in file_names
    )


def test_silver_landing_upserts_only_incoming_orders_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    existing_rows = [
        (document_id, "old.pdf", "INVALID", order(), report("INVALID"), at(0))
        for document_id in ("valid", "other")
    ]
    corrections = [(*row[:2], "CORRECTED", *row[3:]) for row in existing_rows]
    tables = {
        EXTRACTION_REPLIES: make_reply_rows(REPLIES),
        SILVER_VALIDATION: existing_rows,
        SILVER_CORRECTION: corrections,
    }
    data = write_tables(tmp_path / "in", tables)
    folder = str(tmp_path / "silver")
    silver = SilverTables(spark, folder)
    silver.adopt(data)

    original_upsert = KeyedTable.upsert

    def upsert_validations_only(table, df, keys):
        (stop if table == silver.corrections else original_upsert)(table, df, keys)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_validations_only)
        run_silver_landing(spark, data, data, folder, RUN_TIME)
    run_silver_landing(spark, data, data, folder, RUN_TIME)

    validations = collect_by_key(silver.validations.read())
    assert {
        document_id: row.validation_status for document_id, row in validations.items()
    } == {
        "other": "INVALID",
        "valid": "VALID",
        "corrected": "INVALID",
        "warning": "WARNING",
        "refused": "INVALID",
    }
    assert collect_sorted_tuples(
        silver.corrections.read(), "document_id", "correction_status"
    ) == [
        ("corrected", "CORRECTED"),
        ("other", "CORRECTED"),
        ("refused", "MANUAL"),
    ]
    original_order = json.loads(validations["corrected"].order_json)
    assert (original_order["fonte"], original_order["riferimento_cliente"]) == (
        "corrected.pdf",
        None,
    )
    assert original_order["righe"][0]["prezzo_unitario"] == 9


def record_message(mailbox, refused_word, message, message_key):
    if refused_word in message["subject"]:
        raise ConnectionError("made-up outage")
    with open(mailbox / message_key, "x") as file:
        json.dump(message, file)


def test_dispatch_retries_failures_without_resending_delivered_notices(spark, tmp_path):
    outbox_df = notices.notices(
        requests(spark, {"quote": order(tipo="quotazione"), "info": order(tipo="info")})
    )
    log = DeliveryLog(spark, str(tmp_path / "log"))
    mailbox = tmp_path / "mailbox"
    mailbox.mkdir()

    log.dispatch(outbox_df, lambda: partial(record_message, mailbox, "Quotazione"))
    assert collect_sorted_tuples(log.results(), "document_id", "outcome") == [
        ("info", "ok"),
        ("quote", "errore_invio"),
    ]
    log.dispatch(outbox_df, lambda: partial(record_message, mailbox, "nothing"))
    assert collect_sorted_tuples(log.results(), "document_id", "outcome") == [
        ("info", "ok"),
        ("quote", "ok"),
    ]

    messages = [json.loads(path.read_text()) for path in mailbox.iterdir()]
    assert [(list(message), message["to"]) for message in messages] == [
        (["to", "subject", "bodyHtml"], ["operatore@example.invalid"])
    ] * 2
