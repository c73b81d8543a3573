"""Tests for intake with caller-supplied agents, using scripted agents that return synthetic replies."""

import base64
import json
import os
import re
import time
import uuid
from collections import Counter
from decimal import Decimal
from functools import partial

import pytest

from orderloom.operators.bronze import PRODUCT_SCHEMA
from orderloom.operators.costs import token_costs
from orderloom.plans.hosted_intake import Agents, HostedIntake
from orderloom.plans.inference import (
    PDF_PREFIX,
    Agent,
    ModelCall,
    ModelReply,
    ReplyLog,
    dry_run_client,
    pdf_payload,
)
from orderloom.plans.intake import IntakeOutputs
from orderloom.sources.schemas import INBOX
from tests.samples import (
    BELLANI,
    RUN_TIME,
    START,
    create_dataframe,
    collect_by_key,
    line,
    order,
    report,
    collect_sorted_tuples,
)


def read(call):
    return base64.b64decode(
        call.payload.removeprefix(PDF_PREFIX), validate=True
    ).decode()


def validate(call):
    return report(
        "VALID"
        if json.loads(call.payload)["righe"][0]["prezzo_unitario"] == 3.4
        else "INVALID"
    )


def correct(call):
    payload = json.loads(call.payload)
    assert payload["validazione"]["validation_status"] == "INVALID"
    price = 5 if payload["ordine"]["note"] == "stubborn" and call.attempt == 1 else 3.4
    corrected = payload["ordine"] | {"righe": [line(prezzo_unitario=price)]}
    return json.dumps(
        {
            "correggibile": payload["ordine"]["note"] != "hopeless",
            "ordine_corretto": corrected,
        }
    )


def scripted(script, calls_folder, unreachable, call):
    if (call.agent_name, call.document_id) in unreachable:
        raise TimeoutError("made-up outage")
    (calls_folder / uuid.uuid4().hex).write_text(json.dumps(call))
    return ModelReply(script(call), 1000, 100)


def make_scripted_agents(calls_folder, unreachable=()):
    calls_folder.mkdir(exist_ok=True)
    clients = {
        script.__name__: partial(scripted, script, calls_folder, unreachable)
        for script in (read, validate, correct)
    }
    return Agents(
        *(
            Agent(name, "7", lambda client=client: client, 2)
            for name, client in clients.items()
        )
    )


def read_recorded_calls(calls_folder):
    return [ModelCall(*json.loads(path.read_text())) for path in calls_folder.iterdir()]


def extract_context_record_ids(call):
    return re.findall(r"(?m)^(\S+) \|", call.context)


def test_intake_routes_documents_and_retries_without_repeating_successful_calls(
    spark, masters, tmp_path
):
    overpriced_line = line(prezzo_unitario=9)
    contents = {
        "clean": order(),
        "stubborn": order(overpriced_line, note="stubborn"),
        "hopeless": order(overpriced_line, note="hopeless"),
        "delayed": order(overpriced_line),
        "unread": order(tipo="info"),
    }
    documents_df = create_dataframe(
        spark,
        INBOX,
        [
            (document_id, "a.pdf", START, body.encode())
            for document_id, body in contents.items()
        ],
    )
    scans_df = documents_df.select("document_id", "file_name", "received_at", "content")
    log = ReplyLog(spark, str(tmp_path / "replies"))
    outputs = IntakeOutputs(spark, str(tmp_path))
    calls_folder = tmp_path / "calls"

    def run_intake(*unreachable):
        HostedIntake(masters, make_scripted_agents(calls_folder, unreachable), log).run(
            scans_df, outputs, RUN_TIME
        )
        return {
            document_id: (row.destination, row.attempts)
            for document_id, row in collect_by_key(outputs.documents.read()).items()
        }

    unaffected = {
        "clean": ("erp", 0),
        "stubborn": ("erp", 2),
        "hopeless": ("review", 1),
    }
    during_outage = run_intake(("read", "unread"), ("correct", "delayed"))
    assert during_outage == unaffected | {
        "delayed": ("review", 0),
        "unread": ("review", None),
    }
    assert collect_sorted_tuples(
        outputs.review_queue.read().filter("cause = 'agent_unavailable'"),
        "document_id",
        "detail",
    ) == [
        (document_id, "TimeoutError: made-up outage")
        for document_id in ("delayed", "unread")
    ]
    assert run_intake() == unaffected | {
        "delayed": ("erp", 1),
        "unread": ("outbox", None),
    }

    call_counts = Counter(
        (call.agent_name, call.document_id, call.attempt)
        for call in read_recorded_calls(calls_folder)
    )
    assert set(call_counts.values()) == {1}
    assert all(
        extract_context_record_ids(call) == ["DAD-10", "C1"]
        for call in read_recorded_calls(calls_folder)
        if call.agent_name != "read"
    )
    assert (
        sum(row.call_count for row in token_costs(log.token_usage()).collect())
        == len(call_counts)
        == 16
    )
    assert (
        collect_sorted_tuples(outputs.erp.exported_lines(), "customer_name", "category")
        == [(BELLANI, "Fissaggi")] * 3
    )
    assert list(collect_by_key(outputs.review_queue.read())) == ["hopeless"]
    overview = collect_by_key(outputs.audit.overview())
    assert (overview["delayed"].history_statuses, overview["unread"].kind) == (
        "INVALID,VALID",
        "info",
    )


@pytest.mark.parametrize("unrelated", [0, 200])
def test_context_has_only_relevant_records_and_unmapped_lines_are_matched_after_extraction(
    spark, masters, tmp_path, unrelated
):
    unrelated_df = create_dataframe(
        spark,
        PRODUCT_SCHEMA,
        [(f"X-{n}", f"Guarnizione {n}") for n in range(unrelated)],
    )
    unmapped_line = {
        "descrizione_raw": "dadi M10",
        "codice": "NON_TROVATO",
        "quantita": 2,
    }
    contents = {
        "typed": (order(), f"Cliente: {BELLANI}\n- 10 x dadi M10"),
        "letter": (
            order(line(), unmapped_line),
            f"Ci servono dieci dadi M10.\nSaluti\n{BELLANI}",
        ),
        "scan": (order(unmapped_line), None),
        "question": (order(unmapped_line, tipo="info"), None),
    }
    rows = [
        (document_id, "a.pdf", START, reply.encode(), text)
        for document_id, (reply, text) in contents.items()
    ]
    agents = make_scripted_agents(tmp_path / "calls")
    outputs = IntakeOutputs(spark, str(tmp_path))
    extended_masters = masters._replace(products=masters.products.union(unrelated_df))
    log = ReplyLog(spark, str(tmp_path / "replies"))
    HostedIntake(extended_masters, agents, log).run(
        create_dataframe(spark, INBOX, rows + rows[:1]), outputs, RUN_TIME
    )

    context_ids = {
        (call.agent_name, call.document_id): extract_context_record_ids(call)
        for call in read_recorded_calls(tmp_path / "calls")
    }
    assert len(context_ids) == len(read_recorded_calls(tmp_path / "calls"))
    assert (
        context_ids.pop(("read", "scan")) == context_ids.pop(("read", "question")) == []
    )
    assert list(context_ids.values()) == [["DAD-10", "C1"]] * 5
    exported = collect_sorted_tuples(outputs.erp.changes(), "document_id", "new_total")
    assert exported == [
        ("letter", Decimal("40.8")),
        ("scan", Decimal("6.8")),
        ("typed", 34),
    ]
    assert (
        "DAD-10 | Dado M10 inox | Fissaggi | nr | 3.4000"
        in collect_by_key(outputs.outbox.read())["question"].body_html
    )


def crash_on(document_id, replies_folder, call):
    """Kill the Python worker on the given document, after waiting for another task to write its replies."""
    if call.document_id == document_id:
        deadline = time.monotonic() + 120
        while (
            not list(replies_folder.glob("*.parquet")) and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os._exit(1)
    return ModelReply("first run" if document_id else "second run", 1, 1)


def test_worker_crash_preserves_replies_from_completed_tasks(spark, tmp_path):
    requests_df = spark.range(40).selectExpr(
        "string(id) AS document_id", "'a.pdf' AS file_name", "'x' AS payload"
    )
    log = ReplyLog(spark, str(tmp_path))
    with pytest.raises(Exception, match="exited unexpectedly"):
        log.ask(
            Agent("reader", "1", lambda: partial(crash_on, "0", tmp_path), tasks=2),
            "extraction",
            requests_df,
        )
    agent = Agent("reader", "1", lambda: partial(crash_on, None, tmp_path))
    log.ask(agent, "extraction", requests_df)
    assert log.token_usage().count() == 40
    assert {row.reply for row in log.results(agent, "extraction").collect()} == {
        "first run",
        "second run",
    }


def test_new_agent_version_does_not_reuse_cached_replies(spark, tmp_path):
    documents_df = create_dataframe(
        spark, INBOX, [("a", "a.pdf", START, b"%PDF"), ("b", "b.pdf", START, b"")]
    )
    log = ReplyLog(spark, str(tmp_path / "replies"))
    for version in ("1", "1", "2"):
        agent = Agent("reader", version, lambda: dry_run_client, tasks=3)
        log.ask(
            agent,
            "extraction",
            documents_df.withColumn("payload", pdf_payload("content")),
        )
    assert collect_sorted_tuples(
        log.results(agent, "extraction"), "document_id", "status"
    ) == [("a", "ok"), ("b", "failed")]
    assert (
        collect_sorted_tuples(log.token_usage(), "document_id", "total_tokens")
        == [("a", 25)] * 2
    )
