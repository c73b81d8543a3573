import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.operators import correction, loop, recorded_agents
from orderloom.operators.master_data import with_masters
from orderloom.operators.validation import STANDARD_RULES
from orderloom.sources.schemas import REVIEW_REPLIES
from orderloom.sources.storage import checkpointed
from tests import awkward
from tests.samples import (
    BELLANI,
    create_dataframe,
    collect_by_key,
    line,
    order,
    requests,
    collect_sorted_tuples,
)

OVERPRICED_LINE = line(prezzo_unitario=9, importo=90)


def make_order_without_quantity(notes):
    return order(line(quantita=None), note=notes)


# Case name -> (order, expected status history, blockers on the last attempt). A None status is a refused correction.
CASES = {
    "valid": (order(), ["VALID"], None),
    "warning is left alone": (order(line(unita="kg")), ["WARNING"], None),
    "untidy": (
        order(
            OVERPRICED_LINE | {"unita": "kg"},
            cliente_raw="oficina bellani torretta",
            riferimento_cliente=" a \n 1",
            data_ordine="05.03.2025",
        ),
        ["INVALID", "VALID"],
        None,
    ),
    "no date": (order(OVERPRICED_LINE, data_ordine=None), ["INVALID", "WARNING"], None),
    "becomes a duplicate": (
        order(line(), OVERPRICED_LINE),
        ["INVALID", "WARNING"],
        None,
    ),
    "hint by number": (
        make_order_without_quantity("Riga 1: quantità 12,5"),
        ["INVALID", "VALID"],
        None,
    ),
    "agreeing hints": (
        make_order_without_quantity("dad-10: quantita 2; riga 1: quantita 2.0"),
        ["INVALID", "VALID"],
        None,
    ),
    "two hints": (
        make_order_without_quantity("riga 1: quantita 2, riga 1: quantita 3"),
        ["INVALID", None],
        "quantity",
    ),
    "bare number is no hint": (
        make_order_without_quantity("1: quantita 2"),
        ["INVALID", None],
        "quantity",
    ),
    "one blocker refuses all": (
        order(OVERPRICED_LINE, line(codice="NON_TROVATO")),
        ["INVALID", None],
        "product",
    ),
    "several blockers": (
        order({}, partita_iva="IT009"),
        ["INVALID", None],
        "empty,vat",
    ),
    "no list price": (
        order(line(codice="TUB-1", unita="m", importo=1)),
        ["INVALID", None],
        "list_price",
    ),
    "negative list price": (order(line(codice="SCO-1")), ["INVALID"] * 3, None),
}


def prepare_requests(spark, masters, replies):
    return checkpointed(with_masters(requests(spark, replies), *masters))


@pytest.fixture(scope="module")
def orders(spark, masters):
    return prepare_requests(
        spark, masters, {name: case[0] for name, case in CASES.items()}
    )


@pytest.fixture(scope="module")
def outcomes(orders):
    return collect_by_key(loop.run_correction_loop(orders))


def statuses(outcome):
    return [
        entry.report and entry.report.validation_status for entry in outcome.history
    ]


@pytest.mark.parametrize("name", CASES)
def test_loop_records_expected_statuses_and_blockers(outcomes, name):
    last_correction = outcomes[name].history[-1].correction
    assert (
        statuses(outcomes[name]),
        last_correction and last_correction.blockers,
    ) == CASES[name][1:]
    assert (
        last_correction is None
        or (last_correction.reason is None) == last_correction.correctable
    )


def test_correction_fixes_lines_header_and_total_and_records_changes(outcomes):
    request = outcomes["untidy"].request
    applied_correction = outcomes["untidy"].history[1].correction
    assert (request.customer_raw, request.customer_ref, request.order_date_raw) == (
        BELLANI,
        "a 1",
        "2025-03-05",
    )
    assert request.declared_total == 34
    assert applied_correction.changes == [
        "Line 1: amount changed from 90.00 to 34.00",
        "Line 1: unit changed from kg to nr",
        "Line 1: unit_price changed from 9.0000 to 3.4000",
    ]
    assert outcomes["hint by number"].request.lines[0].amount == Decimal("42.50")


def test_invariants_hold_for_random_faults(spark, masters):
    rng = random.Random(6)
    faults = [{}] * 3 + [
        {"unita": "kg"},
        {"prezzo_unitario": 1},
        {"importo": None},
        {"quantita": None},
    ]
    faults.append({"codice": "X"})
    replies = {
        str(n): order(
            *(line(**rng.choice(faults)) for _ in range(rng.randint(1, 4))),
            note="riga 2: quantita 4",
        )
        for n in range(200)
    }
    first_run_df = checkpointed(
        loop.run_correction_loop(prepare_requests(spark, masters, replies))
    )
    rerun_outcomes = collect_by_key(
        loop.run_correction_loop(
            first_run_df.select("document_id", "request", "customer", "catalog")
        )
    )
    for outcome in first_run_df.collect():
        before, after = outcome.received.lines, outcome.request.lines
        assert [item.product_code for item in before] == [
            item.product_code for item in after
        ]
        for old, new, validation in zip(
            before, after, outcome.history[0].report.line_validations, strict=True
        ):
            assert old == new or validation.status != "VALID"
        assert (
            outcome.request == outcome.received
            or outcome.history[1].correction.correctable
        )
        assert rerun_outcomes[outcome.document_id].request == outcome.request


def test_large_order_is_processed_without_truncation(spark, masters):
    lines = [line(quantita=n + 1, prezzo_unitario=9) for n in range(20_000)]
    summary = loop.summarize_outcomes(
        loop.run_correction_loop(
            prepare_requests(spark, masters, {"long": order(*lines)})
        )
    ).first()
    assert (summary.final_status, summary.final_total) == (
        "VALID",
        Decimal("3.4") * sum(range(20_001)),
    )


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_loop_uses_custom_validator_and_max_attempts(orders, limit):
    def always_invalid(request, attempt):
        return STANDARD_RULES(request).withField("validation_status", F.lit("INVALID"))

    outcome = collect_by_key(
        loop.run_correction_loop(orders, always_invalid, max_attempts=limit)
    )["valid"]
    assert (statuses(outcome), outcome.stop_reason) == (
        ["INVALID"] * (limit + 1),
        "exhausted",
    )


def test_loop_accepts_status_only_validator(orders):
    def valid_after_two_attempts(request, attempt):
        return F.struct(
            F.when(attempt < 2, "INVALID").otherwise("VALID").alias("validation_status")
        )

    def always_correctable(request, report, attempt):
        return F.struct(F.lit(True).alias("correctable"))

    steps = loop.adapt_validator(valid_after_two_attempts), loop.adapt_corrector(
        always_correctable
    )
    outcome = collect_by_key(loop.run_correction_loop(orders, *steps))["valid"]
    assert statuses(outcome) == ["INVALID", "INVALID", "VALID"]
    assert outcome.request == outcome.received


def test_header_normalization_is_idempotent(orders):
    corrected_df = loop.run_correction_loop(orders).filter(
        "size(history) > 1 AND stop_reason = 'settled'"
    )
    renormalized_df = correction.normalized_headers(corrected_df)
    assert collect_sorted_tuples(
        renormalized_df, "document_id", "customer_name", "customer_ref"
    ) == collect_sorted_tuples(
        corrected_df, "document_id", "request.customer_raw", "request.customer_ref"
    )
    assert renormalized_df.filter("date_repaired").isEmpty()


def test_replays_correction_loop_from_recorded_replies(spark):
    grouped_replies = create_dataframe(
        spark, REVIEW_REPLIES, awkward.REVIEW_REPLIES
    ).groupBy("document_id")
    results = collect_by_key(
        recorded_agents.replay_correction_loop(
            grouped_replies.agg(*recorded_agents.latest_reply_aggregates())
        )
    )
    assert {
        name: (row.stop_reason, row.next_stage, row.next_attempt)
        for name, row in results.items()
    } == {
        "settled": ("settled", None, None),
        "fixed": ("settled", None, None),
        "exhausted": ("exhausted", None, None),
        "refused": ("refused", None, None),
        "garbled": ("refused", None, None),
        "no status": ("no_status", None, None),
        "owes correction": ("waiting", "correction", 1),
        "owes validation": ("waiting", "validation", 2),
        "never started": ("waiting", "validation", 0),
        "odd stage": ("waiting", "validation", 0),
        "reopened": ("waiting", "correction", 1),
    }
    assert (
        results["fixed"].request.lines[0].product_code
        == json.loads(order())["righe"][0]["codice"]
    )
    assert results["no status"].final_status == "INVALID"
