import json
from decimal import Decimal

import pytest

from orderloom.operators.master_data import with_prompt_context, with_masters
from orderloom.operators.validation import (
    STANDARD_RULES,
    Rule,
    RuleSet,
    line_rules,
    summarize_reports,
)
from orderloom.sources.storage import checkpointed
from tests.samples import collect_by_key, line, order, requests


def make_order_with_price(price):
    return order(line(quantita=1, prezzo_unitario=price, importo=price))


# Maps each case name to (order, expected status, expected rule violations).
CASES = {
    "clean": (order(), "VALID", ""),
    "quoted numbers": (
        order(line(quantita="10", prezzo_unitario=" 3.40")),
        "VALID",
        "",
    ),
    "amount rounded half up": (order(line(quantita=0.125, importo=0.43)), "VALID", ""),
    "vat in another form": (order(partita_iva="it 001"), "VALID", ""),
    "no list price to compare": (order(line(codice="TUB-1", unita="m")), "VALID", ""),
    "just under five percent": (make_order_with_price(3.56), "WARNING", "price_near"),
    "exactly five percent up": (make_order_with_price(3.57), "INVALID", "price_far"),
    "exactly five percent down": (make_order_with_price(3.23), "INVALID", "price_far"),
    "zero quantity": (order(line(quantita=0, importo=0)), "INVALID", "bad_quantity"),
    "wordy quantity": (order(line(quantita="abc")), "INVALID", "bad_quantity"),
    "negative quantity": (
        order(line(quantita=-1, importo=-3.4)),
        "INVALID",
        "bad_numbers,bad_quantity",
    ),
    "wrong amount": (order(line(importo=34.01)), "INVALID", "bad_numbers"),
    "decimal comma": (order(line(prezzo_unitario="3,40")), "INVALID", "bad_numbers"),
    "missing unit": (order(line(unita=None)), "WARNING", "unit_mismatch"),
    "blank code": (order(line(codice=" ")), "INVALID", "product_missing"),
    "lower-case code": (order(line(codice="dad-10")), "INVALID", "product_unknown"),
    "repeat": (
        order(line(), line(quantita=1, importo=3.4), line(descrizione="x")),
        "WARNING",
        "duplicate_line",
    ),
    "empty lines": (order({}, None, line()), "WARNING", "empty_line"),
    "no lines": (order(righe=[]), "WARNING", "no_lines"),
    "impossible date": (order(data_ordine="2025-02-30"), "WARNING", "bad_date"),
    "no customer": (order(cliente_raw="\t"), "INVALID", "customer_missing"),
    "strange customer": (
        order(cliente_raw="Mai Visti Srl"),
        "INVALID",
        "customer_unknown",
    ),
    "another firm's vat": (order(partita_iva="IT002"), "INVALID", "vat_mismatch"),
}


@pytest.fixture(scope="module")
def orders(spark, masters):
    return checkpointed(
        with_masters(
            requests(spark, {name: case[0] for name, case in CASES.items()}), *masters
        )
    )


@pytest.fixture(scope="module")
def reports(orders):
    return collect_by_key(summarize_reports(STANDARD_RULES.validate(orders)))


@pytest.mark.parametrize("name", CASES)
def test_status_and_rule_violations(reports, name):
    row = reports[name]
    assert (row.validation_status, row.blocking_issues + row.review_required) == CASES[
        name
    ][1:]


def test_report_json_matches_summary_columns(reports):
    for row in reports.values():
        report = json.loads(row.report_json)
        assert report["validation_status"] == row.validation_status
        assert report["customer_validation"]["matched_customer_id"] == row.customer_id
        assert (len(report["errors"]), len(report["warnings"])) == (
            row.total_errors,
            row.total_warnings,
        )
        assert [entry["line_number"] for entry in report["line_validations"]] == list(
            range(1, row.total_lines + 1)
        )


def test_line_validation_includes_product_prices_and_issues(reports):
    assert json.loads(reports["exactly five percent up"].report_json)[
        "line_validations"
    ] == [
        {
            "line_number": 1,
            "status": "ERROR",
            "product_code": "DAD-10",
            "matched_product_code": "DAD-10",
            "matched_product_description": "Dado M10 inox",
            "price_expected": 3.4,
            "price_received": 3.57,
            "confidence": 1,
            "issues": ["Line 1: price 3.5700 is far from the list price 3.4000"],
        }
    ]


def test_duplicate_line_rule_flags_only_later_occurrence(reports):
    line_validations = json.loads(reports["repeat"].report_json)["line_validations"]
    assert [entry["status"] for entry in line_validations] == [
        "VALID",
        "VALID",
        "WARNING",
    ]


def test_rule_set_supports_custom_tolerance_and_rules(orders):
    bulk_rule = Rule(
        "bulk", "WARNING", "line.quantity >= 10", "that's %s pieces", ("line.quantity",)
    )
    actual = collect_by_key(
        summarize_reports(
            RuleSet(line_rules=(*line_rules(Decimal("5.5")), bulk_rule)).validate(
                orders
            )
        )
    )
    assert actual["exactly five percent up"].review_required == "price_near"
    assert json.loads(actual["clean"].report_json)["warnings"] == [
        "Line 1: that's 10.000 pieces"
    ]


def test_prompt_context_includes_only_matching_master_records(orders):
    actual = collect_by_key(with_prompt_context(orders))
    assert (
        actual["no list price to compare"].catalog_context
        == 'TUB-1 | Tubo flessibile 1/2" | N/D | m | N/D'
    )
    assert (
        actual["repeat"].catalog_context
        == "DAD-10 | Dado M10 inox | Fissaggi | nr | 3.4000"
    )
    assert (
        actual["no lines"].catalog_context,
        actual["no customer"].customer_context,
    ) == ("", "")
