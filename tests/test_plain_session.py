"""Tests that results do not depend on the recommended Spark session settings."""

import pytest

from orderloom.queries import gold, oversight, replies
from orderloom.sources.schemas import EXTRACTION_REPLIES, SILVER_VALIDATION
from tests.samples import (
    START,
    order,
    make_reply_rows,
    report,
    collect_sorted_tuples,
    write_tables,
)


def with_duplicate_key(text):
    return '{"tipo": "info", "validation_status": "VALID", ' + text[1:]


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (replies.parse_extraction_replies, ("parsed", "kind"), (True, "ordine")),
        (gold.document_facts, ("line_id", "amount"), ("a-0", 34)),
        (
            oversight.resolved_warning_gate,
            ("report_status", "admitted"),
            ("WARNING", False),
        ),
    ],
)
def test_duplicate_json_keys_use_last_value(spark, tmp_path, query, columns, expected):
    order_json = with_duplicate_key(order())
    report_json = with_duplicate_key(report("WARNING"))
    silver_rows = [("a", "a.pdf", "WARNING", order_json, report_json, START)]
    data = write_tables(
        tmp_path,
        {
            EXTRACTION_REPLIES: make_reply_rows({"a": order_json}),
            SILVER_VALIDATION: silver_rows,
        },
    )
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert collect_sorted_tuples(query(session, data), *columns) == [expected]
