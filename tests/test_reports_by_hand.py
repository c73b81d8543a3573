"""Test each report against hand-calculated results on small datasets covering ties, nulls and zero totals."""

from datetime import date
from decimal import Decimal

import pytest

from orderloom.cli import discover_queries
from orderloom.sources import schemas
from tests.samples import at, line, order, report, collect_sorted_tuples, write_tables

# C1 and C2 tie at 50, as do the two main categories. C3's order sums to zero, and order 5 covers null values.
SALES_TABLES = {
    schemas.HISTORY_ORDERS: [
        (1, "A-1", "C1", "2023-03-10"),
        (2, " a-1", "C1", "2023-03-10"),
        (3, "B", "C2", "2024-03-01"),
        (4, None, "C3", "2024-07-01"),
        (5, "E", None, None),
        (6, "F", "C2", "2024-09-01"),
    ],
    schemas.HISTORY_LINES: [
        (1, 1, "FAS-200", None, "2", "10", "20"),
        (2, 2, "FAS-200", None, "2", "15", "30"),
        (3, 3, "DAD-10", None, "10", "5", "50"),
        (4, 4, "SCO-1", None, "1", "-5", "-5"),
        (5, 4, "SCO-1", None, "-1", "-5", "5"),
        (6, 5, "TUB-1", None, "1", None, None),
        (7, 6, "DAD-10", None, "0", "3.23", "0"),
    ],
}
NO_REVENUE_TABLES = SALES_TABLES | {
    schemas.HISTORY_LINES: SALES_TABLES[schemas.HISTORY_LINES][3:5]
}

ONE_NUT = line(quantita=1, importo=3.4)
MILLION = 1_000_000
SECOND_LINE_VALID = report(
    "INVALID", line_validations=[{"line_number": 2, "status": "VALID"}]
)
SILVER_TABLES = {
    schemas.SILVER_VALIDATION: [
        ("a", None, "VALID", order(confidenza=0.9), report(), at(0)),
        (
            "b",
            None,
            "WARNING",
            order(line(), ONE_NUT | {"unita": "kg"}, confidenza=0.9),
            report("WARNING"),
            at(1),
        ),
        (
            "c",
            None,
            "INVALID",
            order(line(prezzo_unitario=9), ONE_NUT),
            SECOND_LINE_VALID,
            at(2),
        ),
        ("d", None, "INVALID", order(confidenza=None), None, at(800)),
        (
            "e",
            None,
            "WARNING",
            order(righe=[], confidenza=0.5),
            report("WARNING", None),
            at(25),
        ),
    ],
    schemas.SILVER_CORRECTION: [
        (
            "c",
            None,
            "CORRECTED",
            order(line(), line(quantita=2, importo=6.8)),
            report(),
            at(3),
        ),
        ("a", None, None, None, None, at(4)),
    ],
    schemas.OPERATOR_REVIEWS: [
        (1, "b", "APPROVED", at(0.5)),
        (2, "b", "REJECTED", at(73)),
        (3, "e", "APPROVED", at(25)),
        (4, "b", None, at(2)),
    ],
    schemas.TOKEN_USAGE: [
        *[(1, "a", "reader", at(0), MILLION, 0)] * 2,
        (2, "b", "reader", at(0), 0, MILLION),
        (3, "c", "reader", at(0), 0, MILLION),
        (4, "e", "validator", at(0), 0, 0),
        (5, None, "reader", at(0), MILLION, 0),
        (6, "a", "validator", at(0), None, None),
    ],
}
REPLY_TABLES = {
    schemas.EXTRACTION_REPLIES: [
        (
            1,
            "q1",
            "a.pdf",
            at(0),
            order(line(), line(codice="FAS-200"), tipo="quotazione"),
        ),
        (
            2,
            "q2",
            "a.pdf",
            at(0),
            order(line(codice=None), tipo="quotazione", cliente_raw=None),
        ),
        (
            3,
            "o2",
            "a.pdf",
            at(1),
            order(line(prezzo_unitario=9), data_ordine="05/03/2025"),
        ),
        (4, "o1", "a.pdf", at(1), order()),
        (5, "o3", "a.pdf", at(2), order(line(unita="kg"), line(unita="kg"))),
        (
            6,
            "o4",
            "a.pdf",
            at(0.5),
            order(
                line(codice="SCO-1", unita=None, prezzo_unitario=-5.01),
                cliente_raw=None,
            ),
        ),
    ]
}

CASES = [
    ("headline_kpis", SALES_TABLES, [(6, 3, 7, 100, 100 / 6)]),
    (
        "category_mix",
        SALES_TABLES,
        [
            ("Abbuoni", 2, 0, 0, 3),
            ("Cablaggio", 2, 50, 50, 1),
            ("Fissaggi", 2, 50, 50, 2),
            ("UNKNOWN", 1, 0, 0, 4),
        ],
    ),
    ("category_mix", NO_REVENUE_TABLES, [("Abbuoni", 2, 0, None, 1)]),
    (
        "top_customers",
        SALES_TABLES,
        [
            ("C1", "Officina Bellani Torretta S.r.l.", 1, 2, 50, 50),
            ("C2", "Fonderia Marzò & Figli S.p.A.", 2, 2, 50, 50),
            ("C3", "Gemelli Impianti Srl", 3, 1, 0, 0),
        ],
    ),
    (
        "customer_concentration",
        SALES_TABLES,
        [(1, "C1", 50, 50, 50), (2, "C2", 50, 100, 100), (3, "C3", 0, 100, 100)],
    ),
    ("customer_concentration", NO_REVENUE_TABLES, [(1, "C3", 0, 0, None)]),
    (
        "monthly_revenue",
        SALES_TABLES,
        [
            ("2023-03", 2, 50, 50, 0, None),
            ("2024-03", 1, 50, 50, 0, 50),
            *((month, 1, 0, 0, 0, None) for month in ("2024-07", "2024-09", "UNKNOWN")),
        ],
    ),
    (
        "seasonality",
        SALES_TABLES,
        [(3, 2, 2, 100, 50, True), (7, 1, 1, 0, 0, False), (9, 1, 1, 0, 0, False)],
    ),
    (
        "price_drift_by_product",
        SALES_TABLES,
        [
            ("DAD-10", 2024, 2, 1, 0, -5, 21.05, 47.1, 50, 1),
            ("FAS-200", 2023, 2, 1, 0, 0, 25, 50, 30, 1),
            ("SCO-1", 2024, 2, 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    (
        "double_counted_orders",
        SALES_TABLES,
        [
            ("H:1", "C1", date(2023, 3, 10), "A-1", 20, 2, "H:1", False, False),
            ("H:2", "C1", date(2023, 3, 10), " a-1", 30, 2, "H:1", True, False),
        ],
    ),
    (
        "auto_approval_rate",
        SILVER_TABLES,
        [
            ("2025-03", 4, 1, 1, 2, 0, 0.25, 0.5),
            ("2025-04", 1, 0, 0, 0, 1, 0, 0),
            ("ALL", 5, 1, 1, 2, 1, 0.2, 0.4),
        ],
    ),
    (
        "cost_per_order",
        SILVER_TABLES,
        [
            ("ALL", 4, 5, 3.96, 0.99, 1.76),
            ("after_correction", 1, 1, 1.76, 1.76, 1.76),
            ("first_pass", 1, 2, 0.44, 0.44, 0.44),
            ("review", 2, 2, 1.76, 0.88, 1.76),
        ],
    ),
    (
        "token_cost_model",
        SILVER_TABLES,
        [("reader", 3, -0.88, 1.32, 1), ("validator", 1, None, None, None)],
    ),
    (
        "review_backlog_daily",
        SILVER_TABLES,
        [
            (date(2025, 3, 1), 1, 0, 1, 37.4),
            (date(2025, 3, 2), 1, 1, 1, 37.4),
            (date(2025, 3, 3), 0, 0, 1, 37.4),
            (date(2025, 3, 4), 0, 1, 0, 0),
        ],
    ),
    (
        "confidence_calibration",
        SILVER_TABLES,
        [(0.5, 1, 0, 0, 0.25), (0.9, 2, 1, 1 / 3, 1 / 3), (0.95, 1, 0, 1 / 3, 0)],
    ),
    (
        "silver_revalidation",
        SILVER_TABLES,
        [
            ("a", "VALID", "VALID", True, "C1", "C1", True, ""),
            ("b", "WARNING", "WARNING", True, "C1", "C1", True, ""),
            ("c", "VALID", "VALID", True, "C1", "C1", True, ""),
            ("e", "WARNING", "WARNING", True, None, "C1", False, ""),
        ],
    ),
    ("correction_invariant_audit", SILVER_TABLES, [("c", 2, 2, 2, 0, 1, True)]),
    (
        "silver_gold_reconciliation",
        SILVER_TABLES,
        [
            ("a", 2, "loaded", 1, 34, None, True),
            ("b", 1, "loaded", 2, 37.4, "WARNING", False),
            ("c", 2, "loaded", 2, 40.8, "CORRECTED", False),
            ("d", 1, "not_accepted", 0, 0, "INVALID", False),
            ("e", 1, "no_lines", 0, 0, "WARNING", False),
        ],
    ),
    (
        "quote_conversion",
        REPLY_TABLES,
        [("q1", "C1", "o1", 3600, 2, 1), ("q2", None, None, None, 0, 0)],
    ),
    (
        "validation_rule_scorecard",
        REPLY_TABLES,
        [
            ("bad_date", "WARNING", 1, 1, 1, 1, 0, 0, 0.25),
            ("bad_numbers", "ERROR", 2, 2, 1, 1, 0, 1, 0.5),
            ("customer_missing", "ERROR", 1, 1, 0, 0, 0, 1, 0.25),
            ("duplicate_line", "WARNING", 1, 1, 0, 0, 1, 0, 0.25),
            ("price_far", "ERROR", 1, 1, 1, 1, 0, 0, 0.25),
            ("price_near", "WARNING", 1, 1, 0, 0, 0, 1, 0.25),
            ("unit_mismatch", "WARNING", 2, 1, 0, 0, 1, 0, 0.25),
        ],
    ),
]


def assert_rows_approx_equal(df, expected):
    actual = [
        [float(value) if isinstance(value, Decimal) else value for value in row]
        for row in collect_sorted_tuples(df)
    ]
    assert actual == [pytest.approx(list(row)) for row in expected]


@pytest.mark.parametrize(
    ("name", "tables", "expected"), CASES, ids=[name for name, *_ in CASES]
)
def test_report_returns_expected_rows(spark, tmp_path, name, tables, expected):
    assert_rows_approx_equal(
        discover_queries()[name](spark, write_tables(tmp_path, tables)), expected
    )


def test_star_measures(spark, tmp_path):
    cube_df = discover_queries()["star_measures"](
        spark, write_tables(tmp_path, SALES_TABLES)
    )
    by_province_df = cube_df.filter("sliced_by IN ('', 'province')").drop(
        "sliced_by", "year", "category", "data_origin"
    )
    expected_total = ("ALL", 7, 6, 15, 100, 23.23 / 6)
    expected_provinces = [
        ("MZ", 2, 2, 10, 50, 4.115),
        ("TR", 2, 2, 4, 50, 12.5),
        ("UNKNOWN", 3, 2, 1, 0, -5),
    ]
    assert_rows_approx_equal(by_province_df, [expected_total, *expected_provinces])


def test_applied_corrections(spark, tmp_path):
    corrections_df = discover_queries()["applied_corrections"](
        spark, write_tables(tmp_path, REPLY_TABLES)
    )
    assert collect_sorted_tuples(corrections_df.drop("message")) == [
        ("o2", 0, "order_date", "05/03/2025", "2025-03-05", "C1", "VALID"),
        ("o2", 0, "total", None, "34.00", "C1", "VALID"),
        ("o2", 1, "unit_price", "9.0000", "3.4000", "C1", "VALID"),
    ]
