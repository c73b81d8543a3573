"""End-to-end tests for the main pipeline, from raw documents and letters to dashboard metrics."""

import pytest

from orderloom.plans import end_to_end
from orderloom.plans.dispatch import DRY_RUN, DeliveryLog
from orderloom.plans.intake import IntakeOutputs
from orderloom.plans.silver_landing import SilverTables
from orderloom.queries import jobs
from orderloom.sources.schemas import INBOX, LETTERS
from tests.plain import assert_same_rows, run_plain_sql
from tests.samples import (
    BELLANI,
    RUN_TIME,
    START,
    collect_by_key,
    collect_sorted_tuples,
    write_tables,
)

HEADER = f"Cliente: {BELLANI}\nData: 2025-03-05\n"
DOCUMENTS = {
    "listed": f"{HEADER}Ordine\n- 10 x dadi M10",
    "hinted": f"{HEADER}Ordine\n- ?? x dadi M10\nNote: riga 1: quantita 5",
    "unknown": f"{HEADER}Ordine\n- 1 x muletto usato",
}
PROSE_DOCUMENTS = (
    f"Data: 05/03/2025\n\nOrdiniamo 1.000 dadi\nM10 inox.\n\nCordiali saluti\n{BELLANI}",
    f"{HEADER}\nOrdiniamo 2 dadi M10 e 10 o 12 fascette nylon 200mm.",
    f"{HEADER}\nVorremmo un preventivo per tre fascette nylon 300mm.",
)


def stop(*arguments):
    raise InterruptedError


def test_pipeline_writes_outputs_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    tables = {
        INBOX: [(name, "a.pdf", START, None, text) for name, text in DOCUMENTS.items()],
        LETTERS: [(n, "fax.pdf", START, text) for n, text in enumerate(PROSE_DOCUMENTS)]
        * 2,
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dirs = [str(tmp_path / name) for name in ("out", "silver", "gold")]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SilverTables, "land", stop)
        end_to_end.run_documents_to_dashboard(
            spark, data_dir, data_dir, *output_dirs, DRY_RUN, RUN_TIME
        )
    for _ in range(2):
        metrics_df = end_to_end.run_documents_to_dashboard(
            spark, data_dir, data_dir, *output_dirs, DRY_RUN, RUN_TIME
        )
        assert collect_sorted_tuples(metrics_df) == [
            ("2025-03", "Pipeline Agentica", 2, 2, 51, 2, 51, 1, 3400)
        ]

    outputs = IntakeOutputs(spark, output_dirs[0])
    assert collect_sorted_tuples(outputs.erp.changes(), "document_id", "new_total") == [
        ("0", 3400),
        ("hinted", 17),
        ("listed", 34),
    ]
    assert collect_by_key(outputs.review_queue.read()).keys() == {"1", "unknown"}
    notes = dict(
        collect_sorted_tuples(
            outputs.audit.requests.read(), "document_id", "request.note"
        )
    )
    assert (notes["1"], notes["listed"]) == ("Quantità non chiara alla riga 2", None)
    assert notes["hinted"] == "riga 1: quantita 5; Quantità non chiara alla riga 1"
    deliveries_df = DeliveryLog(spark, f"{output_dirs[0]}/deliveries").results()
    assert collect_sorted_tuples(deliveries_df, "document_id", "total", "outcome") == [
        ("2", 300, "ok")
    ]


def test_metrics_excluding_prose_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    metrics_df = jobs.documents_to_dashboard_run(spark, data_dir)
    expected = run_plain_sql("figures_without_prose", data_dir)
    assert_same_rows(
        metrics_df.filter("line_count > 0"), expected, ("prose_orders", "prose_revenue")
    )
    assert sum(row.prose_orders for row in metrics_df.collect()) > 50
