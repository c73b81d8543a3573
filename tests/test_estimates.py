"""Tests for sketch error bounds and model accuracy on held-out data."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from orderloom.learning import document_classifier, forecast
from orderloom.learning.evaluation import report_accuracy
from orderloom.learning.product_matcher import ProductMatcher
from orderloom.plans.training import train_document_classifier, train_product_matcher
from orderloom.queries import dashboard, models
from orderloom.sources.schemas import INBOX, SILVER_VALIDATION
from tests import awkward
from tests.plain import run_plain_sql
from tests.samples import (
    at,
    create_dataframe,
    collect_by_key,
    line,
    order,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_plain_sql("exact_active_customers", data).to_pylist()
    )
    for actual, expected in zip(
        collect_sorted_tuples(dashboard.approx_active_customers(spark, data)),
        exact_rows,
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_plain_sql("sorted_order_values", data).to_pylist()
    )
    approx_rows = collect_sorted_tuples(
        dashboard.approx_order_value_quantiles(spark, data)
    )
    for (*group, count, low, p50, p90, p99, high), (*expected_group, values) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (group, count, low, high) == (
            expected_group,
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.80), ("sf0.1", 0.93)])
def test_document_classifier_accuracy(spark, data_root, scale, least):
    predictions_df = models.learned_document_classifier(spark, str(data_root / scale))
    assert report_accuracy(predictions_df, "predicted_kind", "operator_label") >= least
    for row in predictions_df.collect():
        assert 0.25 <= row.confidence <= 1
        assert row.route == (row.predicted_kind if row.confidence >= 0.8 else "umano")


@pytest.mark.parametrize(("label", "expected"), [(None, "umano"), ("info", "info")])
def test_classifier_handles_zero_or_one_training_class(spark, label, expected):
    documents_df = create_dataframe(
        spark,
        "operator_label string, body_text string",
        [(label, "scheda"), ("Ordine", None)],
    )
    predictions_df = document_classifier.classify(
        documents_df, document_classifier.train(documents_df)
    )
    assert {row.predicted_kind for row in predictions_df.collect()} == {expected}
    assert all(0 <= row.confidence <= 1 for row in predictions_df.collect())


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.90), ("sf0.1", 0.95)])
def test_product_matcher_accuracy(spark, data_root, scale, least):
    predictions_df = models.learned_product_matcher(spark, str(data_root / scale))
    assert report_accuracy(predictions_df, "predicted_code", "recorded_code") >= least
    scores_df = predictions_df.groupBy(
        (predictions_df.predicted_code == predictions_df.recorded_code).alias("right")
    ).avg("score")
    (_, avg_incorrect_score), (_, avg_correct_score) = collect_sorted_tuples(scores_df)
    assert 0 <= avg_incorrect_score < avg_correct_score <= 1


def test_held_out_labels_and_codes_do_not_leak_into_predictions(spark, tmp_path):
    texts = {"ordine": "spedite subito", "info": "avete la scheda?"}
    training_rows = [
        (f"{kind}{n}", "a.pdf", at(0), None, text, kind)
        for kind, text in texts.items()
        for n in range(3)
    ]
    predictions = []
    for label, code in (("ordine", "DAD-10"), ("info", "FAS-200")):
        inbox_rows = [
            *training_rows,
            *(
                (f"later{n}", "a.pdf", at(9), None, texts["ordine"], label)
                for n in range(9)
            ),
        ]
        silver_rows = [
            (f"later{n}", None, "VALID", order(line(codice=code)), None, at(9))
            for n in range(9)
        ]
        data_dir = write_tables(
            tmp_path / label, {INBOX: inbox_rows, SILVER_VALIDATION: silver_rows}
        )
        model_dir = str(tmp_path)
        kinds_df = train_document_classifier(spark, data_dir, model_dir, at(5)).select(
            "predicted_kind"
        )
        codes_df = train_product_matcher(
            spark, data_dir, data_dir, model_dir, at(5)
        ).select("predicted_code")
        predictions.append(collect_sorted_tuples(kinds_df.union(codes_df).distinct()))
    assert predictions == [[("DAD-10",), ("ordine",)]] * 2


def test_product_matcher_learns_synonyms_and_product_popularity(spark, tmp_path):
    catalog = [
        (f"{kind[0]}{size}", f"{kind} {size}")
        for kind in ("Rondella", "Guarnizione")
        for size in range(1, 6)
    ]
    training_rows = [
        ("ranella 1", "R1"),
        ("ranella 2", "R2"),
        ("ranella 3", "R3"),
        ("guarnizione 4", "G4"),
    ]
    products_df = create_dataframe(
        spark, "product_code string, description string", catalog
    )
    training_df = create_dataframe(
        spark, "line_description string, product_code string", training_rows
    )
    ProductMatcher.train(training_df, products_df).save(str(tmp_path))
    descriptions_df = create_dataframe(
        spark,
        "line_description string",
        [["RANELLA 5"], ["guarnizioni"], ["xyz"], ["?"]],
    )
    predictions = collect_by_key(
        ProductMatcher.load(spark, str(tmp_path)).predict(descriptions_df),
        "line_description",
    )
    assert [row.predicted_code for _, row in sorted(predictions.items())] == [
        "NON_TROVATO",
        "R5",
        "G4",
        "NON_TROVATO",
    ]


def test_forecast_outperforms_prior_year_baseline(spark, data_root):
    forecast_df = models.category_revenue_forecast(spark, str(data_root / "sf0.1"))
    forecast_error, prior_year_error = forecast.report_forecast_errors(forecast_df)
    assert forecast_error < prior_year_error


def test_forecast_extrapolates_trend_and_seasonality_despite_outlier_date():
    seasonality = np.array([1, 1, 2, 4, 1, 1, 1, 0.5, 1, 3, 1, 1])
    order_counts = np.concatenate(
        [[1], 1000 * seasonality, 1100 * seasonality, 1200 * seasonality]
    )
    offsets = np.concatenate([[-1500], np.arange(-36, 0)])
    assert forecast.monthly_forecast(
        offsets, order_counts, 10 * order_counts
    ) == pytest.approx(13000 * seasonality)


def test_future_order_lines_do_not_leak_into_forecast(spark, masters):
    schema = (
        "order_key string, order_date date, product_code string, amount decimal(18,2)"
    )
    past_lines = [
        ("a", date(2023, 5, 1), "DAD-10", Decimal(30)),
        (None, date(2023, 6, 1), "SCO-1", Decimal(-10)),
    ]
    future_lines = [
        ("b", date(2024, 5, 1), "DAD-10", Decimal(99)),
        ("c", date(2024, 1, 1), "FAS-200", Decimal(5)),
    ]
    without_future, with_future = (
        collect_sorted_tuples(
            forecast.forecast_by_category(
                create_dataframe(spark, schema, lines),
                masters.products,
                date(2024, 1, 1),
            )
        )
        for lines in (past_lines, past_lines + future_lines)
    )
    assert [row[4] for row in without_future] == [row[4] for row in with_future]
    assert len(without_future) == 24 and all(
        math.isfinite(row[4]) and row[4] >= 0 for row in without_future
    )
    assert [row[:4] for row in with_future if row[2]] == [
        ("Fissaggi", "2024-05", 99, 30)
    ]
