"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from orderloom.cli import discover_queries
from tests.samples import settings


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query_name):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            discover_queries()[query_name](spark, str(data_root / "sf0.001")).explain(
                "formatted"
            )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["match_products", "correction_loop", "quote_conversion", "star_measures"]
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["history_facts", "document_facts", "validate_orders", "price_document_lines"],
)
def test_master_data_joins_respect_broadcast_threshold(plan_of, name):
    assert "Broadcast" not in plan_of(name)


def test_status_filters_are_pushed_down(plan_of):
    plan = plan_of("silver_final_orders")
    assert (
        "In(validation_status, [VALID,WARNING])" in plan
        and "EqualTo(correction_status,CORRECTED)" in plan
    )


def test_line_extraction_prunes_binary_content_column(plan_of):
    assert "ReadSchema: struct<document_id:string,body_text:string>" in plan_of(
        "extract_document_lines"
    )


def test_filters_do_not_duplicate_reply_parsing(plan_of):
    assert plan_of("unmatched_product_demand").count("parseJson") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    assert "partial_max" in plan_of("route_requests")


def test_date_dimension_prunes_description_column(plan_of):
    plan = plan_of("dim_dates")
    assert (
        "ReadSchema: struct<id_riga:bigint,id_ordine:bigint>" in plan
        and "descrizione_articolo" not in plan
    )
