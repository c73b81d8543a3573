"""Test the predefined queries on the sample tables against reference SQL or held-out labels."""

import duckdb
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from tests.plain import assert_same_rows


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("query", [queries.exact_neighbours, queries.near_duplicates])
def test_query_matches_reference_sql(spark, data, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {table} AS FROM '{data}/{table}.parquet'")
        expected = connection.sql(
            queries.reference_sql(query.__name__)
        ).to_arrow_table()
    assert_same_rows(query(spark, data), expected)


def test_quality_predictions_match_labels(spark, data):
    labelled_df = queries.quality_scores(spark, data).join(
        queries.read_table(spark, data, "labels"), "doc_id"
    )
    assert share(labelled_df, "keep = (quality = 1)") > 0.98


def test_identifies_language_of_held_out_documents(spark, data):
    predictions_df = queries.document_languages(spark, data).join(
        queries.read_table(spark, data, "documents"), "doc_id"
    )
    assert share(predictions_df.filter("held_out"), "lang_pred = lang") > 0.98
