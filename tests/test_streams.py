"""Test each stream with out-of-order and duplicate rows, and a restart between writing and committing a batch."""

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import cli
from orderloom.plans.inputs import load_masters, read_input
from orderloom.queries.inputs import RUN_TIME
from orderloom.sources import schemas
from orderloom.streaming.arrivals import LandingZone, backfill
from orderloom.streaming.document_facts import DocumentFactStream
from orderloom.streaming.inbox_resends import InboxResendStream
from orderloom.streaming.loop_state import LoopStateStream
from orderloom.streaming.token_spend import TokenSpendStream
from orderloom.streaming.turnaround import TurnaroundStream
from tests import awkward
from tests.plain import assert_same_rows, run_plain_sql
from tests.samples import create_dataframe, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("data"), awkward.TABLES)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    def run_with_restart(job, *table_names):
        landing_zone = LandingZone(spark, str(tmp_path / "arrivals"))
        original_apply = job.apply

        def apply_and_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise InterruptedError("stopped before the batch was recorded as done")

        def write_inputs(select_rows):
            for table_name in table_names:
                landing_zone.add(
                    table_name,
                    create_dataframe(
                        spark, table_name, select_rows(awkward.TABLES[table_name])
                    ).coalesce(1),
                )

        write_inputs(lambda rows: rows[1::2])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="recorded as done"
        ):
            patch.setattr(job, "apply", apply_and_fail)
            job.start(landing_zone).awaitTermination()
        write_inputs(lambda rows: rows[::2] + rows[1::4])
        job.start(landing_zone).awaitTermination()
        return job

    return run_with_restart


def test_document_facts(spark, data, feed, tmp_path):
    job = feed(
        DocumentFactStream(spark, str(tmp_path), load_masters(spark, data), RUN_TIME),
        *schemas.SILVER_TABLES,
    )
    assert_same_rows(job.lines.read(), run_plain_sql("document_facts", data))


def test_token_spend(spark, data, feed, tmp_path):
    job = feed(TokenSpendStream(spark, str(tmp_path)), schemas.TOKEN_USAGE)
    assert_same_rows(job.hourly.read(), run_plain_sql("stream_token_spend", data))


def test_inbox_resends_are_deduplicated_by_content(spark, data, feed, tmp_path):
    job = feed(InboxResendStream(spark, str(tmp_path)), schemas.INBOX)
    assert_same_rows(job.register.read(), run_plain_sql("stream_inbox_resends", data))
    distinct_contents = sorted({(row[3],) for row in awkward.INBOX if row[3]})
    assert (
        collect_sorted_tuples(
            read_input(spark, str(tmp_path), schemas.INBOX), "content"
        )
        == distinct_contents
    )


def test_correction_turnaround(spark, data, feed, tmp_path):
    job = feed(TurnaroundStream(spark, str(tmp_path)), *schemas.SILVER_TABLES)
    assert_same_rows(
        job.pairs.read(), run_plain_sql("stream_correction_turnaround", data)
    )


def test_loop_state(spark, data, feed, tmp_path):
    job = feed(LoopStateStream(spark, str(tmp_path)), schemas.REVIEW_REPLIES)
    assert_same_rows(job.loops(), run_plain_sql("stream_loop_state", data))


def test_stream_runs_from_cli(spark, data, tmp_path, monkeypatch):
    LandingZone(spark, str(tmp_path)).add(
        schemas.TOKEN_USAGE, read_input(spark, data, schemas.TOKEN_USAGE)
    )
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "stream",
            "--stream=token-spend",
            f"--arrivals-folder={tmp_path}",
            f"--output-folder={tmp_path}",
        ]
    )
    assert_same_rows(
        TokenSpendStream(spark, str(tmp_path)).hourly.read(),
        run_plain_sql("stream_token_spend", data),
    )


def test_backfill_runs_in_multiple_micro_batches(spark, data, tmp_path):
    usage_df = read_input(spark, data, schemas.TOKEN_USAGE)
    landing_zone = backfill(
        spark, {schemas.TOKEN_USAGE: usage_df}, str(tmp_path / "arrivals"), batches=3
    )
    query = TokenSpendStream(spark, str(tmp_path)).start(landing_zone)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
