"""Batch inference against a hosted agent through a caller-supplied client, with every reply logged to Bronze."""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.document_text import deduplicate_documents
from orderloom.operators.key_filter import with_bloom_filter_flag
from orderloom.operators.outside_calls import Handler, Record, call_per_row
from orderloom.operators.relational import keep_greatest
from orderloom.sources.logs import AppendLog
from orderloom.sources.storage import materialize_to_parquet
from orderloom.vocabulary import EXTRACTION_STAGE

ANSWERED = "ok"
FAILED = "failed"
PDF_PREFIX = "data:application/pdf;base64,"

_CALL_KEY = ["document_id", "attempt"]
_REPLY_SCHEMA = "document_id string, attempt int, reply string, input_tokens bigint, output_tokens bigint, error string"
_LOG_SCHEMA = (
    f"{_REPLY_SCHEMA}, stage string, agent string, agent_version string, status string, called_at timestamp, "
    "call_id bigint"
)


class ModelCall(NamedTuple):
    """A single request to an agent. `document_id`, `agent_name` and `attempt` identify it across retries."""

    agent_name: str
    agent_version: str
    document_id: str
    attempt: int
    file_name: str
    payload: str | None
    context: str | None


class ModelReply(NamedTuple):
    reply: str
    input_tokens: int
    output_tokens: int


Client = Callable[[ModelCall], ModelReply]


@dataclass(frozen=True)
class Agent:
    """A named, versioned agent.

    `make_client` runs once per task, and each task makes `concurrency` calls at a time. By default Spark derives
    the number of tasks from the payload size; set `tasks` to stay within a service's quota.
    """

    name: str
    version: str
    make_client: Callable[[], Client]
    concurrency: int = 1
    tasks: int | None = None


def dry_run_client(call: ModelCall) -> ModelReply:
    """Estimate usage offline: reply with the payload's SHA-256 digest and assume four characters per token."""
    if not call.payload or call.payload == PDF_PREFIX:
        raise ValueError("the document has no content")
    return ModelReply(
        hashlib.sha256(call.payload.encode()).hexdigest(),
        math.ceil(len(call.payload) / 4),
        16,
    )


def pdf_payload(content: Column | str) -> Column:
    """Encode PDF bytes as a data URI. Spark's Base64 line breaks are stripped because they are invalid in a URI."""
    return F.concat(F.lit(PDF_PREFIX), F.replace(F.base64(content), F.lit("\r\n")))


def _with_default_columns(requests: DataFrame) -> DataFrame:
    defaults = {"attempt": F.lit(0), "context": F.lit(None).cast("string")}
    return requests.withColumns(
        {name: defaults[name] for name in defaults.keys() - requests.columns}
    )


def _make_agent_handler(agent: Agent) -> Handler:
    client = agent.make_client()

    def call_agent(row: Record) -> Record:
        return client(ModelCall(agent.name, agent.version, **row))._asdict()

    return call_agent


@dataclass(frozen=True)
class ReplyLog:
    """Append-only log of the raw reply and token usage of every call, stored in a Bronze folder."""

    spark: SparkSession
    folder: str

    def ask(self, agent: Agent, stage: str, requests: DataFrame) -> None:
        """Send the requests that have no successful reply from this agent version, and log the replies.

        `requests` requires `document_id`, `file_name` and `payload`; `attempt` and `context` are optional. A failed
        call is logged without affecting other calls and is retried on the next run.
        """
        self._call(
            agent,
            stage,
            _with_default_columns(requests).join(
                self._answered(agent, stage), _CALL_KEY, "left_anti"
            ),
        )

    def read_files(
        self, agent: Agent, documents: DataFrame, contexts: DataFrame | None = None
    ) -> None:
        """Send each document's `content` and optional `context` to the agent once, skipping those already extracted.

        Duplicates and completed calls are detected by ID. The content of already extracted documents is filtered
        out at the scan. The rest is shuffled only to deduplicate possible duplicates or to join with `contexts`.
        """
        completed_ids = self._answered(agent, EXTRACTION_STAGE).select(
            "document_id", F.lit(False).alias("due")
        )
        grouped_ids = (
            documents.select("document_id", F.lit(True).alias("due"))
            .union(completed_ids)
            .groupBy("document_id")
        )
        id_stats = materialize_to_parquet(
            grouped_ids.agg(
                F.bool_and("due").alias("due"), F.count("*").alias("count")
            ),
            "document-ids",
        )

        files = documents.select("document_id", "file_name", "content")
        files = with_bloom_filter_flag(
            files, id_stats.filter("count > 1"), "document_id", "in_doubt"
        )
        possible_duplicates = with_bloom_filter_flag(
            files.filter("in_doubt"),
            id_stats.filter("due"),
            "document_id",
            "may_be_due",
        )
        deduplicated = deduplicate_documents(
            possible_duplicates.filter("may_be_due")
        ).join(id_stats.filter("due"), "document_id", "left_semi")
        pending = files.filter("NOT in_doubt").unionByName(
            deduplicated.drop("may_be_due")
        )
        pending = (
            pending
            if contexts is None
            else pending.join(contexts.select("document_id", "context"), "document_id")
        )
        self._call(
            agent,
            EXTRACTION_STAGE,
            _with_default_columns(
                pending.withColumn("payload", pdf_payload("content"))
            ),
        )

    def _answered(self, agent: Agent, stage: str) -> DataFrame:
        return self._calls(agent, stage).filter(F.col("status") == ANSWERED)

    def _call(self, agent: Agent, stage: str, requests: DataFrame) -> None:
        pending = requests.select(*_CALL_KEY, "file_name", "payload", "context")
        metadata_columns = {
            "stage": F.lit(stage),
            "agent": F.lit(agent.name),
            "agent_version": F.lit(agent.version),
            "status": F.when(F.isnull("error"), ANSWERED).otherwise(FAILED),
            "called_at": F.current_timestamp(),
        }
        if agent.tasks:
            pending = pending.repartition(agent.tasks, "document_id")
        calls = call_per_row(
            pending,
            partial(_make_agent_handler, agent),
            _REPLY_SCHEMA,
            agent.concurrency,
        )
        replies = calls.withColumns(metadata_columns)
        self._log.append(replies.withColumn("call_id", F.xxhash64(*replies.columns)))

    def results(self, agent: Agent, stage: str) -> DataFrame:
        """Return one row per document and attempt: the successful reply if any, otherwise the latest failure."""
        calls = self._calls(agent, stage).withColumn(
            "_answered", F.col("status") == ANSWERED
        )
        return keep_greatest(
            calls, _CALL_KEY, ["_answered", "called_at", "call_id"]
        ).drop("_answered")

    def token_usage(self) -> DataFrame:
        """Return all successful calls in the token usage schema that the cost reports read."""
        return (
            self._log.read()
            .filter(F.col("status") == ANSWERED)
            .selectExpr(
                "call_id",
                "document_id",
                "agent AS agente",
                "called_at",
                "input_tokens",
                "output_tokens",
                "input_tokens + output_tokens AS total_tokens",
            )
        )

    @property
    def _log(self) -> AppendLog:
        return AppendLog(self.spark, self.folder, _LOG_SCHEMA, keep_partial_work=True)

    def _calls(self, agent: Agent, stage: str) -> DataFrame:
        matches_agent = (F.col("agent") == agent.name) & (
            F.col("agent_version") == agent.version
        )
        return self._log.read().filter(matches_agent & (F.col("stage") == stage))
