"""Intake pipeline that uses three hosted agents to extract, validate and correct documents.

Every reply is persisted before it is used. The job replays the correction loop on the stored replies to find each
order's pending call, makes those calls and replays again. A rerun therefore retries failed calls without paying
for successful ones twice.

Each call includes only the master records that its document references, regardless of the size of the master data.
Lines the reader cannot map, such as those in a scan with no text layer, are then matched against the full catalog.
"""

from datetime import datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_text import to_json_string
from orderloom.functions.messages import json_struct_with_source
from orderloom.operators import (
    document_requests,
    master_data,
    recorded_agents,
    replies,
    routing,
)
from orderloom.operators.customer_matching import CustomerIndex
from orderloom.operators.loop import MAX_ATTEMPTS
from orderloom.plans.inference import ANSWERED, Agent, ReplyLog
from orderloom.plans.inputs import Masters
from orderloom.plans.intake import IntakeOutputs
from orderloom.sources.storage import checkpointed, materialize_to_parquet
from orderloom.vocabulary import (
    CORRECTION_STAGE,
    EXTRACTION_STAGE,
    KINDS,
    ORDER,
    VALIDATION_STAGE,
)

CONTEXT = "Catalog:\n%s\n\nCustomers:\n%s"


class Agents(NamedTuple):
    reader: Agent
    validator: Agent
    corrector: Agent


def _prompt_context() -> Column:
    return F.format_string(CONTEXT, "catalog_context", "customer_context").alias(
        "context"
    )


def _payload(stage: str) -> Column:
    order = json_struct_with_source("request")
    if stage == VALIDATION_STAGE:
        return to_json_string(order)
    return to_json_string(
        F.struct(order.alias("ordine"), F.col("report").alias("validazione"))
    )


class HostedIntake:
    def __init__(
        self,
        masters: Masters,
        agents: Agents,
        log: ReplyLog,
        max_attempts: int = MAX_ATTEMPTS,
    ) -> None:
        self.masters = masters.checkpointed()
        self.agents = agents
        self.log = log
        self.max_attempts = max_attempts
        self._customers = CustomerIndex(self.masters.customers)

    def run(
        self, documents: DataFrame, outputs: IntakeOutputs, run_time: datetime
    ) -> None:
        """Process documents with the agents and publish the results.

        `documents` requires `document_id`, `file_name`, `received_at` and `content`. The text layer `body_text`
        is optional.
        """
        if "body_text" not in documents.columns:
            documents = documents.withColumn("body_text", F.lit(None).cast("string"))
        extraction_replies = outputs.not_superseded(self._read(documents))
        parsed = materialize_to_parquet(
            replies.parse_requests(extraction_replies), "parsed-replies"
        )
        resolved = document_requests.resolve_lines(parsed, self.masters.products)
        requests = materialize_to_parquet(routing.route_requests(resolved), "requests")
        outcomes = master_data.with_reported_customer(
            self._review(requests), self.masters.customers
        )
        outputs.publish(
            requests,
            master_data.with_catalog(outcomes, self.masters.products),
            run_time,
        )

    def _read(self, documents: DataFrame) -> DataFrame:
        """Run extraction and return each document's reply, or its `call_error` if the call failed.

        The prompt context holds the customer and products mentioned in the text layer, in line items or free text.
        """
        texts = document_requests.parse_documents_with_prose(
            documents, KINDS
        ).withColumn("kind", F.lit(ORDER))
        drafts = materialize_to_parquet(
            document_requests.to_requests(
                materialize_to_parquet(texts, "texts"), self.masters.products
            ),
            "drafts",
        )
        contexts = master_data.with_prompt_context(
            self._customers.match(drafts)
        ).select("document_id", _prompt_context())
        self.log.read_files(
            self.agents.reader, documents, materialize_to_parquet(contexts, "contexts")
        )

        extraction_replies = self.log.results(
            self.agents.reader, EXTRACTION_STAGE
        ).selectExpr(
            "document_id",
            "unix_micros(called_at) AS reply_id",
            "reply",
            "error AS call_error",
        )
        return drafts.select("document_id", "file_name", "received_at").join(
            extraction_replies, "document_id"
        )

    def _review(self, requests: DataFrame) -> DataFrame:
        """Run the validation and correction loop one stage at a time. Each pass processes only pending orders."""
        orders = routing.filter_by_route(requests, ORDER).drop("call_error")
        enriched = master_data.with_prompt_context(
            master_data.with_masters(orders, self._customers, self.masters.products)
        )
        orders_to_replay = orders = checkpointed(
            enriched.select(*orders.columns, _prompt_context())
        )

        self._ask(VALIDATION_STAGE, 0, orders)
        for attempt, stage in product(
            range(1, self.max_attempts + 1), (CORRECTION_STAGE, VALIDATION_STAGE)
        ):
            pending = checkpointed(
                self._replay(orders_to_replay).filter(F.col("next_attempt") >= attempt)
            )
            if pending.isEmpty():
                break
            needs_call = (F.col("next_stage") == stage) & (
                F.col("next_attempt") == attempt
            )
            self._ask(stage, attempt, pending.filter(needs_call))
            orders_to_replay = pending.withColumn("request", F.col("received")).select(
                *orders.columns
            )

        join_key_mapping = {
            "document_id": "document_id",
            "stage": "next_stage",
            "attempt": "next_attempt",
        }
        failures = (
            self._results()
            .filter(F.col("status") != ANSWERED)
            .select(*join_key_mapping, "error")
        )
        errors = failures.toDF(*join_key_mapping.values(), "call_error")
        return self._replay(orders.drop("context")).join(
            errors, list(join_key_mapping.values()), "left"
        )

    def _ask(self, stage: str, attempt: int, orders: DataFrame) -> None:
        agent = (
            self.agents.validator
            if stage == VALIDATION_STAGE
            else self.agents.corrector
        )
        self.log.ask(
            agent,
            stage,
            orders.withColumns({"attempt": F.lit(attempt), "payload": _payload(stage)}),
        )

    def _results(self) -> DataFrame:
        validations = self.log.results(self.agents.validator, VALIDATION_STAGE)
        return validations.unionByName(
            self.log.results(self.agents.corrector, CORRECTION_STAGE)
        )

    def _replay(self, orders: DataFrame) -> DataFrame:
        recorded_replies = (
            self._results()
            .filter(F.col("status") == ANSWERED)
            .withColumnsRenamed({"called_at": "received_at", "call_id": "reply_id"})
            .groupBy("document_id")
            .agg(*recorded_agents.latest_reply_aggregates(self.max_attempts))
        )
        return recorded_agents.replay_correction_loop(
            orders.join(recorded_replies, "document_id", "left"), self.max_attempts
        )
