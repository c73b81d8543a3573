"""Sends outbox messages to the operator and logs delivery attempts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.json_text import to_json_string
from orderloom.functions.numbers import AMOUNT
from orderloom.operators.outside_calls import Handler, Record, call_per_row
from orderloom.operators.relational import keep_greatest
from orderloom.plans.intake import IntakeOutputs
from orderloom.sources.logs import AppendLog
from orderloom.sources.storage import join_path

# Takes a message ({"to", "subject", "bodyHtml"}) and an idempotency key that is stable across retries.
Sender = Callable[[dict[str, Any], str], None]

OPERATOR_ADDRESS = "operatore@example.invalid"
DRY_RUN = f"{__name__}:dry_run_sender"
DELIVERED = "ok"
FAILED = "errore_invio"

_ATTEMPT_SCHEMA = (
    "document_id string, kind string, recipient string, subject string, customer string, source string, "
    f"total {AMOUNT}, message_key string, error string"
)


def dry_run_sender(message: dict[str, Any], message_key: str) -> None:
    """Check a message without sending it. Like a mail server, reject subject line breaks (header injection)."""
    if "\r" in message["subject"] or "\n" in message["subject"]:
        raise ValueError("the subject holds a line break")


def _make_delivery_handler(make_sender: Callable[[], Sender]) -> Handler:
    send = make_sender()

    def deliver(row: Record) -> Record:
        send(
            {
                "to": [row["recipient"]],
                "subject": row["subject"],
                "bodyHtml": row["body_html"],
            },
            row["message_key"],
        )
        return {}

    return deliver


@dataclass(frozen=True)
class DeliveryLog:
    """Append-only log of message delivery attempts, stored in a folder."""

    spark: SparkSession
    folder: str

    def dispatch(
        self,
        outbox: DataFrame,
        make_sender: Callable[[], Sender],
        recipient: str = OPERATOR_ADDRESS,
    ) -> None:
        """Send all undelivered outbox messages. Failures are isolated per message.

        A task that fails after sending is retried, so delivery is at-least-once. The mail service can
        deduplicate on the message key.
        """
        message_key = F.sha2(
            to_json_string(F.struct("document_id", "subject", "body_html")), 256
        )
        messages = outbox.withColumns(
            {"recipient": F.lit(recipient), "message_key": message_key}
        )
        pending = messages.join(
            self._log.read().filter(F.col("outcome") == DELIVERED),
            "message_key",
            "left_anti",
        )
        attempts = call_per_row(
            pending, partial(_make_delivery_handler, make_sender), _ATTEMPT_SCHEMA
        )
        outcome = F.when(F.isnull("error"), DELIVERED).otherwise(FAILED)
        self._log.append(
            attempts.withColumns(
                {"outcome": outcome, "attempted_at": F.current_timestamp()}
            )
        )

    def results(self) -> DataFrame:
        """Return the latest delivery attempt for each document."""
        return keep_greatest(
            self._log.read(), ["document_id"], ["attempted_at", "outcome"]
        )

    @property
    def _log(self) -> AppendLog:
        schema = f"{_ATTEMPT_SCHEMA}, outcome string, attempted_at timestamp"
        return AppendLog(self.spark, self.folder, schema, keep_partial_work=True)


def dispatch_notices(
    spark: SparkSession, output_folder: str, sender: str, recipient: str | None = None
) -> DeliveryLog:
    """Send the notifications in the intake outbox to the operator and log each outcome under `deliveries`.

    `sender` names a `Sender` as `package.module:function`; `orderloom.plans.dispatch:dry_run_sender` sends nothing.
    """
    send = resolve_name(sender)
    log = DeliveryLog(spark, join_path(output_folder, "deliveries"))
    log.dispatch(
        IntakeOutputs(spark, output_folder).outbox.read(),
        lambda: send,
        recipient or OPERATOR_ADDRESS,
    )
    return log
