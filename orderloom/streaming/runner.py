"""Run a streaming job by name."""

from datetime import datetime

from pyspark.sql import SparkSession

from orderloom.plans.inputs import load_masters
from orderloom.streaming.arrivals import LandingZone
from orderloom.streaming.document_facts import DocumentFactStream
from orderloom.streaming.inbox_resends import InboxResendStream
from orderloom.streaming.loop_state import LoopStateStream
from orderloom.streaming.order_intake import OrderIntakeStream
from orderloom.streaming.token_spend import TokenSpendStream
from orderloom.streaming.turnaround import TurnaroundStream

_STREAMS_WITHOUT_MASTER_DATA = {
    "token-spend": TokenSpendStream,
    "inbox-resends": InboxResendStream,
    "turnaround": TurnaroundStream,
    "loop-state": LoopStateStream,
}
STREAMS = ("order-intake", "document-facts", *_STREAMS_WITHOUT_MASTER_DATA)


def run_stream(
    spark: SparkSession,
    stream: str,
    arrivals_folder: str,
    output_folder: str,
    run_time: datetime,
    masters_location: str | None = None,
    interval: str | None = None,
) -> None:
    """Run a streaming job on the available data, or until stopped if given a trigger `interval` such as "1 minute"."""
    if stream in _STREAMS_WITHOUT_MASTER_DATA:
        job = _STREAMS_WITHOUT_MASTER_DATA[stream](spark, output_folder)
    elif stream not in STREAMS or masters_location is None:
        raise ValueError(
            f"Choose one of {STREAMS}; the first two need a masters location"
        )
    elif stream == "order-intake":
        job = OrderIntakeStream(
            spark, output_folder, load_masters(spark, masters_location)
        )
    else:
        job = DocumentFactStream(
            spark, output_folder, load_masters(spark, masters_location), run_time
        )
    job.start(LandingZone(spark, arrivals_folder), interval).awaitTermination()
