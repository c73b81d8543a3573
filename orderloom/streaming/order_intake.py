"""Process extraction agent replies as they arrive, and maintain each document's current outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import replies, routing
from orderloom.plans.inputs import Masters
from orderloom.plans.intake import process_orders
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import EXTRACTION_REPLIES
from orderloom.sources.storage import checkpointed, join_path
from orderloom.streaming.arrivals import LandingZone, start


class OrderIntakeStream:
    """Maintains `outcomes`, the disposition derived from each document's latest reply."""

    def __init__(self, spark: SparkSession, folder: str, masters: Masters) -> None:
        self.folder = folder
        self.masters = masters.checkpointed().indexed()
        self.outcomes = KeyedTable(
            spark,
            join_path(folder, "outcomes"),
            routing.DISPOSITION_SCHEMA,
            ["document_id"],
        )

    def start(
        self, landing_zone: LandingZone, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            landing_zone.stream(EXTRACTION_REPLIES), self.apply, self.folder, interval
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert outcomes for replies newer than their document's stored reply. Others are dropped before parsing."""
        self.outcomes.recover()
        latest_replies = routing.not_superseded(
            replies.get_latest_replies(batch), self.outcomes.rows_of(batch)
        )
        requests = checkpointed(
            routing.route_requests(
                replies.parse_requests(latest_replies.filter("NOT seen"))
            )
        )
        self.outcomes.upsert(
            checkpointed(
                routing.build_dispositions(
                    requests, process_orders(requests, self.masters)
                )
            )
        )
