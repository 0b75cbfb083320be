"""Streaming detection of priority escalations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import DAY, HOUR
from ticketloom.model import POSITION_FIELDS, POSITION_SCHEMA, PRIORITIES
from ticketloom.operators.escalations import find_escalations
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import top_per_key
from ticketloom.streaming.event_time import filter_timely_messages
from ticketloom.streaming.periods import TimePartitionedJob
from ticketloom.workspace import cached

_MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, ticket_id string, customer_id string, priority string"
)
_ESCALATION_KEY = ("customer_id", "request_type")


class Escalations(TimePartitionedJob):
    """Flag messages created within a day after a lower-priority message with the same customer and request type.

    Messages can arrive out of order, so each batch searches one day of history in both directions, limited to its
    own customers and request types. Only partitions with new or changed escalations are rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, period: timedelta = HOUR
    ) -> None:
        super().__init__(spark, root, period)
        self.history = self._periodic_table(
            "history", f"{_MESSAGE_SCHEMA}, request_type string, created_time timestamp"
        )
        self.escalations = self._periodic_table(
            "escalations",
            f"{_MESSAGE_SCHEMA}, earlier_time timestamp, earlier_priority string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._placed(filter_timely_messages(stream), "created_time").select(
            *self.history.schema.names
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.history.merge(batch, version=batch_id)
            changed_partitions = self.history.changed_in(batch_id)
            history_in_range = self.history.read(
                self._widened(changed_partitions, back=DAY, ahead=DAY)
            )
            matching_history = join_skewed(
                history_in_range,
                batch.select(*_ESCALATION_KEY).distinct(),
                _ESCALATION_KEY,
                "left_semi",
            )
            affected_partitions = self._widened(changed_partitions, ahead=DAY)
            escalations = find_escalations(matching_history, within=DAY).filter(
                F.col("period").isin(*map(int, affected_partitions))
            )
            upserts = join_skewed(
                escalations,
                self.escalations.read(affected_partitions),
                self.escalations.schema.names,
                "left_anti",
            )
            self.escalations.merge(upserts, _deduplicate_escalations, batch_id)

    def read(self) -> DataFrame:
        return self.escalations.read().drop("period")


def _deduplicate_escalations(escalations: DataFrame) -> DataFrame:
    """Keep the row with the latest `earlier_time` per message, breaking ties by highest `earlier_priority`.

    Additional history can only move a match up in this ordering, so the top row is the most current.
    """
    priority_rank = F.array_position(F.lit(list(PRIORITIES)), F.col("earlier_priority"))
    return top_per_key(
        escalations,
        POSITION_FIELDS,
        [F.desc("earlier_time"), priority_rank.desc()],
        1,
        "_rank",
    ).drop("_rank")
