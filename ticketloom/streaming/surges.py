"""Alerts on an unusually high share of urgent tickets."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.columns import explode_values, is_urgent
from ticketloom.functions.times import HOUR, MINUTE, period_start, shift_timestamp
from ticketloom.streaming.event_time import filter_timely_messages
from ticketloom.streaming.periods import TimePartitionedJob

WINDOW = HOUR
SLIDE = 15 * MINUTE


class UrgentSurges(TimePartitionedJob):
    """Alert when a team's urgent tickets in a one-hour window reach both `min_urgent` and `min_share` of its total.

    Windows slide every 15 minutes. An alert is written by the batch that triggers it, and is updated
    or retracted if later tickets change its window. Urgent tickets are counted per customer, which gives an
    exact distinct customer count without collecting a set of customers into a single row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_urgent: int = 3,
        min_share: Fraction = Fraction(2, 5),
        period: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, root, period)
        self.min_urgent = min_urgent
        self.min_share = min_share
        self.quarters = self._periodic_table(
            "quarters",
            "support_team string, quarter timestamp, urgent_customer string, tickets bigint",
        )
        self.alerts = self._periodic_table(
            "alerts",
            "support_team string, window_start timestamp, total_tickets bigint, n_urgent bigint, n_customers bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._placed(filter_timely_messages(stream), "created_time").select(
            "support_team",
            period_start("created_time", SLIDE).alias("quarter"),
            F.when(is_urgent(), F.col("customer_id")).alias("urgent_customer"),
            F.lit(1).alias("tickets"),
            "period",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarters.merge(batch_df, _add_up, batch_id)
        # A ticket can also belong to windows that start in the previous partition.
        affected_periods = self._widened(
            self.quarters.changed_in(batch_id), back=WINDOW - SLIDE
        )
        alerts = self._surges(
            self.quarters.read(self._widened(affected_periods, ahead=WINDOW - SLIDE))
        )
        self.alerts.refresh(
            affected_periods, self._placed(alerts, "window_start"), batch_id
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("period")

    def _surges(self, quarters: DataFrame) -> DataFrame:
        urgent_count = F.col("n_urgent")
        total_count = F.col("total_tickets")
        return (
            quarters.withColumn("slides_back", explode_values(range(WINDOW // SLIDE)))
            .groupBy(
                "support_team",
                shift_timestamp("quarter", -SLIDE, F.col("slides_back")).alias(
                    "window_start"
                ),
            )
            .agg(
                F.sum("tickets").alias("total_tickets"),
                F.sum(
                    F.when(F.col("urgent_customer").isNotNull(), F.col("tickets"))
                ).alias("n_urgent"),
                F.count_distinct("urgent_customer").alias("n_customers"),
            )
            .filter(urgent_count >= self.min_urgent)
            .filter(
                urgent_count * self.min_share.denominator
                >= total_count * self.min_share.numerator
            )
        )


def _add_up(quarters: DataFrame) -> DataFrame:
    grouped = quarters.groupBy("period", "support_team", "quarter", "urgent_customer")
    return grouped.agg(F.sum("tickets").alias("tickets"))
