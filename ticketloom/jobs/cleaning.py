"""Split a ticket table into a clean store and a quarantine, and recover repairable records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.model import ROUTED_SCHEMA
from ticketloom.operators.enrichment import route
from ticketloom.operators.validation import repair, validate
from ticketloom.sinks.versioned import VersionedTable


class ValidatedTicketStore:
    """Tickets partitioned by `outcome`: valid and recovered form the clean store, and rejected is the quarantine.

    `first_reason` is the original rejection reason and `final_reason` is the current one. All partitions belong
    to one table, so a ticket moves from the quarantine to the clean store atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{ROUTED_SCHEMA}, first_reason string, final_reason string, outcome string"
        )
        self.table = VersionedTable(spark, path, schema, partition_by="outcome")

    def load(self, tickets: DataFrame) -> None:
        """Validate `tickets` in a single pass and overwrite the table."""
        validated_df = _validate_and_route(tickets, passed="valid").withColumn(
            "first_reason", F.col("final_reason")
        )
        self.table.publish(
            validated_df, replacing=["valid", "recovered", "rejected"], rebalance=False
        )

    def recover(self) -> None:
        """Repair and revalidate the quarantined tickets, and move those that pass to the clean store."""
        revalidated_df = _validate_and_route(
            repair(self.quarantine()), passed="recovered"
        )
        combined_df = revalidated_df.unionByName(self.table.read(["recovered"]))
        self.table.publish(
            combined_df, replacing=["recovered", "rejected"], rebalance=False
        )

    def clean(self) -> DataFrame:
        """Return the valid and recovered tickets, with team and SLA."""
        return self.table.read(["valid", "recovered"])

    def quarantine(self) -> DataFrame:
        """Return the tickets that are still rejected."""
        return self.table.read(["rejected"])

    def ever_rejected(self) -> DataFrame:
        """Return the tickets that failed initial validation, including those later recovered."""
        return self.table.read(["recovered", "rejected"])


def _validate_and_route(tickets: DataFrame, passed: str) -> DataFrame:
    is_valid = F.col("reject_reason").isNull()
    result_columns = {
        "support_team": F.when(is_valid, F.col("support_team")),
        "sla_hours": F.when(is_valid, F.col("sla_hours")),
        "final_reason": F.col("reject_reason"),
        "outcome": F.when(is_valid, passed).otherwise("rejected"),
    }
    return route(validate(tickets)).withColumns(result_columns).drop("reject_reason")
