"""Reconcile the topic with the ticket table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import digest
from ticketloom.model import TICKET_FIELDS, TICKET_SCHEMA
from ticketloom.operators.enrichment import with_created_time
from ticketloom.operators.records import decode
from ticketloom.sinks.versioned import VersionedTable
from ticketloom.workspace import materialize


def reconcile(messages: DataFrame, tickets: DataFrame, missing_path: str) -> DataFrame:
    """Count distinct tickets per creation date found in both sources, only in the topic and only in the table.

    Tickets found only in the topic are published as a table at `missing_path`. A union and aggregation replaces
    a join, so rows are deduplicated map-side. Table rows are shuffled as digests rather than full records.
    """
    in_topic = F.col("in_topic")
    in_table = F.col("in_table")
    key_columns = ["created_date", digest(*TICKET_FIELDS).alias("digest")]
    topic_df, table_df = (
        with_created_time(df.dropna(how="all", subset=TICKET_FIELDS))
        for df in (decode(messages), tickets)
    )
    comparison_df = materialize(
        topic_df.select(*key_columns, F.struct(*TICKET_FIELDS).alias("sent"))
        .unionByName(table_df.select(*key_columns), allowMissingColumns=True)
        .groupBy("digest", "created_date")
        .agg(
            F.first("sent", ignorenulls=True).alias("sent"),
            F.bool_or(F.isnull("sent")).alias("in_table"),
        )
        .withColumns(
            {"in_topic": F.isnotnull("sent"), "sent": F.when(~in_table, F.col("sent"))}
        )
        .drop("digest"),
        "compared",
    )
    missing_table = VersionedTable(tickets.sparkSession, missing_path, TICKET_SCHEMA)
    missing_table.publish(comparison_df.filter(~in_table).select("sent.*"))
    return comparison_df.groupBy("created_date").agg(
        F.count_if(in_topic & in_table).alias("n_both"),
        F.count_if(~in_table).alias("n_topic_only"),
        F.count_if(~in_topic).alias("n_table_only"),
    )
