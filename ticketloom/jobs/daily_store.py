"""Load, backfill and compact enriched tickets into a Parquet table partitioned by creation date."""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import DAY
from ticketloom.model import ENRICHED_SCHEMA
from ticketloom.operators.enrichment import enrich, with_processed_at, with_created_time
from ticketloom.operators.rules import SLA_RULES, TEAM_RULES, apply_rules
from ticketloom.sinks.files import FileSink
from ticketloom.sinks.folders import Folder
from ticketloom.sinks.versioned import NOTES_NAME, VersionedTable
from ticketloom.workspace import cached


class DailyStore:
    """A table partitioned by `created_date`, the UTC date of `created_at` (null if it cannot be parsed)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{ENRICHED_SCHEMA}, created_date date"
        self.table = VersionedTable(spark, path, schema, partition_by="created_date")

    def read(self) -> DataFrame:
        """Return all stored tickets. Filtering on `created_date` enables partition pruning."""
        return self.table.read()

    def load(self, tickets: DataFrame) -> None:
        """Enrich `tickets` with the built-in lookups and overwrite the table."""
        self.table.publish(
            with_created_time(enrich(tickets)), replacing=self.table.partitions()
        )

    def backfill(
        self,
        first_day: date,
        last_day: date,
        routing_rules: DataFrame,
        sla_rules: DataFrame,
    ) -> None:
        """Recompute team and SLA from effective-dated rules.

        Only partitions in the inclusive date range are read and overwritten.
        """
        partitions = {
            (first_day + offset * DAY).isoformat()
            for offset in range((last_day - first_day).days + 1)
        }
        tickets = with_created_time(self.table.read(partitions))
        rerouted_df = apply_rules(tickets, routing_rules, TEAM_RULES)
        self.table.publish(
            with_processed_at(apply_rules(rerouted_df, sla_rules, SLA_RULES)),
            rebalance=False,
        )

    def compact(
        self,
        source: FileSink,
        target_bytes: int = 128 << 20,
        files_at_once: int = 50_000,
    ) -> None:
        """Ingest a stream's committed JSON files that are not yet compacted, up to `files_at_once` per version.

        New rows are merged into their partition's last layer until it reaches `target_bytes`. Full layers are never
        rewritten. A version is published only if its row count equals the rows in the replaced layers plus the
        lines in the new files, and the ingested files are recorded in the same commit. The source is never
        modified, so its streaming job can keep running.
        """
        committed_df = source.committed_files()
        while True:
            pending_df = committed_df.join(
                self._noted_files(self.table.notes()), "file_name", "left_anti"
            )
            paths = [
                unquote(row.file_path)
                for row in pending_df.orderBy("file_name").take(files_at_once)
            ]
            if paths:
                self._take_in(paths, source.schema, target_bytes)
            if len(paths) < files_at_once:
                return

    def _take_in(self, paths: list[str], schema: str, target_bytes: int) -> None:
        table, layers = self.table, self.table.layers()
        with cached(
            with_created_time(table.spark.read.json(paths, schema)).select(
                *table.schema.names
            )
        ) as tickets:
            existing_days = table.partitions_of(tickets) & layers.keys()
            days_to_compact = {
                day
                for day in existing_days
                if table.layer_folder(layers[day][-1], day).size() < target_bytes
            }
            rewritten_df = table.read_last_layers(days_to_compact)
            table.publish(
                tickets.unionByName(rewritten_df),
                keeping={
                    day: len(layers[day]) - (day in days_to_compact)
                    for day in existing_days
                },
                finish=lambda staging_dir: self._note_files_and_check(
                    staging_dir, paths, rewritten_df
                ),
            )

    def _note_files_and_check(
        self, staging_dir: Folder, paths: list[str], rewritten_df: DataFrame
    ) -> None:
        spark = self.table.spark
        manifest_df = (
            spark.read.text(paths)
            .groupBy(F.col("_metadata.file_name"))
            .agg(F.count("*").alias("n_lines"))
        )
        manifest_df.write.parquet((staging_dir / NOTES_NAME).path)

        added_count = (
            self._noted_files([staging_dir / NOTES_NAME])
            .agg(F.zeroifnull(F.sum("n_lines")))
            .first()[0]
        )
        expected_count = added_count + rewritten_df.count()
        actual_count = (
            spark.read.schema(self.table.schema).parquet(staging_dir.path).count()
        )
        if actual_count != expected_count:
            raise RuntimeError(
                f"Compacting into {self.table.folder.path} gave {actual_count} rows instead of {expected_count}."
            )

    def _noted_files(self, manifest_dirs: list[Folder]) -> DataFrame:
        reader = self.table.spark.read.schema("file_name string, n_lines bigint")
        return reader.parquet(*(f"{folder.path}/*.parquet" for folder in manifest_dirs))
