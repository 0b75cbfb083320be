"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.columns import first_match
from ticketloom.model import ENRICHED_SCHEMA
from ticketloom.operators.enrichment import enrich
from ticketloom.operators.validation import decode_and_validate
from ticketloom.sources.exports import is_blank_line, number_lines
from ticketloom.sources.tables import SCHEMAS
from ticketloom.streaming.base import MicroBatchJob
from ticketloom.workspace import cached

_LINE_CLASSES = ("blank", "malformed", "invalid", "valid")
_COUNT_COLUMNS = ("n_lines", *(f"n_{name}" for name in _LINE_CLASSES))


class FileIngestion(MicroBatchJob):
    """Ingest each export file once: store valid tickets, quarantine rejected lines and write a load report.

    The input stream is either `stream_exports` over a directory or a table of lines that already have line numbers.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.tickets = self._append_store(
            "tickets", f"file_name string, line_no bigint, {ENRICHED_SCHEMA}"
        )
        self.quarantine = self._append_store(
            "quarantine", f"{SCHEMAS['ticket_files']}, reject_reason string"
        )
        self.report = self._append_store(
            "report", f"file_name string, {counts_schema}, first_bad_line bigint"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        line_class = F.col("line_class")
        is_rejected = line_class.isin("malformed", "invalid")
        with cached(
            _classify_lines(
                batch if "line_no" in batch.columns else number_lines(batch)
            )
        ) as lines:
            report = lines.groupBy("file_name").agg(
                F.count("*").alias("n_lines"),
                *(
                    F.count_if(line_class == name).alias(f"n_{name}")
                    for name in _LINE_CLASSES
                ),
                F.min(F.when(is_rejected, F.col("line_no"))).alias("first_bad_line"),
            )
            self.tickets.append(enrich(lines.filter(line_class == "valid")), batch_id)
            self.quarantine.append(lines.filter(is_rejected), batch_id)
            self.report.append(report, batch_id)

    def read(self) -> DataFrame:
        """Return the load report, with one row per file even if its lines span multiple batches."""
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return (
            self.report.read()
            .groupBy("file_name")
            .agg(*sum_exprs, F.min("first_bad_line").alias("first_bad_line"))
        )


def _classify_lines(lines: DataFrame) -> DataFrame:
    class_conditions = {
        "blank": is_blank_line(),
        "malformed": ~F.col("is_object"),
        "invalid": F.col("reject_reason").isNotNull(),
    }
    return decode_and_validate(lines, "line_text").withColumn(
        "line_class", first_match(class_conditions, otherwise="valid")
    )
