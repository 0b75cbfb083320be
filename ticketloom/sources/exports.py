"""Readers for JSON Lines ticket exports.

Files are read as text and decoded with the fixed ticket schema, like topic payloads. Spark's built-in
JSON reader would expand a line containing an array into one ticket per element.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.model import TICKET_FIELDS
from ticketloom.operators.records import decode
from ticketloom.sources.batch_size import with_file_limit
from ticketloom.workspace import materialize


def is_blank_line() -> Column:
    """Check whether `line_text` is empty or contains only spaces and tabs."""
    return F.btrim("line_text", F.lit(" \t")) == ""


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read one ticket per non-blank line. All six fields are null if the line is not a JSON object."""
    lines = _with_file_metadata(spark.read.text(path, lineSep="\n"))
    return decode(lines.filter(~is_blank_line()), "line_text").select(*TICKET_FIELDS)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at `path` as `file_name`, `line_no` and `line_text`."""
    lines = _with_serial_id(_with_file_metadata(spark.read.text(path, lineSep="\n")))
    # Materialize because splits depend on the core count and could differ between scans if the cluster resizes.
    return _with_line_no(materialize(lines, "export-lines"))


def stream_exports(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream lines from files arriving in `folder`, reading each file once. Use `number_lines` to add `line_no`."""
    return _with_file_metadata(
        spark.readStream.options(**with_file_limit(spark, options)).text(
            folder, lineSep="\n"
        )
    )


def number_lines(batch_df: DataFrame) -> DataFrame:
    """Return `file_name`, `line_no` and `line_text` for a `stream_exports` micro-batch, whose splits are fixed."""
    return _with_line_no(_with_serial_id(batch_df))


def _with_serial_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("serial", F.monotonically_increasing_id())


def _with_line_no(lines: DataFrame) -> DataFrame:
    """Convert per-task serial IDs to line numbers within each file.

    Large files are read in splits, and each task numbers its own lines. Cumulative line counts give each
    split's offset, which avoids collecting or sorting a whole file.
    """
    split_keys = ["file_name", "split_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys, (last_line_no - F.col("last_serial")).alias("offset")
    )
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    return lines.join(offsets, split_keys).select("file_name", line_no, "line_text")


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    """Add the file name and split offset to each line, and strip a single trailing carriage return."""
    line = F.col("value")
    return raw_lines.select(
        # Spark URI-encodes file names. Escape literal plus signs so they are not decoded as spaces.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )
