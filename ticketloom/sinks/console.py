"""Console sink for streaming queries."""

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.workspace import cached, is_local

_SEPARATOR = " | "
_LINES_PER_CHUNK = 500
_MAX_FETCHED_BYTES = 32 << 20


def console_writer(
    stream_df: DataFrame, checkpoint: str, preview: int | None = None
) -> DataStreamWriter:
    """Return a writer that prints each micro-batch, one row per line, without truncating values.

    Tasks print their own rows, to the executor logs on a cluster or to stderr in local mode, and the driver
    reports the row count and destination. Local batches with at most 32 MB of text are instead fetched to the
    driver and printed to stdout. If `preview` is set, at most that many rows per batch are printed, always to the
    driver's stdout, along with the total row count.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_format_lines(batch_df)) as lines:
            row_count, size_bytes = lines.agg(
                F.count("*"), F.sum(F.octet_length("line"))
            ).first()
            if preview is None and (size_bytes or 0) > _MAX_FETCHED_BYTES:
                _print_on_executors(
                    lines, batch_df.columns, batch_id, "to standard error"
                )
                return
            truncated = preview is not None and preview < row_count
            print(
                f"Batch {batch_id}: {f'{preview} of ' if truncated else ''}{row_count} rows"
            )
            print(_SEPARATOR.join(batch_df.columns))
            for (chunk,) in _chunk_lines(
                lines.limit(preview) if truncated else lines
            ).toLocalIterator(prefetchPartitions=True):
                print(chunk)
        print(flush=True)

    def print_on_executors(batch_df: DataFrame, batch_id: int) -> None:
        _print_on_executors(
            _format_lines(batch_df),
            batch_df.columns,
            batch_id,
            "in the executors' logs",
        )

    print_fn = (
        print_batch
        if preview is not None or is_local(stream_df.sparkSession)
        else print_on_executors
    )
    return stream_df.writeStream.foreachBatch(print_fn).option(
        "checkpointLocation", checkpoint
    )


def _print_on_executors(
    lines: DataFrame, columns: list[str], batch_id: int, destination: str
) -> None:
    """Print rows on the executors in a single pass, sending only the row count to the driver."""
    column_header = _SEPARATOR.join(columns)

    def print_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An executor's tasks share a pipe, so long writes can interleave. Lock a file, as pipe locks are not portable.
        lock_path = os.path.join(
            os.environ["SPARK_LOCAL_DIRS"].split(",")[0], "console.lock"
        )
        for chunk in chunks:
            header = f"Batch {batch_id}: a part of {chunk.num_rows} rows\n{column_header}".encode()
            text = b"\n".join([header, *chunk["line"].to_pylist(), b""])
            with open(lock_path, "ab") as lock_file, open(
                sys.stdout.fileno(), "wb", closefd=False
            ) as console:
                os.lockf(lock_file.fileno(), os.F_LOCK, 0)
                console.write(text)
            yield pa.record_batch({"printed": [chunk.num_rows]})

    counts = lines.select(F.col("line").cast("binary")).mapInArrow(
        print_partition, "printed long"
    )
    row_count = counts.agg(F.sum("printed")).first()[0] or 0
    print(f"Batch {batch_id}: {row_count} rows, printed {destination}", flush=True)


def _format_lines(df: DataFrame) -> DataFrame:
    line = F.concat_ws(
        _SEPARATOR,
        *(F.ifnull(F.col(name).cast("string"), F.lit("NULL")) for name in df.columns),
    )
    for line_break, escaped in (("\n", r"\n"), ("\r", r"\r")):
        line = F.replace(line, F.lit(line_break), F.lit(escaped))
    return df.select(line.alias("line"))


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into chunks that can be fetched one shuffle partition at a time.

    Spark's built-in console sink would collect the entire batch on the driver.
    """
    chunks = lines.withColumn(
        "run", F.floor(F.monotonically_increasing_id() / _LINES_PER_CHUNK)
    ).groupBy("run")
    return (
        chunks.agg(F.concat_ws("\n", F.collect_list("line")))
        .sortWithinPartitions("run")
        .drop("run")
    )
