"""Test helpers for building input data, comparing results and collecting Spark stage metrics."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.tables import SCHEMAS

MONDAY = datetime(2026, 3, 2, 9, tzinfo=UTC)

LOCAL_SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    # Generated code runs for only milliseconds in tests, so full JIT optimisation costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    # Intentionally far from UTC: results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

UNITS = [
    dict(
        quantity="temperature",
        unit="°C",
        unit_factor=1.0,
        unit_shift=273.0,
        lowest_raw=-40.0,
        highest_raw=120.0,
    ),
    dict(
        quantity="temperature",
        unit="K",
        unit_factor=1.0,
        unit_shift=0.0,
        lowest_raw=0.0,
        highest_raw=400.0,
    ),
    dict(
        quantity="pressure",
        unit="bar",
        unit_factor=100.0,
        unit_shift=0.0,
        lowest_raw=0.0,
        highest_raw=120.0,
    ),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def ticket(number: int = 1, at: datetime = MONDAY, **fields: object) -> dict:
    """Build a valid ticket, with `fields` overriding the defaults."""
    return {
        "ticket_id": f"TCK-{number:08X}",
        "customer_id": "CUST-1000",
        "created_at": at.isoformat(),
        "request": "Le badge ne répond plus.",
        "request_type": "TECHNICAL",
        "priority": "LOW",
        **fields,
    }


def make_message(
    offset: int,
    payload: dict | bytes | None,
    arrival_time: datetime = MONDAY,
    **fields: object,
) -> dict:
    """Build a message in partition 0, keyed by ticket ID, with `fields` overriding the defaults."""
    is_ticket = isinstance(payload, dict)
    return {
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": arrival_time,
        "msg_key": (
            payload["ticket_id"].encode()
            if is_ticket and payload.get("ticket_id")
            else None
        ),
        "msg_value": json.dumps(payload).encode() if is_ticket else payload,
        **fields,
    }


def make_device_reading(
    value: float | None, at: datetime = MONDAY, **fields: object
) -> dict:
    """Build a temperature reading in °C from device 1, with `fields` overriding the defaults."""
    base_event = {
        "record_id": 0,
        "received_at": at,
        "device_id": 1,
        "event_time": at,
        "event_kind": "reading",
    }
    return {
        **base_event,
        "quantity": "temperature",
        "unit": "°C",
        "raw_value": value,
        **fields,
    }


def make_device_log(level: str, at: datetime = MONDAY, **fields: object) -> dict:
    """Build a log event from device 1, with `fields` overriding the defaults."""
    return make_device_reading(
        None, at, event_kind="log", quantity=None, unit=None, log_level=level, **fields
    )


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in columns]),
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "tickets"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows), SCHEMAS[table_name])


def append_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table in `data_dir`."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def run_sql(data_dir: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, sorted by their non-float values."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, abs_tol=1e-12) if both_floats else left == right
        )

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: Path | str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert result.columns == columns, (result.columns, columns)
    assert_same_rows(result, rows)


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the status store entries for the stages it executed."""
    sc = spark.sparkContext
    sc.addJobTag(tag := uuid4().hex)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {}
    for job_id in tracker.getJobIdsForTag(tag):
        executed_stages = {}
        for stage_id in tracker.getJobInfo(job_id).get().stageIds():
            # Spark evicts skipped stages first when the status store is full. All executed stages must still be present.
            with suppress(Py4JJavaError):
                if (
                    attempt := store.lastStageAttempt(stage_id)
                ).status().name() != "SKIPPED":
                    executed_stages[stage_id] = attempt
        assert len(executed_stages) >= store.job(job_id).numCompletedStages()
        stages |= executed_stages
    return list(stages.values())


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its stages."""
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of rows its stages read from files."""
    return sum(stage.inputRecords() for stage in capture_stages(spark, action))


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each data file under `directory` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
