"""Default micro-batch size limits, applied when the caller does not set one.

Without a limit, Spark processes the entire backlog as a single batch. That batch must fit in executor cache
and shuffle storage, and a late failure loses all progress.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Maximum Kafka messages per task, so a hot partition's backlog is split across tasks.
MESSAGES_PER_TASK = 1_000_000
_BYTES_PER_TASK = 128 << 20

_TASKS_PER_CORE = 4
# An autoscaling cluster may have very few cores when a job starts.
_MIN_TASKS = 256

Options = Mapping[str, str | int]


def with_file_limit(spark: SparkSession, options: Options) -> Options:
    """Return file source options with a default `maxBytesPerTrigger` unless a file or byte limit is set."""
    if _has_any_option(options, "maxFilesPerTrigger", "maxBytesPerTrigger"):
        return options
    return {**options, "maxBytesPerTrigger": _tasks_per_batch(spark) * _BYTES_PER_TASK}


def with_message_limit(spark: SparkSession, options: Options) -> Options:
    """Return Kafka source options with a default `maxOffsetsPerTrigger` unless it is already set."""
    if _has_any_option(options, "maxOffsetsPerTrigger"):
        return options
    return {
        **options,
        "maxOffsetsPerTrigger": _tasks_per_batch(spark) * MESSAGES_PER_TASK,
    }


def _has_any_option(options: Options, *keys: str) -> bool:
    return any(option.lower() == key.lower() for option in options for key in keys)


def _tasks_per_batch(spark: SparkSession) -> int:
    return max(_MIN_TASKS, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
