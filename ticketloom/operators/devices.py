"""Validation, time series aggregation, outlier detection and fault reports for device readings and logs.

A *series* is one quantity measured by one device. Events may be heavily skewed toward a single device, so no
series is ever sorted as a whole.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import first_match
from ticketloom.functions.times import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    period_number,
    period_start,
    shift_timestamp,
    utc_date,
)
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import with_previous
from ticketloom.workspace import materialize_partitions

SERIES_KEYS = ("device_id", "quantity")
LOG_LEVELS = ("INFO", "WARN", "ERROR")
# The event payload. Records that match on all these columns are duplicates, regardless of ID and arrival time.
CLEAN_EVENT_SCHEMA = (
    "device_id bigint, event_time timestamp, event_kind string, quantity string, unit string, raw_value double, "
    "log_level string, log_text string, value double"
)
_CLEAN_FIELDS = tuple(column.split()[0] for column in CLEAN_EVENT_SCHEMA.split(", "))

# The aggregate function that merges partial results for each reading statistic.
_MERGE_AGGREGATES = {
    "n_readings": F.sum,
    "min_value": F.min,
    "max_value": F.max,
    "sum_value": F.sum,
    "last": F.max,
}


def is_reading() -> Column:
    """Return whether an event is a measurement."""
    return F.col("event_kind").eqNullSafe("reading")


def is_error() -> Column:
    """Return whether an event is an ERROR-level log entry."""
    return F.col("event_kind").eqNullSafe("log") & F.col("log_level").eqNullSafe(
        "ERROR"
    )


def validate_events(events: DataFrame, units: DataFrame) -> DataFrame:
    """Add `reject_reason` (null for valid events) and each reading's `value` converted to the standard unit.

    Supports batch and streaming input. Kinds, quantities, units and levels must match exactly. A unit's valid range
    includes both bounds.
    """
    is_log = F.col("event_kind").eqNullSafe("log")
    in_range = F.col("raw_value").between(F.col("lowest_raw"), F.col("highest_raw"))
    reject_rules = {
        "missing_device": F.col("device_id").isNull(),
        "missing_time": F.col("event_time").isNull(),
        "unknown_kind": ~(is_reading() | is_log),
        "unknown_unit": is_reading() & F.col("unit_factor").isNull(),
        "implausible_value": is_reading() & ~in_range.eqNullSafe(True),
        "unknown_level": is_log
        & ~F.col("log_level").isin(*LOG_LEVELS).eqNullSafe(True),
    }
    value = F.when(
        is_reading(), F.col("raw_value") * F.col("unit_factor") + F.col("unit_shift")
    )
    return join_skewed(events, units.distinct(), ["quantity", "unit"], "left").select(
        *events.columns,
        value.alias("value"),
        first_match(reject_rules).alias("reject_reason"),
    )


def select_valid_events(validated_events: DataFrame) -> DataFrame:
    """Project valid events to `CLEAN_EVENT_SCHEMA`, so that duplicates become identical rows."""
    return validated_events.filter(F.col("reject_reason").isNull()).select(
        *_CLEAN_FIELDS
    )


def compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and mean of readings per series and UTC hour."""
    return readings.groupBy(
        *SERIES_KEYS, period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def resample(
    readings: DataFrame, step: timedelta = 10 * MINUTE, max_gap: timedelta = HOUR
) -> DataFrame:
    """Resample each series at multiples of `step`, interpolating linearly across gaps of at most `max_gap`.

    Readings with the same timestamp are averaged into one point. A point exactly on the grid keeps its value and
    uses its own timestamp as both `before_time` and `after_time`.
    """
    points = readings.groupBy(*SERIES_KEYS, "event_time").agg(
        F.avg("value").alias("value")
    )
    lagged = with_previous(
        points, SERIES_KEYS, ["event_time"], period_number("event_time", 6 * HOUR)
    )
    time = F.col("event_time")
    value = F.col("value")
    previous = F.col("previous")
    gap = micros_between(previous.event_time, time)

    # Each point emits the grid times in (previous time, own time]. With no previous point within `max_gap`,
    # it emits only its own time, and only if that is on the grid.
    lower_bound = F.when(gap <= micros(max_gap), previous.event_time).otherwise(
        shift_timestamp(time, -timedelta(microseconds=1))
    )
    first = period_number(lower_bound, step) + 1
    last = period_number(time, step)
    grid_time = F.timestamp_micros(F.col("step_no") * micros(step))
    interpolated = (
        previous.value
        + (value - previous.value)
        * micros_between(previous.event_time, grid_time)
        / gap
    )
    return lagged.withColumn(
        "step_no", F.explode(F.when(first <= last, F.sequence(first, last)))
    ).select(
        *SERIES_KEYS,
        grid_time.alias("grid_time"),
        F.when(grid_time == time, value).otherwise(interpolated).alias("grid_value"),
        F.when(grid_time == time, time)
        .otherwise(previous.event_time)
        .alias("before_time"),
        time.alias("after_time"),
    )


def find_outlier_hours(
    readings: DataFrame,
    min_baseline: int = 20,
    min_sd: float = 1e-6,
    max_score: float = 4,
) -> DataFrame:
    """Find the hours in which a series is over `max_score` standard deviations from its previous UTC day's mean."""
    dated_readings = readings.withColumn("day", utc_date("event_time"))
    baselines = (
        dated_readings.groupBy(*SERIES_KEYS, F.date_add("day", 1).alias("day"))
        .agg(
            F.count("*").alias("size"),
            F.avg("value").alias("baseline_mean"),
            F.stddev("value").alias("baseline_sd"),
        )
        .filter((F.col("size") >= min_baseline) & (F.col("baseline_sd") > min_sd))
    )
    abs_z_score = F.abs(F.col("value") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (
        join_skewed(dated_readings, baselines, [*SERIES_KEYS, "day"])
        .groupBy(*SERIES_KEYS, period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(abs_z_score > max_score).alias("n_outliers"),
            F.min(F.when(abs_z_score > max_score, F.col("event_time"))).alias(
                "first_outlier"
            ),
            F.max(abs_z_score).alias("peak_score"),
            *(F.max(name).alias(name) for name in ("baseline_mean", "baseline_sd")),
        )
        .filter(F.col("n_outliers") > 0)
    )


def filter_events_near_faults(
    events: DataFrame, faults: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Return the events that `build_fault_context` needs for `faults` (`device_id`, `fault_time`).

    Keeps a device's events in the time bucket of each of its faults and in the preceding bucket. Duplicates in
    `events` are preserved, and none are introduced.
    """
    fault_bucket = period_number("fault_time", lookback)
    buckets = faults.select(
        "device_id", F.explode(F.array(fault_bucket - 1, fault_bucket)).alias("block")
    ).distinct()
    bucketed_events = events.withColumn("block", period_number("event_time", lookback))
    return join_skewed(
        bucketed_events, buckets, ["device_id", "block"], "left_semi"
    ).drop("block")


def build_fault_context(events: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Summarize a device's readings per quantity over the `lookback` window ending at each of its error timestamps.

    Time is split into buckets of length `lookback`, so each window spans the end of one bucket and the start of the
    next. Running aggregates from both ends of each bucket cover the two parts without joining faults to individual
    readings. `events` is scanned once, aggregated per timestamp and materialized in the shared directory.
    """
    fault_keys = ["device_id", "fault_time"]
    timestamp_stats = materialize_partitions(
        events.filter(is_reading() | is_error())
        .withColumn("quantity", F.when(is_reading(), F.col("quantity")))
        .groupBy("event_kind", *SERIES_KEYS, "event_time")
        .agg(
            F.count("*").alias("n_events"),
            *(
                _MERGE_AGGREGATES[name]("value").alias(name)
                for name in ("min_value", "max_value", "sum_value")
            ),
        ),
        "event_kind",
        "instants",
    )
    faults = (
        timestamp_stats.read(["log"])
        .select("device_id", "event_time", "n_events")
        .toDF(*fault_keys, "n_errors")
    )
    points = (
        timestamp_stats.read(["reading"])
        .withColumnRenamed("n_events", "n_readings")
        .withColumns(
            {
                "block": period_number("event_time", lookback),
                "last": F.struct("event_time", "max_value"),
            }
        )
    )

    def get_running_stats_at(time: Column, order: Column) -> DataFrame:
        probes = faults.withColumns(
            {"event_time": time, "block": period_number(time, lookback)}
        )
        series_probes = join_skewed(
            probes,
            points.select(*SERIES_KEYS, "block").distinct(),
            ["device_id", "block"],
        )
        running_window = Window.partitionBy(*SERIES_KEYS, "block").orderBy(order)
        running_stats = (
            agg_fn(name).over(running_window).alias(name)
            for name, agg_fn in _MERGE_AGGREGATES.items()
        )
        return (
            points.unionByName(series_probes, allowMissingColumns=True)
            .select(*fault_keys, "quantity", *running_stats)
            .dropna(subset=["fault_time", "n_readings"])
        )

    context = (
        get_running_stats_at(F.col("fault_time"), F.asc("event_time"))
        .unionByName(
            get_running_stats_at(
                shift_timestamp("fault_time", -lookback), F.desc("event_time")
            )
        )
        .groupBy(*fault_keys, "quantity")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()))
    )
    return faults.join(context, fault_keys, "left").select(
        *fault_keys,
        "quantity",
        "n_errors",
        F.zeroifnull("n_readings").alias("n_readings"),
        "min_value",
        "max_value",
        (F.col("sum_value") / F.col("n_readings")).alias("mean_value"),
        F.col("last.event_time").alias("last_time"),
        F.col("last.max_value").alias("last_value"),
    )
