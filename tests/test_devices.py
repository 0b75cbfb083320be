"""Tests for device readings and logs. Expected results are hand-computed and the corrupted events are synthetic."""

from datetime import timedelta

import pytest

from tests.support import (
    MONDAY,
    UNITS,
    append_parquet_file,
    assert_same_rows,
    get_data_file_mtimes,
    make_device_log,
    make_device_reading,
    create_df,
    count_input_rows,
)
from ticketloom.functions.times import DAY, HOUR, MINUTE
from ticketloom.operators.devices import (
    select_valid_events,
    build_fault_context,
    resample,
    validate_events,
)
from ticketloom.sources.tables import read_table, stream_table, table_path
from ticketloom.streaming.devices import DeviceAnomalies, DeviceFaults

MICROSECOND = timedelta(microseconds=1)


def run_screen_events(spark, events):
    return validate_events(
        create_df(spark, events, "sensor_events"),
        create_df(spark, UNITS, "sensor_units"),
    )


def make_kelvin_reading(value, event_time, **fields):
    return make_device_reading(value, event_time, unit="K", **fields)


def minute(offset):
    return (MONDAY + offset * MINUTE).replace(tzinfo=None)


def test_validation_reports_first_reject_reason_and_converts_units(spark):
    cases = [
        (make_device_reading(-40.0), None),
        (make_device_reading(120.0), None),
        (make_device_log("WARN"), None),
        (make_device_reading(None, device_id=None), "missing_device"),
        (make_device_reading(1.0, event_time=None), "missing_time"),
        (make_device_reading(1.0, event_kind="Reading"), "unknown_kind"),
        (make_device_reading(1.0, unit="bar"), "unknown_unit"),
        *(
            (make_device_reading(value), "implausible_value")
            for value in (120.01, None, float("nan"))
        ),
        (make_device_log(None), "unknown_level"),
    ]
    result = run_screen_events(
        spark, [event | {"record_id": i} for i, (event, _) in enumerate(cases)]
    )
    assert_same_rows(
        result.select("record_id", "reject_reason"),
        enumerate(reason for _, reason in cases),
    )
    assert {row.value for row in select_valid_events(result).collect()} == {
        233.0,
        393.0,
        None,
    }


def test_resample_interpolates_gaps_up_to_one_hour_and_keeps_isolated_grid_points(
    spark,
):
    points = [(5, 0.0), (5, 20.0), (65, 70.0), (130, 1.0), (131, 2.0)]
    events = [
        make_kelvin_reading(value, MONDAY + offset * MINUTE) for offset, value in points
    ]
    events += [make_kelvin_reading(9.0, MONDAY + 191 * MINUTE + MICROSECOND)]
    interpolated = [
        (minute(offset), offset + 5.0, minute(5), minute(65))
        for offset in range(10, 61, 10)
    ]
    assert_same_rows(
        resample(select_valid_events(run_screen_events(spark, events))).drop(
            "device_id", "quantity"
        ),
        [*interpolated, (minute(130), 1.0, minute(130), minute(130))],
    )


def test_fault_context_lookback_window_includes_both_bounds(spark):
    ts = MONDAY + 20 * MINUTE
    readings = [
        (ts - HOUR - MICROSECOND, 99.0),
        (ts - HOUR, 1.0),
        (MONDAY, 9.0),
        (ts, 2.0),
        (ts, 4.0),
        (ts + MICROSECOND, 99.0),
    ]
    logs = [
        make_device_log("ERROR", ts),
        make_device_log("ERROR", ts, log_text="encore"),
        make_device_log("WARN", ts),
    ]
    events = [
        *(make_kelvin_reading(value, time) for time, value in readings),
        *logs,
        make_device_log("ERROR", ts, device_id=2),
    ]
    assert_same_rows(
        build_fault_context(select_valid_events(run_screen_events(spark, events))),
        [
            (1, minute(20), "temperature", 2, 4, 1.0, 9.0, 4.0, minute(20), 4.0),
            (2, minute(20), None, 1, 0, None, None, None, None, None),
        ],
    )


def test_fault_batch_scans_stored_events_once_and_leaves_no_temp_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "ticketloom.workspace.shared_folder", lambda spark: str(tmp_path / "shared")
    )
    readings = [
        make_kelvin_reading(1.0, MONDAY + offset * MINUTE, device_id=i)
        for offset in range(500)
        for i in range(20)
    ]
    append_parquet_file(
        tmp_path,
        "sensor_events",
        [*readings, make_device_log("ERROR", MONDAY + 90 * MINUTE)],
    )
    batch = validate_events(
        read_table(spark, tmp_path, "sensor_events"),
        create_df(spark, UNITS, "sensor_units"),
    )
    job = DeviceFaults(spark, tmp_path / "job", period=DAY)
    # Expect one scan of the batch and one scan of the stored events.
    assert (
        2 * len(readings)
        <= count_input_rows(spark, lambda: job.store(batch, 0))
        < 2.1 * len(readings)
    )
    assert count_input_rows(spark, lambda: job.store(batch, 0)) == 0
    assert_same_rows(
        job.read(),
        [(1, minute(90), "temperature", 1, 61, 1.0, 1.0, 1.0, minute(90), 1.0)],
    )
    assert not get_data_file_mtimes(tmp_path / "shared")


def test_faults_join_readings_across_batches_despite_nulls_and_duplicates(
    spark, tmp_path
):
    def run_batch(*events):
        append_parquet_file(tmp_path, "sensor_events", events)
        job = DeviceFaults(
            spark, tmp_path / "job", table_path(tmp_path, "sensor_units")
        )
        report = job.catch_up(stream_table(spark, tmp_path, "sensor_events")).read()
        return report.select(
            "device_id",
            "fault_time",
            "quantity",
            "n_errors",
            "n_readings",
            "last_value",
        )

    append_parquet_file(tmp_path, "sensor_units", UNITS)
    error = make_device_log("ERROR")
    reading = make_kelvin_reading(2.0, MONDAY)
    invalid_events = [
        error | {"device_id": None},
        error | {"event_time": None},
        reading | {"quantity": None},
    ]
    assert run_batch(reading, *invalid_events).isEmpty()

    errors = [error, error, error | {"quantity": "pressure"}, error | {"device_id": 2}]
    unmatched_fault = (2, minute(0), None, 1, 0, None)
    assert_same_rows(
        run_batch(*errors), [(1, minute(0), "temperature", 2, 1, 2.0), unmatched_fault]
    )

    updated = [(1, minute(0), "temperature", 2, 2, 2.0), unmatched_fault]
    assert_same_rows(
        run_batch(
            make_kelvin_reading(1.0, MONDAY - HOUR),
            make_kelvin_reading(9.0, MONDAY - HOUR - MICROSECOND),
        ),
        updated,
    )
    later_fault = (1, minute(60), "temperature", 1, 1, 2.0)
    assert_same_rows(
        run_batch(make_device_log("ERROR", MONDAY + HOUR)), [*updated, later_fault]
    )


def test_late_readings_raise_and_retract_alerts_and_duplicates_are_ignored(
    spark, tmp_path
):
    def run_batch(*events):
        append_parquet_file(tmp_path, "sensor_events", events)
        job = DeviceAnomalies(
            spark, tmp_path / "job", table_path(tmp_path, "sensor_units")
        )
        return (
            job.catch_up(stream_table(spark, tmp_path, "sensor_events"))
            .read()
            .collect()
        )

    append_parquet_file(tmp_path, "sensor_units", UNITS)
    baseline = [
        make_kelvin_reading(99.0 + 2 * (i % 2), MONDAY - DAY + 30 * i * MINUTE)
        for i in range(20)
    ]
    assert (
        run_batch(
            *baseline[1:],
            baseline[1],
            make_kelvin_reading(105.0, MONDAY + MINUTE),
            make_kelvin_reading(104.0, MONDAY)
        )
        == []
    )
    (alert,) = run_batch(
        baseline[0], baseline[1] | {"record_id": 7, "received_at": MONDAY + 90 * DAY}
    )
    stddev = (20 / 19) ** 0.5
    assert alert[2:6] == (minute(0), 2, 1, minute(1))
    assert alert[6:] == pytest.approx((5 / stddev, 100, stddev))
    assert run_batch(make_kelvin_reading(110.0, MONDAY - DAY)) == []
