"""Physical plan properties that determine how the queries scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import timedelta, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    MONDAY,
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_rows,
    ticket,
)
from ticketloom.functions.times import DAY, HOUR
from ticketloom.jobs.loading import apply_corrections
from ticketloom.jobs.replay import filter_by_offset_ranges, resolve_offset_ranges
from ticketloom.operators.customers import (
    build_customer_profiles,
    transitions,
    weekly_repeats,
)
from ticketloom.operators.enrichment import filter_created_between
from ticketloom.operators.joins import join_skewed, split_by_presence
from ticketloom.plans.catalog import discover_queries
from ticketloom.plans.statements import load_statements
from ticketloom.session import unless_configured
from ticketloom.sources.tables import read_table
from ticketloom.streaming.event_time import filter_timely_messages

QUERIES = discover_queries()


def get_final_plan(df):
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["decode_messages", "enrich_tickets", "sla_deadlines", "sla_business_deadlines"],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, awkward_data, name):
    assert not re.search(
        "Exchange|Python", get_final_plan(QUERIES[name](spark, awkward_data))
    )


def test_filters_parse_payloads_and_timestamps_once(spark, awkward_data):
    plan = get_final_plan(
        filter_timely_messages(read_table(spark, awkward_data, "ticket_messages"))
    )
    assert (plan.count("from_json("), plan.count("RLIKE(")) == (1, 1)


def test_ticket_counts_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, awkward_data
):
    plan = get_final_plan(QUERIES["ticket_counts"](spark, awkward_data))
    assert (
        "ReadSchema: struct<ticket_id:string,request_type:string,priority:string>"
        in plan
    )
    assert (plan.count("partial_count"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("zone_hours", [-18, 0, 18])
def test_time_range_filter_is_pushed_down_and_inclusive_in_any_timezone(
    spark, tmp_path, zone_hours
):
    start = MONDAY
    end = MONDAY + DAY
    microsecond = timedelta(microseconds=1)
    timestamps = [
        ts.astimezone(timezone(zone_hours * HOUR))
        for ts in (start - microsecond, start, end, end + microsecond)
    ]
    append_parquet_file(
        tmp_path,
        "tickets",
        [ticket(number, ts) for number, ts in enumerate(timestamps)],
    )
    filtered_df = filter_created_between(
        read_table(spark, tmp_path, "tickets"), start, end
    ).select("ticket_id")
    assert_same_rows(filtered_df, [("TCK-00000001",), ("TCK-00000002",)])
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at", get_final_plan(filtered_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "out_of_order_report",
        "topic_offset_gaps",
        "sla_peak_load",
        "team_transitions",
        "repeat_contacts",
    ],
)
def test_chunked_queries_scan_source_table_once(spark, awkward_data, monkeypatch, name):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_final_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with unless_configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_final_plan(QUERIES[name](spark, awkward_data)))
    assert sum(plan.count(awkward_data) for plan in plans) == 1


@pytest.mark.parametrize(
    "name", ["top_customers_per_team", "top_request_patterns", "trending_request_terms"]
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, awkward_data, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(QUERIES[name](spark, awkward_data))
    )


@pytest.mark.parametrize(
    "name",
    [
        "route_by_rule_table",
        "merge_ticket_files",
        "customer_concentration",
        "ticket_threads",
        "team_due_queue",
    ],
)
@pytest.mark.side_by_side
def test_results_match_sql_with_auto_broadcast_and_coalescing_disabled(
    spark, awkward_data, name
):
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with unless_configured(spark, large_data_conf):
        assert_matches_sql(
            QUERIES[name](spark, awkward_data), awkward_data, load_statements()[name]
        )


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(spark):
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(150_000))
    )
    lookup_df = df.groupBy("key").count()
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with unless_configured(spark, large_data_conf):
        assert "skew=true" not in get_final_plan(
            df.join(lookup_df, "key").agg(F.sum("id"), F.sum("count"))
        )
        assert "skew=true" in get_final_plan(
            join_skewed(df, lookup_df, ["key"]).agg(F.sum("id"), F.sum("count"))
        )


def test_skew_join_is_null_safe_and_rejects_mismatched_key_types(spark):
    df = spark.createDataFrame([(1,), (None,)], "key int")
    assert_same_rows(join_skewed(df, df, ["key"]), df)
    with pytest.raises(TypeError, match="same types"):
        join_skewed(df, spark.range(2).toDF("key"), ["key"])


def test_merge_does_not_shuffle_tickets_without_corrections(spark, tmp_path):
    append_parquet_file(tmp_path, "tickets", map(ticket, range(5000)))
    tickets = read_table(spark, tmp_path, "tickets")
    content = F.struct(
        "request", "request_type", F.lit("HIGH").alias("priority")
    ).alias("content")
    corrections = tickets.filter("ticket_id < 'TCK-00000005'").select(
        "ticket_id", "customer_id", "created_at", content
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: apply_corrections(tickets, corrections).collect()
        )
        < 100
    )


def test_profile_shuffle_size_scales_with_customers_not_contacts(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "tickets",
        (
            ticket(n, MONDAY + n * HOUR, customer_id=f"CUST-{n % 20}")
            for n in range(5000)
        ),
    )
    assert (
        0
        < count_shuffled_rows(
            spark,
            lambda: build_customer_profiles(
                read_table(spark, tmp_path, "tickets")
            ).collect(),
        )
        < 200
    )


@pytest.mark.parametrize("busy_rows", [0, 12])
def test_profiles_are_independent_of_hot_key_threshold(spark, awkward_data, busy_rows):
    result = build_customer_profiles(
        read_table(spark, awkward_data, "tickets"), busy_rows
    )
    assert_matches_sql(result, awkward_data, load_statements()["customer_profiles"])


@pytest.mark.parametrize("report", [weekly_repeats, transitions])
def test_contacts_are_linked_in_one_shuffle(spark, tmp_path, report):
    append_parquet_file(
        tmp_path,
        "tickets",
        (
            ticket(n, MONDAY + n * HOUR, customer_id=f"CUST-{n % 20}")
            for n in range(5000)
        ),
    )
    assert (
        5000
        <= count_shuffled_rows(
            spark, lambda: report(read_table(spark, tmp_path, "tickets")).collect()
        )
        < 6000
    )


@pytest.mark.parametrize("busy_rows", [0, 12])
@pytest.mark.parametrize(
    ("name", "report"),
    [("repeat_contacts", weekly_repeats), ("team_transitions", transitions)],
)
def test_contact_linking_is_independent_of_hot_key_threshold(
    spark, awkward_data, name, report, busy_rows
):
    result = report(read_table(spark, awkward_data, "tickets"), busy_rows=busy_rows)
    assert_matches_sql(result, awkward_data, load_statements()[name])


def test_replay_pushes_down_both_time_bounds_to_payload_scan(spark, awkward_data):
    messages = read_table(spark, awkward_data, "ticket_messages")
    ranges = resolve_offset_ranges(messages, MONDAY + 35 * DAY, MONDAY + 42 * DAY)
    with unless_configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = [
            line
            for line in get_final_plan(
                filter_by_offset_ranges(messages, ranges)
            ).splitlines()
            if "msg_value:" in line
        ]
    assert re.search(
        r"GreaterThanOrEqual\(msg_timestamp.*LessThanOrEqual\(msg_timestamp", scan
    )


def test_split_by_presence_preserves_all_rows_with_few_false_positives(spark):
    df = spark.range(100_000).select(F.nullif("id", F.lit(7)).alias("slot"))
    lookup_df = df.filter("slot IS NULL OR slot % 100 = 0")
    candidates_df, unmatched_df = split_by_presence(df, lookup_df, "slot")
    assert lookup_df.exceptAll(candidates_df).isEmpty()
    assert 1001 <= candidates_df.count() == 100_000 - unmatched_df.count() < 1100
