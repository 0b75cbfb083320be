"""Tests for the ML models, covering holdout accuracy and data leakage."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    MONDAY,
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_message,
    ticket,
)
from ticketloom.functions.times import DAY, parse_instant
from ticketloom.learning.forecast import forecast_volume
from ticketloom.learning.labels import suggest_priorities, suggest_types, train
from ticketloom.learning.returns import score_returns
from ticketloom.learning.segments import segment_customers
from ticketloom.model import PRIORITIES, REQUEST_TYPES, TEAMS, TICKET_FIELDS
from ticketloom.operators.customers import count_customer_tickets_by_team
from ticketloom.plans.customers import customer_segments, predict_customer_return
from ticketloom.plans.live import stream_triage_suggestions
from ticketloom.plans.statements import with_shared_relations
from ticketloom.plans.texts import predict_priority, predict_request_type
from ticketloom.plans.workload import forecast_team_volume
from ticketloom.sources.tables import read_table, stream_table
from ticketloom.streaming.triage import Triage

CUTOFF = datetime(2026, 4, 13, tzinfo=UTC)


def filter_before_cutoff(tickets):
    return tickets.where(parse_instant("created_at") < F.lit(CUTOFF))


@pytest.mark.parametrize(
    ("query", "label", "classes", "min_accuracy"),
    [
        (predict_request_type, "request_type", REQUEST_TYPES, 0.85),
        (predict_priority, "priority", PRIORITIES, 0.6),
    ],
)
@pytest.mark.side_by_side
def test_labels_are_predicted_for_every_holdout_ticket(
    spark, any_data, query, label, classes, min_accuracy
):
    predictions = query(spark, any_data)
    holdout_sql = f"""SELECT DISTINCT {", ".join(TICKET_FIELDS)} FROM timed_tickets WHERE request <> ''
        AND (created_time < TIMESTAMP '2026-04-06' AND {label} IN {classes}) IS NOT TRUE"""
    assert_matches_sql(
        predictions.select(*TICKET_FIELDS), any_data, with_shared_relations(holdout_sql)
    )

    pairs = predictions.select(label, predictions.columns[-2]).collect()
    assert all(predicted in classes for _, predicted in pairs)
    is_correct = [
        actual == predicted for actual, predicted in pairs if actual in classes
    ]
    assert len(is_correct) < 1000 or np.mean(is_correct) >= min_accuracy


def test_predictions_are_unaffected_by_missing_classes_and_post_cutoff_labels(spark):
    training_rows = [
        ticket(1, request="écran figé", request_type="BUG", priority="URGENT"),
        ticket(2, request="facture fausse", request_type="BILLING", priority="MEDIUM"),
    ]
    holdout_rows = [
        ticket(i, MONDAY + 2 * DAY, request="x " * 50_000 + "ÉCRAN figé")
        for i in range(3, 9)
    ]
    tickets = create_df(spark, training_rows + holdout_rows)
    types = suggest_types(tickets, MONDAY + DAY).select(
        "predicted_type", "suggested_team"
    )
    assert_same_rows(types, [("BUG", "DevOps_Squad")] * 6)
    priorities = suggest_priorities(tickets, MONDAY + DAY).select(
        "predicted_priority", "suggested_sla_hours"
    )
    assert_same_rows(priorities, [("URGENT", 2)] * 6)


def test_triage_prefers_sender_value_then_repaired_value_then_model_prediction(
    spark, tmp_path
):
    training_rows = [
        ticket(1, request="écran figé", request_type="BUG", priority="URGENT"),
        ticket(2, request="facture fausse", request_type="BILLING", priority="MEDIUM"),
    ]
    train(create_df(spark, training_rows), tmp_path / "models")
    incoming_rows = [
        ticket(3, request="Mon écran est figé", request_type=None, priority="LOW"),
        ticket(4, request="facture fausse", request_type=" general", priority="P1"),
        ticket(5, request="", request_type="OTHER"),
        ticket(6),
        None,
    ]
    for batch in (incoming_rows[:1], incoming_rows[1:]):
        append_parquet_file(
            tmp_path,
            "ticket_messages",
            [make_message(offset, row) for offset, row in enumerate(batch)],
        )
        job = Triage(spark, tmp_path / "job", tmp_path / "models")
        job.catch_up(stream_table(spark, tmp_path, "ticket_messages"))
    assert_same_rows(
        job.read().select(
            "ticket_id",
            "suggested_team",
            "type_source",
            "suggested_sla_hours",
            "priority_source",
        ),
        [
            ("TCK-00000003", "DevOps_Squad", "model", 48, "sender"),
            ("TCK-00000004", "Helpdesk_Tier1", "repair", 24, "model"),
        ],
    )


@pytest.mark.side_by_side
def test_triage_suggests_valid_labels_for_every_eligible_message(spark, any_data):
    suggestions = stream_triage_suggestions(spark, any_data)
    is_valid = F.col("suggested_type").isin(*REQUEST_TYPES) & F.col(
        "suggested_priority"
    ).isin(*PRIORITIES)
    expected_sql = f"""SELECT msg_partition, msg_offset FROM message_facts
        WHERE request <> '' AND (request_type IN {REQUEST_TYPES} AND priority IN {PRIORITIES}) IS NOT TRUE"""
    actual = suggestions.where(is_valid).select("msg_partition", "msg_offset")
    assert_matches_sql(actual, any_data, with_shared_relations(expected_sql))


@pytest.mark.side_by_side
def test_forecast_covers_every_team_and_day_and_beats_flat_baseline(spark, any_data):
    forecast = forecast_team_volume(spark, any_data)
    expected_sql = f"""SELECT support_team, forecast_date,
               count(*) FILTER (created_date BETWEEN DATE '2026-03-16' AND DATE '2026-04-12') / 28 AS flat_rows,
               count(*) FILTER (created_date = forecast_date) AS actual_rows
        FROM (SELECT unnest({list(TEAMS)}) AS support_team, DATE '2026-04-13' + range::INTEGER AS forecast_date
              FROM range(14))
        LEFT JOIN timed_tickets USING (support_team) GROUP BY 1, 2"""
    assert_matches_sql(
        forecast.drop("forecast_rows"), any_data, with_shared_relations(expected_sql)
    )

    predicted, baseline, actual = np.array(
        forecast.select("forecast_rows", "flat_rows", "actual_rows").collect()
    ).T
    assert (predicted >= 0).all()
    assert (
        actual.sum() < 1000
        or abs(predicted - actual).sum() <= 0.5 * abs(baseline - actual).sum()
    )


def test_forecast_does_not_leak_future_data(spark, sample_data):
    tickets = read_table(spark, sample_data, "tickets")
    with_future, without_future = (
        forecast_volume(df, CUTOFF.date())
        for df in (tickets, filter_before_cutoff(tickets))
    )
    assert_same_rows(
        with_future.drop("actual_rows"), without_future.drop("actual_rows")
    )


def test_forecast_does_not_pad_short_history_with_empty_weeks(spark):
    forecast = forecast_volume(
        create_df(spark, [ticket()] * 4), date(2026, 3, 9), days=2
    ).where("forecast_rows > 0")
    assert_same_rows(
        forecast.select("forecast_date", "forecast_rows"), [(date(2026, 3, 9), 4.0)]
    )


@pytest.mark.side_by_side
def test_return_scores_rank_returning_customers_higher(spark, any_data):
    scored = predict_customer_return(spark, any_data)
    expected_sql = """SELECT customer_id, count(*) FILTER (created_date < DATE '2026-04-13') AS n_before,
               bool_or(created_date BETWEEN DATE '2026-04-13' AND DATE '2026-04-26') AS came_back
        FROM timed_tickets WHERE customer_id IS NOT NULL GROUP BY 1 HAVING n_before > 0"""
    assert_matches_sql(
        scored.drop("return_score"), any_data, with_shared_relations(expected_sql)
    )

    rows = scored.collect()
    assert all(0 <= row.return_score <= 1 for row in rows)
    pos_scores, neg_scores = (
        [row.return_score for row in rows if row.came_back == label]
        for label in (True, False)
    )
    assert (
        len(rows) < 500
        or (1 + np.sign(np.subtract.outer(pos_scores, neg_scores)).mean()) / 2 >= 0.8
    )


def test_return_scores_do_not_leak_future_data(spark, sample_data):
    tickets = read_table(spark, sample_data, "tickets")
    with_future, without_future = (
        score_returns(df, CUTOFF)
        for df in (tickets, filter_before_cutoff(tickets).repartition(3))
    )
    assert_same_rows(with_future.drop("came_back"), without_future.drop("came_back"))


def test_segments_are_compact_and_report_distance_to_centroid(spark, sample_data):
    counts = count_customer_tickets_by_team(
        read_table(spark, sample_data, "tickets")
    ).where("n_rows >= 5")
    segmented = (
        customer_segments(spark, sample_data)
        .join(counts, ["customer_id", "n_rows"])
        .toPandas()
    )
    assert len(segmented) == counts.count()
    assert set(segmented.segment_id) == {0, 1, 2, 3}

    team_shares = segmented[list(TEAMS)].div(segmented.n_rows, axis=0)
    distances = np.linalg.norm(
        team_shares - team_shares.groupby(segmented.segment_id).transform("mean"),
        axis=1,
    )
    assert np.allclose(segmented.centre_distance, distances, atol=1e-9)
    assert (distances**2).sum() <= 0.5 * (
        (team_shares - team_shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("customers", [0, 1, 6])
@pytest.mark.side_by_side
def test_identical_features_get_same_segment_on_small_inputs(spark, customers):
    tickets = create_df(
        spark, [ticket(customer_id=f"CUST-{i}") for i in range(customers)] * 5
    )
    assert_same_rows(
        segment_customers(tickets).select("segment_id", "centre_distance"),
        [(0, 0.0)] * customers,
    )
