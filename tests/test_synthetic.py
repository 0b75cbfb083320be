"""Synthetic ticket generation."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.support import MONDAY, assert_same_rows, collect_sorted_rows
from ticketloom import validate
from ticketloom.operators.quality import audit_ticket_ids
from ticketloom.plans.ingest import generate_tickets
from ticketloom.session import unless_configured
from ticketloom.sources.synthetic import ID_SPACE, built_in_samples, generate_batch
from ticketloom.sources.tables import read_table


def assert_uniform(values, n_categories):
    counts = Counter(values)
    expected = counts.total() / n_categories
    assert len(counts) == n_categories
    assert all(abs(count - expected) <= 5 * expected**0.5 for count in counts.values())


def test_tickets_are_valid_well_formed_and_uniformly_distributed(spark, sample_data):
    rows = validate(generate_tickets(spark, sample_data)).collect()
    samples = read_table(spark, sample_data, "request_samples").select(
        "request_type", "request"
    )

    assert len(rows) == read_table(spark, sample_data, "tickets").count()
    for row in rows:
        assert row.reject_reason is None
        assert re.fullmatch("TCK-[0-9A-F]{8}", row.ticket_id)
        assert re.fullmatch("CUST-[1-9][0-9]{3}", row.customer_id)
        assert row.created_at.endswith("+00:00")
    assert {(row.request_type, row.request) for row in rows} == set(
        collect_sorted_rows(samples)
    )
    assert_uniform([(row.request_type, row.priority) for row in rows], 20)
    assert_uniform(
        [(row.request_type, row.priority, row.customer_id[:6]) for row in rows], 180
    )


def test_ids_are_unique_at_scale_where_random_ids_would_collide(spark):
    assert (
        audit_ticket_ids(generate_batch(built_in_samples(spark), 1_000_000, 7, MONDAY))
        .first()
        .n_distinct_ids
        == 1_000_000
    )


def test_seeded_generation_is_deterministic_across_partition_counts(spark):
    def generate_rows(seed, partitions):
        with unless_configured(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(partitions)}
        ):
            return collect_sorted_rows(
                generate_batch(built_in_samples(spark), 200, seed, MONDAY)
            )

    assert generate_rows(1, partitions=1) == generate_rows(1, partitions=7)
    assert not set(generate_rows(1, partitions=1)) & set(
        generate_rows(-(2**40), partitions=1)
    )


def test_timestamps_increment_by_step_from_start_time(spark):
    step = timedelta(milliseconds=1500)
    rows = generate_batch(built_in_samples(spark), 3, 0, MONDAY, step).collect()
    assert sorted(datetime.fromisoformat(row.created_at) for row in rows) == [
        MONDAY + n * step for n in range(3)
    ]


def test_samples_only_known_request_types_with_non_empty_text(spark, awkward_data):
    sampled_df = (
        generate_tickets(spark, awkward_data)
        .select("request_type", "request")
        .distinct()
    )
    assert_same_rows(
        sampled_df, [("BUG", "Écran figé"), ("BUG", "Total faux"), ("BILLING", " ")]
    )


def test_generating_zero_tickets_does_not_require_samples(spark, empty_data):
    assert generate_tickets(spark, empty_data).isEmpty()


def test_generate_batch_rejects_oversized_batch_and_empty_samples(spark):
    with pytest.raises(ValueError, match="unique ids"):
        generate_batch(built_in_samples(spark), ID_SPACE + 1, 0, MONDAY)
    with pytest.raises(ValueError, match="No sample"):
        generate_batch(built_in_samples(spark).limit(0), 1, 0, MONDAY)
