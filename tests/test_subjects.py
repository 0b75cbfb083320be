"""Subjects, incidents and topics, tested on synthetic ticket text with known ground-truth groups."""

from itertools import product
from random import Random

import pytest

from tests.support import MONDAY, create_df, ticket
from ticketloom.functions.times import DAY, MINUTE
from ticketloom.operators.incidents import find_incidents
from ticketloom.plans.texts import shared_incidents
from ticketloom.sources.tables import read_table

# Each family is a tuple of (request type, components, failure modes).
SUBJECT_FAMILIES = [
    (
        "TECHNICAL",
        ["le routeur", "la borne", "le relais"],
        ["perd son signal", "coupe net", "refuse toute liaison"],
    ),
    (
        "TECHNICAL",
        ["la sonde", "le capteur", "la jauge"],
        ["mesure faux", "vide sa pile", "reste muette"],
    ),
    (
        "BILLING",
        ["la facture", "le devis", "un avoir"],
        ["oublie la remise", "arrive tard", "gonfle la taxe"],
    ),
    (
        "BUG",
        ["le menu", "la carte", "un onglet"],
        ["se fige", "devient blanc", "clignote sans cesse"],
    ),
]
FAMILY_BY_SUBJECT = {
    f"{component} {failure}": family
    for family, (_, components, failures) in enumerate(SUBJECT_FAMILIES)
    for component, failure in product(components, failures)
}
CLOSING = "Veuillez agréer nos salutations les plus distinguées"


def report(rng, number, subject, created_at, customer=None):
    text = f"{rng.choice(['', 'Bonjour, ', 'Re : '])}{subject}. {rng.choice(['', CLOSING])} ({number})"
    request_type = SUBJECT_FAMILIES[FAMILY_BY_SUBJECT[subject]][0]
    return ticket(
        number,
        created_at,
        customer_id=f"CUST-{customer or number}",
        request=text,
        request_type=request_type,
    )


@pytest.fixture(scope="module")
def background():
    rng = Random(0)
    return [
        report(rng, n, rng.choice(list(FAMILY_BY_SUBJECT)), MONDAY + 7 * n * MINUTE)
        for n in range(2000)
    ]


def test_detects_multi_customer_burst_but_ignores_single_customer_and_overall_spikes(
    spark, background
):
    rng = Random(1)
    burst = [
        report(rng, 5000 + n, "la carte se fige", MONDAY + 3 * DAY + 4 * n * MINUTE)
        for n in range(30)
    ]
    customer_spike = [
        report(rng, 6000 + n, "le devis arrive tard", MONDAY + n * MINUTE, customer=1)
        for n in range(90)
    ]
    overall_spike = [
        report(rng, 7000 + n, rng.choice(list(FAMILY_BY_SUBJECT)), MONDAY + 5 * DAY)
        for n in range(400)
    ]

    rows = find_incidents(
        create_df(spark, background + burst + burst + customer_spike + overall_spike)
    ).collect()

    assert len({row.incident_id for row in rows}) == 1
    assert {(row.fault, row.n_tickets) for row in rows} == {
        ("la carte se fige", len(rows))
    }
    assert {row["ticket_id"] for row in burst} <= {row.ticket_id for row in rows}
    assert len(rows) <= len(burst) + 3


def append_signature(rng, row):
    company = "".join(rng.choices("bcdfglmnprstaeiou", k=12))
    return row | {
        "request": f"{row['request']}\nBien à vous le service des achats de la société {company}"
    }


def test_detects_burst_despite_long_unique_signatures(spark, background):
    rng = Random(2)
    burst = [
        report(rng, 5000 + n, "la carte se fige", MONDAY + 3 * DAY + 4 * n * MINUTE)
        for n in range(30)
    ]
    rows = find_incidents(
        create_df(spark, background + [append_signature(rng, row) for row in burst])
    ).collect()
    assert {row.fault for row in rows} == {"la carte se fige"}
    assert {row["ticket_id"] for row in burst} <= {row.ticket_id for row in rows}


def test_sample_data_has_incidents(spark, sample_data):
    assert (
        shared_incidents(spark, sample_data).select("incident_id").distinct().count()
        >= 3
    )


@pytest.mark.side_by_side
def test_incidents_last_under_one_day_and_affect_at_least_five_customers(
    spark, any_data
):
    for row in shared_incidents(spark, any_data).collect():
        assert row.ended_at - row.started_at < DAY
        assert 5 <= row.n_customers <= row.n_tickets
