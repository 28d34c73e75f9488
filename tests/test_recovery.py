"""Tests that table rebuilds and comparisons avoid unnecessary payload shuffles."""

from random import Random

import pytest

from reckonry.jobs import recovery
from reckonry.operators import entities, events
from tests.builders import event, values
from tests.traffic import measure_shuffle

EVENTS, NOTE_BYTES = 200, 8_000


@pytest.fixture
def bulky(raw_tables):
    """Loan events, one of them delivered twice. Their random notes are made up for the tests."""
    notes = (Random(n).randbytes(NOTE_BYTES // 2).hex() for n in range(EVENTS + 1))
    rows = [
        event(f"L{n % EVENTS}", state={"note": note}) for n, note in enumerate(notes)
    ]
    return raw_tables(lending_events=rows).events("lending")


@pytest.mark.parametrize(
    "first_copies",
    [
        events.loan_event_history,
        lambda df: entities.get_candidate_events(entities.LOAN, df),
    ],
    ids=["history", "state"],
)
def test_unique_loan_events_are_not_shuffled(spark, bulky, first_copies):
    actual = []
    shuffle_metrics = measure_shuffle(
        spark, lambda: actual.extend(first_copies(bulky).collect())
    )
    assert (
        sorted(row.kafka_offset for row in actual)
        == values(bulky, "kafka_offset")[:EVENTS]
    )
    assert shuffle_metrics.size < EVENTS * NOTE_BYTES / 10


def test_compare_tables_does_not_shuffle_payloads(spark, bulky):
    counts_df = recovery.compare_tables(
        bulky, bulky.filter("aggregate_id != 'L0'"), "sequence"
    )
    assert measure_shuffle(spark, counts_df.collect).size < EVENTS * NOTE_BYTES / 10
    assert tuple(counts_df.first()) == (EVENTS + 1, EVENTS - 1, 2, EVENTS + 1)


@pytest.mark.parametrize(
    "one, other",
    [
        (
            "timestamp_ntz'2025-06-01 10:00:00.000001'",
            "timestamp_ntz'2025-06-01 10:00:00'",
        ),
        ("array(timestamp_micros(1))", "array(timestamp_micros(2))"),
        ("string(NULL)", "''"),
        ("array('a', NULL)", "array(NULL, 'a')"),
    ],
)
def test_compare_tables_detects_microsecond_and_null_differences(spark, one, other):
    dfs = [spark.sql(f"SELECT {value} AS value, 5L AS paise") for value in (one, other)]
    assert tuple(recovery.compare_tables(*dfs, "paise").first()) == (1, 1, 2, 5)
    assert tuple(recovery.compare_tables(dfs[0], dfs[0], "paise").first()) == (
        1,
        1,
        0,
        5,
    )
