"""Tests for daily reconciliation publishing, restatements and month-end close."""

import pytest

from reckonry.errors import CheckFailed, ReckonryError
from reckonry.jobs import closing
from reckonry.jobs import finance as jobs
from reckonry.operators import movements
from reckonry.sources.topics import UNITS
from tests.builders import at, day, line, payment, make_roster, sendings, values
from tests.faults import stopped_before_publishing

NOON = at("2025-06-30 06:30")
LIVE_PROBES = [
    {"business_unit": unit, "probed_at": NOON, "last_beat_at": NOON} for unit in UNITS
]


@pytest.fixture
def complete_day() -> dict:
    return sendings(("V1", "2025-06-30", [line("a", "5.00", "2025-06-25")])) | {
        "lending_events": [
            payment("a", 500, "2025-06-25"),
            payment("b", 700, "2025-06-23"),
        ],
        "heartbeat_probes": LIVE_PROBES,
    }


def test_day_is_final_only_after_all_files_arrive(
    lake, raw_tables, complete_day, caplog
):
    def run_and_get_final_flags(**overrides) -> list[tuple]:
        jobs.run_nightly_build(
            lake, raw_tables(**complete_day | overrides), "2025-06-30"
        )
        return values(lake["reconciliation_daily"].read(), "is_final")

    assert (
        run_and_get_final_flags(partner_roster=make_roster("V1", "LATE-ONE"))
        == [False] * 3
    )
    assert "LATE-ONE" in caplog.text
    assert run_and_get_final_flags() == [True] * 3


def test_break_stays_open_beyond_lookback_window(lake, raw_tables, complete_day):
    raw = raw_tables(**complete_day)
    for run_date in ("2025-06-30", "2025-07-02"):
        jobs.run_nightly_build(lake, raw, run_date)
    actual = values(
        lake["reconciliation_breaks"].read(), "payment_ref", "owner", "age_days"
    )
    assert actual == [("b", "vendor-ops:V1", 9)]


def test_balance_check_persists_all_unbalanced_groups(spark, lake, raw_tables):
    dates = [day(f"2025-05-{n:02d}") for n in range(1, 31)]
    payments = [payment(f"p{date}", 100, str(date)) for date in dates]
    books = jobs.Books.from_raw(raw_tables(lending_events=payments))
    empty_results = books.items.selectExpr("*", "'TIMING' AS result").filter("false")
    with pytest.raises(CheckFailed, match="30 findings") as exc_info:
        jobs.validate_balance(books, empty_results, dates, lake)
    assert exc_info.value.path.startswith(lake.root)
    assert values(spark.read.parquet(exc_info.value.path), "business_date") == dates


def test_nightly_build_requires_run_date(lake, raw_tables):
    with pytest.raises(ValueError):
        jobs.run_nightly_build(lake, raw_tables(), None)


def test_redated_line_clears_old_partition_and_is_logged_once(lake, raw_tables):
    run_dates = [day("2025-06-29"), day("2025-06-30")]
    files = [("V1", "2025-06-29", [line("a", on="2025-05-01")])]
    files += [("V1", "2025-06-30", [line("a", on="2025-05-20")])]
    raw = raw_tables(**sendings(*files))
    jobs.backfill_nightly_builds(lake, raw, run_dates[:1])
    with stopped_before_publishing("reconciliation_items"):
        jobs.backfill_nightly_builds(lake, raw, run_dates)
    jobs.backfill_nightly_builds(lake, raw, run_dates)
    jobs.backfill_nightly_builds(lake, raw, run_dates)

    items = lake["reconciliation_items"]
    assert (items.batch, items.dates) == (2, [day("2025-05-20")])
    log = lake["restatement_log"].read().filter("run_date = '2025-06-30'")
    assert values(log, "business_date", "items_before", "items_after") == [
        (day("2025-05-01"), 1, 0),
        (day("2025-05-20"), 0, 1),
    ]


@pytest.fixture
def money(raw_tables):
    return lambda *rows: movements.money_movements(
        raw_tables(lending_events=list(rows)).events("lending")
    )


def test_month_cannot_be_closed_before_cutoff(lake, money):
    with pytest.raises(ReckonryError, match="open until"):
        closing.close_months(lake, money(), "2025-05-01", at("2025-06-03 18:29:59"))
    assert not lake["closed_movements"].exists


def test_late_payment_is_booked_as_adjustment_without_changing_closed_month(
    lake, money, caplog
):
    on_time_payment = payment("a", 100, "2025-04-30", loaded="2025-05-02 18:29:59")
    late_payment = payment("b", 20, "2025-04-30", loaded="2025-05-02 18:30")
    all_movements = money(on_time_payment, late_payment, payment("c", 3, "2025-05-10"))
    closing.run_close(lake, all_movements, at("2025-05-02 18:30"))
    rewritten_movements = money(payment("rewritten", 999, "2025-04-15"))
    closing.close_months(lake, rewritten_movements, "2025-04-01", NOON)
    assert "refusing" in caplog.text
    with stopped_before_publishing("prior_period_adjustments"):
        closing.run_close(lake, all_movements, NOON)
    for _ in range(2):
        closing.run_close(lake, all_movements, NOON)

    april, may = day("2025-04-01"), day("2025-05-01")
    ledger = closing.read_ledger(lake)
    assert values(
        ledger, "closed_month", "booked_month", "entry_type", "amount_paise"
    ) == [
        (april, april, "FROZEN", 100),
        (april, may, "ADJUSTMENT", 20),
        (may, may, "FROZEN", 3),
    ]
    with pytest.raises(CheckFailed, match="2 findings"):
        closing.run_close(lake, rewritten_movements, NOON)
