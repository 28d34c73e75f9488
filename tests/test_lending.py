"""Tests for end-of-day days past due (DPD), its downstream tables and the nightly job."""

from datetime import timedelta
from random import Random

import pytest

from reckonry.errors import CheckFailed
from reckonry.jobs import lending as job
from reckonry.jobs import restatement, table_tests
from reckonry.operators import delinquency, entities, portfolio
from reckonry.plans.lending import early_default_model
from tests.builders import (
    day,
    event,
    installment,
    make_loan_state,
    values,
    write_tables,
)
from tests.faults import stopped_before_publishing
from tests.oracle import assert_same_rows, collect_as_dicts


@pytest.fixture
def loans(raw_tables):
    """Return a factory that builds current loan records from states keyed by loan ID."""

    def make_loans(**states):
        rows = [event(loan_id, state=state) for loan_id, state in states.items()]
        messages = raw_tables(lending_events=rows).events("lending")
        return entities.current_state(entities.LOAN, messages)

    return make_loans


def test_dpd_bucket_boundaries_and_npa_carry_forward(spark, loans):
    cases = {
        "day_91": ([installment("2026-03-31")], 91, "NPA"),
        "day_90": ([installment("2026-04-01")], 90, "SMA_2"),
        "day_61": ([installment("2026-04-30")], 61, "SMA_2"),
        "day_60": ([installment("2026-05-01")], 60, "SMA_1"),
        "day_31": ([installment("2026-05-30")], 31, "SMA_1"),
        "day_30": ([installment("2026-05-31")], 30, "SMA_0"),
        "due_today": ([installment("2026-06-29")], 1, "SMA_0"),
        "paid_today": (
            [installment("2026-06-29", "2026-06-29T09:30:00Z")],
            0,
            "CURRENT",
        ),
        "paid_after_midnight": (
            [installment("2026-06-28", "2026-06-29T18:40:00Z")],
            2,
            "SMA_0",
        ),
        "still_behind": ([installment("2026-05-15")], 46, "NPA"),
        "cured": (
            [
                installment("2026-02-15", "2026-06-29T05:00:00Z"),
                installment("2026-07-15"),
            ],
            0,
            "CURRENT",
        ),
    }
    loans_df = loans(
        **{
            k: make_loan_state(*case[0], disbursed="2026-01-15")
            for k, case in cases.items()
        }
    )
    yesterday = spark.sql(
        "SELECT explode(array('still_behind', 'cured')) loan_id, true is_npa, "
        "DATE '2026-05-01' npa_since_date"
    )
    today = delinquency.carry_forward_npa(
        delinquency.build_snapshot_for_day(loans_df, day("2026-06-29")), yesterday
    )
    expected = [
        (loan, dpd, bucket, bucket == "NPA") for loan, (_, dpd, bucket) in cases.items()
    ]
    assert values(today, "loan_id", "dpd", "dpd_bucket", "is_npa") == sorted(expected)


def test_npa_spell_ends_on_cure_or_write_off(loans):
    loans_df = loans(
        L1=make_loan_state(
            installment("2024-01-31", "2024-05-10T06:00:00Z"),
            installment("2024-05-10", "2024-05-20T06:00:00Z"),
            installment("2024-05-21"),
            disbursed="2024-01-01",
            written_off_at="2024-09-01T06:00:00Z",
        )
    )
    spells = delinquency.npa_spells(loans_df, day("2025-06-30"))
    assert values(spells, "npa_since_date", "last_npa_date", "max_dpd", "ended_by") == [
        (day("2024-04-30"), day("2024-05-19"), 100, "CURED"),
        (day("2024-08-19"), day("2024-08-31"), 103, "WRITTEN_OFF"),
    ]


def test_late_arriving_payment_corrects_milestones(loans):
    loans_df = loans(
        before=make_loan_state(installment("2025-02-15")),
        after=make_loan_state(installment("2025-02-15", "2025-03-20T06:00:00Z")),
    )
    actual = values(
        delinquency.compute_milestones(loans_df),
        "loan_id",
        "first_dpd31_date",
        "first_dpd91_date",
    )
    dpd31_date = day("2025-03-17")
    assert actual == [
        ("after", dpd31_date, None),
        ("before", dpd31_date, day("2025-05-16")),
    ]


@pytest.fixture
def raw(raw_tables):
    states = [
        make_loan_state(installment(due))
        for due in ("2025-03-15", "2025-05-20", "2025-06-25")
    ]
    return raw_tables(
        lending_events=[event(f"L{n}", state=s) for n, s in enumerate(states)]
    )


def test_nightly_build_overwrites_only_run_date_and_writes_roll_rates_at_month_end(
    lake, raw
):
    job.nightly_build(lake, raw, "2025-06-29")
    assert not lake["roll_rates"].exists
    job.nightly_build(lake, raw, "2025-06-30")
    tables = "loan_daily portfolio_daily collections_daily loan_milestones roll_rates".split()
    before_rerun = {name: collect_as_dicts(lake[name].read()) for name in tables}
    job.nightly_build(lake, raw, "2025-06-30")

    for name in tables:
        assert_same_rows(lake[name].read(), before_rerun[name])
    assert lake["loan_daily"].dates == [day("2025-06-29"), day("2025-06-30")]
    assert set(values(lake["portfolio_daily"].read(), "is_final")) == {False}
    transitions = values(lake["roll_rates"].read(), "from_bucket", "to_bucket")
    assert transitions == [("CURRENT", "SMA_0"), ("SMA_0", "SMA_1"), ("SMA_2", "NPA")]

    lake["portfolio_daily"].overwrite(
        lake["portfolio_daily"].read().filter("dpd_bucket != 'NPA'")
    )
    milestones = lake["loan_milestones"].read()
    lake["loan_milestones"].overwrite(milestones.union(milestones))
    table_tests.run(lake, "2025-06-30")
    failed_checks = lake["quality_report"].read().filter("status = 'FAIL'")
    assert values(failed_checks, "check_name", "failing_records") == [
        ("loan_milestones.unique", 3),
        ("portfolio_daily.ties_to_loans", 2),
    ]


@pytest.mark.parametrize(
    "step, column, fault",
    [
        ("by_bucket", "loans", "loans + 1"),
        ("vintage_curves", "loans_fpd30", "9 - mob"),
        ("vintage_curves", "loans_ever_dpd31", "cohort_loans + 1"),
        ("vintage_curves", "loans_ever_dpd31", "0"),
    ],
)
def test_failed_quality_check_blocks_publishing(
    lake, raw, monkeypatch, step, column, fault
):
    original_step = getattr(portfolio, step)
    faulty_exprs = (f"* EXCEPT ({column})", f"{fault} AS {column}")
    monkeypatch.setattr(
        portfolio, step, lambda *args: original_step(*args).selectExpr(*faulty_exprs)
    )
    with pytest.raises(CheckFailed):
        job.nightly_build(lake, raw, "2025-06-30")
    assert not lake["loan_daily"].exists and not lake["portfolio_daily"].exists


def test_backdated_schedule_warns_without_failing(loans, caplog):
    milestones = delinquency.compute_milestones(
        loans(old=make_loan_state(installment("2024-11-15")))
    )
    job.build_validated_vintage(milestones, day("2025-06-30"))
    assert "backdated" in caplog.text


def test_portfolio_is_not_published_before_snapshot(lake, raw):
    with stopped_before_publishing("loan_daily"):
        job.nightly_build(lake, raw, "2025-06-30")
    assert not lake["portfolio_daily"].exists


@pytest.mark.parametrize("unpublished", ["loan_daily", "portfolio_daily"])
def test_late_arriving_payment_restates_from_payment_date_exactly_once(
    lake, loans, unpublished
):
    snapshot = lake["loan_daily"]
    end_date = day("2025-01-20")
    unpaid = loans(L=make_loan_state(installment("2025-01-17")))
    paid = loans(
        L=make_loan_state(installment("2025-01-17", "2025-01-19T06:00:00Z"))
    ).checkpoint()
    snapshot.overwrite(delinquency.build_daily_snapshots(unpaid, None, end_date))
    earlier_files = snapshot.read(
        lambda partition_date: partition_date.day < 19
    ).inputFiles()
    assert restatement.read_restatement_log(lake).isEmpty()
    with stopped_before_publishing(unpublished):
        restatement.restate_loan_days(lake, paid, end_date)
    restatement.restate_loan_days(lake, paid, end_date)

    assert_same_rows(
        snapshot.read(), delinquency.build_daily_snapshots(paid, None, end_date)
    )
    assert set(earlier_files) < set(snapshot.read().inputFiles())
    log_entries = values(
        restatement.read_restatement_log(lake), "change_type", "dpd_before", "dpd_after"
    )
    assert log_entries == [("CHANGED", 3, 0), ("CHANGED", 4, 0)]
    assert values(lake["portfolio_daily"].read(), "dpd_bucket") == ["CURRENT"] * 2


def test_nightly_build_requires_run_date(lake, raw):
    with pytest.raises(ValueError):
        job.nightly_build(lake, raw, None)


def test_backfill_resumes_from_first_incomplete_date(lake, raw):
    run_dates = [day("2025-06-29"), day("2025-06-30")]
    job.backfill_snapshots(lake, raw.events("lending"), run_dates[:1])
    assert job.backfill_snapshots(lake, raw.events("lending"), run_dates).count() == 6
    assert lake["loan_daily"].batch == 2


def make_priced_loans(count: int, default_probability_fn) -> list[dict]:
    rng, rows = Random(3), []
    for n in range(count):
        disbursed = day("2024-06-01") + timedelta(rng.randrange(270))
        rate_bps = rng.randint(900, 3600)
        due = disbursed + timedelta(30)
        paid_at = (
            None
            if rng.random() < default_probability_fn(rate_bps)
            else f"{due}T06:00:00Z"
        )
        invalid_terms = {"principal_paise": -1, "lender_id": None}
        terms = {"interest_rate_bps": rate_bps} if n % 25 else invalid_terms
        state = make_loan_state(
            installment(str(due), paid_at), disbursed=str(disbursed), **terms
        )
        rows.append(event(f"L{n}", state=state, event_type="LoanDisbursed"))
    return rows


def test_default_model_meets_holdout_auc_threshold_and_is_deterministic(
    spark, tmp_path
):
    rows = make_priced_loans(900, lambda bps: (bps / 4000) ** 2)
    data_dir = write_tables(tmp_path, lending_events=rows)
    scored = collect_as_dicts(early_default_model(spark, data_dir))
    pos_scores = [row["default_probability"] for row in scored if row["defaulted"]]
    neg_scores = [
        row["default_probability"] for row in scored if row["defaulted"] is False
    ]
    concordant_pairs = sum(
        (p > n) + (p == n) / 2 for p in pos_scores for n in neg_scores
    )
    assert (
        min(len(pos_scores), len(neg_scores)) >= 50
        and concordant_pairs / (len(pos_scores) * len(neg_scores)) >= 0.7
    )
    assert_same_rows(early_default_model(spark, data_dir), scored)


def test_default_model_handles_single_class_labels(spark, tmp_path):
    data_dir = write_tables(tmp_path, lending_events=make_priced_loans(30, lambda _: 0))
    (score,) = set(values(early_default_model(spark, data_dir), "default_probability"))
    assert 0 < score < 0.1
