"""Compare every report with its reference SQL definition on sample and edge-case data."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, time, timedelta
from uuid import UUID

import pytest

from reckonry import plans
from reckonry.functions.business_days import ist_to_utc_datetime, trailing_days
from reckonry.plans.defaults import RUN_DATE
from reckonry.plans.definitions import load_sql_definition
from reckonry.sources.topics import INSTALLMENT_FIELDS, LOANS
from tests.oracle import assert_same_rows, collect_as_dicts, run_sql

REPORTS_WITH_FULL_SQL = """
    guarded_partner_load close_ledger_cycle gateway_cursor_audit
    intraday_cycle rebuild_from_raw nightly_finance_build nightly_lending_build bad_record_split
    loans_current applications_current policies_current claims_current recharge_orders_current
    customer_profiles_current legacy_cdc_state loan_installments money_movements loan_book_as_known
    payment_allocation customer_loan_summary app_customer_profile customer_features
    stage_partner_lines partner_snapshot_approval held_partner_files partner_rejected_lines
    partner_control_totals partner_header_check partner_record_history partner_records_current
    partner_record_changes partner_snapshot_as_of fee_sheet_validation restated_dates
    reconciliation_scope reconciliation_pairs reconciliation_items reconciliation_daily
    reconciliation_breaks reconciliation_balance auto_match_rate reconciliation_full_history
    month_close_readiness month_end_close prior_period_adjustments fee_line_check net_payout_match
    loan_daily loan_daily_backfill portfolio_daily npa_spells disbursals_daily funnel_daily
    collections_daily loan_milestones vintage_curves roll_rates portfolio_at_risk semantic_metrics
    file_ledger offset_continuity hop_counts internal_gate partner_gate publish_status
    source_freshness data_quality_suite sequence_audit late_duplicate_audit payload_schema_drift
""".split()
# Report columns with implementation-defined values; the tests below check their invariants.
IGNORED_COLUMNS = {
    "stage_events": {"data_json", "state_json"},
    "loan_event_history": {"data_json", "state_json"},
    "outbox_state_events": {"event_id", "payload"},
    "masked_money_view": {"customer_token"},
    "gateway_quarantine": {"content"},
    "run_manifest": {"run_id", "code_version"},
    "early_default_model": {"default_probability"},
}
REPORTS_WITHOUT_SQL = """
    reconciliation_nightly_replay restatement_log loan_daily_nightly_replay published_table_checks
    lateness_profile paying_customers_approx
""".split()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def report(spark, data_dir):
    """Look up report rows by name. Reports run concurrently because each leaves most cores idle."""

    def run_report(name: str) -> list[dict]:
        return collect_as_dicts(plans.get_report(name)(spark, data_dir))

    pool = ThreadPoolExecutor(6)
    names = [*REPORTS_WITH_FULL_SQL, *IGNORED_COLUMNS, *REPORTS_WITHOUT_SQL]
    futures = {name: pool.submit(run_report, name) for name in names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


def drop_columns(rows: list[dict], columns) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def run_definition_for_date(
    name: str, run_date: date, cutoff_time: time, data_dir: str
) -> list[dict]:
    """Run a SQL definition for ``run_date`` on data loaded before the next day's IST cutoff."""
    sql = load_sql_definition(name).replace(str(RUN_DATE), str(run_date))
    return run_sql(
        sql,
        data_dir,
        loaded_before=ist_to_utc_datetime(run_date + timedelta(1), cutoff_time),
    )


@pytest.mark.parametrize("name", ["stage_events", "loan_event_history"])
def test_parsed_json_columns_match_reference_sql(report, data_dir, name):
    def parse_json(rows: list[dict]) -> list[dict]:
        return [
            row | {c: json.loads(row[c] or "null") for c in IGNORED_COLUMNS[name]}
            for row in rows
        ]

    assert_same_rows(
        parse_json(report(name)),
        parse_json(run_sql(load_sql_definition(name), data_dir)),
    )


def test_outbox_events_match_declared_state_schema(report):
    events = report("outbox_state_events")
    assert len({UUID(event["event_id"]) for event in events}) == len(events)
    for event in events:
        payload = json.loads(event["payload"])
        assert (payload["customer_id"], payload["data"]) == (event["customer_id"], {})
        assert tuple(payload["state"]) == LOANS.state
        assert payload["state"]["next_emi_paise"] == event["next_emi_paise"]
        schedule = payload["state"]["installments"]
        assert list(map(tuple, schedule)) == [INSTALLMENT_FIELDS] * len(
            event["installments"]
        )


def test_tokens_map_one_to_one_to_customers_and_mask_ids(report):
    rows = report("masked_money_view")
    unmasked = {row["item_id"]: row for row in rows if row["viewer_role"] == "finance"}
    pairs = {
        (unmasked[row["item_id"]]["customer_id"], row["customer_token"])
        for row in rows
        if row["viewer_role"] != "finance"
    }
    assert {row["customer_token"] for row in unmasked.values()} == {None}
    assert (
        len(pairs)
        == len({customer for customer, _ in pairs})
        == len({t for _, t in pairs})
    )
    assert all((customer is None) == (token is None) for customer, token in pairs)
    assert not any(customer in token for customer, token in pairs if customer)


def test_run_ids_are_unique(report):
    runs = {(row["run_start"], row["run_id"]) for row in report("run_manifest")}
    assert len(runs) == len(dict(runs)) == len({run_id for _, run_id in runs} - {None})


def test_default_scores_are_probabilities(report):
    assert all(
        0 <= row["default_probability"] <= 1 for row in report("early_default_model")
    )


def test_customer_counts_are_within_tolerance_and_other_columns_exact(report, data_dir):
    actual, exact = report("paying_customers_approx"), load_sql_definition(
        "paying_customers_exact"
    )
    exact = run_sql(exact, data_dir)
    assert_same_rows(
        drop_columns(actual, ["customers"]), drop_columns(exact, ["customers"])
    )
    exact_counts = {
        (row["month_start"], row["business_unit"]): row["customers"] for row in exact
    }
    for row in actual:
        expected = exact_counts[row["month_start"], row["business_unit"]]
        assert row["customers"] == pytest.approx(expected, rel=0.05, abs=2)


def test_lateness_quantiles_are_within_rank_tolerance(report, data_dir):
    quantiles = {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}
    actual = report("lateness_profile")
    exact = run_sql(load_sql_definition("lateness_exact"), data_dir)
    assert_same_rows(
        drop_columns(actual, quantiles), drop_columns(exact, ["ascending"])
    )
    sorted_delays = {
        (row["business_unit"], row["topic"]): row["ascending"] for row in exact
    }
    for row in actual:
        ranked = list(enumerate(sorted_delays[row["business_unit"], row["topic"]], 1))
        for column, q in quantiles.items():
            rank_error = min(
                abs(rank - q * len(ranked)) for rank, ms in ranked if ms == row[column]
            )
            assert rank_error <= 0.0002 * len(ranked) + 1


def test_reconciliation_replay_matches_sequential_nightly_runs(report, data_dir):
    stored_items = []
    for run_date in trailing_days(RUN_DATE, 2):
        date_rows = run_definition_for_date(
            "covered_dates", run_date, time(4, 30), data_dir
        )
        covered_dates, previous_items = {
            row["business_date"] for row in date_rows
        }, stored_items
        stored_items = [
            item
            for item in previous_items
            if item["business_date"] not in covered_dates
        ]
        stored_items += run_definition_for_date(
            "reconciliation_items", run_date, time(4, 30), data_dir
        )
    assert_same_rows(report("reconciliation_nightly_replay"), stored_items)

    totals = {}
    for state, items in (("before", previous_items), ("after", stored_items)):
        for item in items:
            if item["business_date"] in covered_dates - set(trailing_days(RUN_DATE, 7)):
                group_key = (item["vendor"], item["business_date"], item["side"])
                sums = totals.setdefault(group_key, Counter())
                sums[f"items_{state}"] += 1
                sums[f"paise_{state}"] += item["amount_paise"] or 0
                sums[f"breaks_{state}"] += not item["result"].startswith("MATCHED")
    measures = ("items", "paise", "breaks")
    expected = [
        dict(zip(("vendor", "business_date", "side"), group_key))
        | {
            f"{m}_{state}": sums[f"{m}_{state}"]
            for m in measures
            for state in ("before", "after")
        }
        | {
            "is_changed": any(
                sums[f"{m}_before"] != sums[f"{m}_after"] for m in measures
            )
        }
        for group_key, sums in totals.items()
    ]
    assert_same_rows(report("restatement_log"), expected)


def test_loan_daily_replay_carries_npa_status_forward(report, data_dir):
    columns = (
        "as_of_date",
        "loan_id",
        "pos_paise",
        "overdue_paise",
        "dpd",
        "dpd_bucket",
    )
    backfill = run_sql(load_sql_definition("loan_daily_backfill"), data_dir)
    backfill_values = {tuple(row[column] for column in columns) for row in backfill}
    expected, npa_since = [], None
    for run_date in trailing_days(RUN_DATE, 6):
        rows = run_definition_for_date("loan_daily", run_date, time(2, 30), data_dir)
        for row in rows:
            since_date = row["npa_since_date"]
            dpd = row["dpd"]
            if npa_since is not None:
                since_date = (dpd > 0 and npa_since.get(row["loan_id"])) or (
                    run_date if dpd > 90 else None
                )
            bucket = (
                "NPA" if since_date else f"SMA_{(dpd - 1) // 30}" if dpd else "CURRENT"
            )
            row |= {"npa_since_date": since_date, "dpd_bucket": bucket}
            is_restated = (
                tuple(row[column] for column in columns) not in backfill_values
            )
            flags = {
                "is_npa": bool(since_date),
                "npa_since_date": since_date,
                "is_restated": is_restated,
            }
            expected.append({column: row[column] for column in columns} | flags)
        npa_since = {row["loan_id"]: row["npa_since_date"] for row in rows}
    assert_same_rows(report("loan_daily_nightly_replay"), expected)


def test_published_table_checks_fail_only_on_invalid_source_data(report):
    source_failures = Counter(row["check_name"] for row in report("data_quality_suite"))
    check_results = report("published_table_checks")
    failures = {row["check_name"]: row["failing_records"] for row in check_results}
    assert (
        failures.pop("loans_current.accepted") == source_failures["LOAN_STATUS_UNKNOWN"]
    )
    assert (
        failures.pop("applications_current.accepted")
        == source_failures["APPLICATION_STATUS_UNKNOWN"]
    )
    assert (
        failures.pop("loan_installments.not_null")
        >= source_failures["INSTALLMENT_INCOMPLETE"]
    )
    assert "portfolio_daily.ties_to_loans" in failures and not any(failures.values())
