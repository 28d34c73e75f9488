"""Tests for reports on small datasets, checked against hand-calculated expected values."""

import json

import pytest

from reckonry import plans
from tests.builders import (
    at,
    day,
    event,
    installment,
    line,
    make_loan_state,
    payment,
    sendings,
    values,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: plans.get_report(name)(
        spark, write_tables(tmp_path, **tables)
    )


def make_fee_rule(product: str, bps: str, flat_fee: str | None = None) -> dict:
    metadata = {
        "snapshot_ts": "20250601T000000",
        "_file_row": 1,
        "_loaded_at": at("2025-06-01"),
    }
    fields = {
        "product_code": product,
        "fee_type": "FEE",
        "fee_bps": bps,
        "flat_fee_inr": flat_fee,
    }
    return metadata | fields | {"effective_from": "2025-06-01"}


def recharge(ref: str, paise: int, load_date: str = "2025-06-01") -> dict:
    data = {"amount_paise": paise, "payment_ref": ref, "gateway": "PAYGATE-1"}
    envelope = {"topic": "recharge.order.events", "event_type": "RechargeCompleted"}
    return event(f"O-{ref}", loaded=f"{load_date} 10:00", data=data, **envelope)


def test_fee_lines(report):
    # 1.5% of 10,100 paise is 151.5, which rounds to 152; the flat fee adds 1,000.
    charges = {
        "right": ("11.52", "2025-06-01", "L1"),
        "a paisa short": ("11.51", "2025-06-01", "L1"),
        "before the rule": ("1.00", "2025-05-31", "L1"),
        "unknown loan": ("2.00", "2025-06-01", "L9"),
    }
    lines = [
        line(name, rupees, charge_date, our_loan_id=loan_id, line_type="FEE")
        for name, (rupees, charge_date, loan_id) in charges.items()
    ]
    result_df = report(
        "fee_line_check",
        lending_events=[event("L1", state=make_loan_state(principal_paise=10_100))],
        fee_sheet=[make_fee_rule("P1", "150", "10")],
        **sendings(("V1", "2025-06-30", lines)),
    )
    assert values(result_df, "amount_paise", "expected_paise", "result") == [
        (100, None, "NO_RULE"),
        (200, None, "NO_LOAN"),
        (1151, 1152, "FEE_DIFFERS"),
        (1152, 1152, "FEE_MATCHES"),
    ]


def test_net_payouts(report):
    # 2% of 1,250 paise is 25, and 18% of that is 4.5, which rounds to 5.
    settlements = [
        ("a", "U1", "12.20"),
        ("b", "U1", "12.20"),
        ("c", "U2", "1"),
        ("lost", "U3", "1"),
    ]
    entries = [
        {
            "settlement_id": ref,
            "payment_ref": ref,
            "payout_id": payout_id,
            "payout_net": net,
        }
        | {"settled_on": "2025-06-02"}
        for ref, payout_id, net in settlements
    ]
    result_df = report(
        "net_payout_match",
        recharge_events=[recharge("a", 625), recharge("b", 625), recharge("c", 100)],
        gateway_pages=[{"raw": json.dumps({"data": entries}), "_file_name": "page"}],
        fee_sheet=[make_fee_rule("RECHARGE", "200")],
    )
    assert values(
        result_df, "payout_id", "mdr_paise", "gst_paise", "expected_net_paise", "result"
    ) == [
        ("U1", 25, 5, 1220, "NET_MATCHES"),
        ("U2", 2, 0, 98, "NET_DIFFERS"),
        ("U3", 0, 0, 0, "INCOMPLETE"),
    ]


def test_portfolio_at_risk_is_a_ratio_of_sums(report):
    # On 30 June these loans are 30, 31 and 91 days past due.
    portfolio = [
        ("V1", "2025-06-01", 600),
        ("V1", "2025-05-31", 200),
        ("V2", "2025-04-01", 200),
    ]
    loans = [
        event(
            due,
            state=make_loan_state(
                installment(due, principal_due_paise=pos), lender_id=lender
            ),
        )
        for lender, due, pos in portfolio
    ]
    result_df = report("portfolio_at_risk", lending_events=loans).filter(
        "grain != 'PRODUCT'"
    )
    assert values(result_df, "lender_id", "pos_paise", "par30", "par90") == [
        (None, 1000, 0.4, 0.2),
        ("V1", 800, 0.25, 0.0),
        ("V2", 200, 1.0, 1.0),
    ]


def test_lending_ratios(report):
    def make_new_loan(principal: int, rate: int) -> dict:
        return make_loan_state(
            disbursed="2025-06-29", principal_paise=principal, interest_rate_bps=rate
        )

    # The December loans are 6 months on book. One pays on time; the other rolls from SMA_0 to SMA_1.
    on_time = make_loan_state(
        installment("2025-06-10", "2025-06-10T06:00:00Z"), disbursed="2024-12-10"
    )
    overdue = make_loan_state(
        installment("2025-05-27", bounce_count=1), disbursed="2024-12-10"
    )
    states = [
        make_new_loan(100, 1000),
        make_new_loan(300, 2000),
        on_time | {"principal_paise": 300_000},
        overdue,
    ]
    loans = [event(f"L{n}", state=state) for n, state in enumerate(states)]
    result_df = report("semantic_metrics", lending_events=loans).filter("is_total")
    assert dict(values(result_df, "metric", "ratio")) == {
        "AVG_TICKET_PAISE": 200,
        "WEIGHTED_RATE_BPS": 1750,
        "COLLECTION_EFFICIENCY": 0.5,
        "BOUNCE_RATE": 0.5,
        "VINTAGE_30_RATE": 0.25,
        "ROLL_RATE": 0.5,
    }


def test_customer_features_are_point_in_time_correct(report):
    # 1 April is 90 days before 30 June, so it falls just outside that date's lookback window.
    result_df = report(
        "customer_features",
        lending_events=[
            payment("known in June", 700, "2025-05-31", loaded="2025-05-31 18:30")
        ],
        recharge_events=[
            recharge("a", 10, "2025-04-01"),
            recharge("b", 5, "2025-04-02"),
        ],
    )
    columns = (
        "repaid_paise",
        "recharge_paise_90d",
        "business_units",
        "days_since_last_movement",
    )
    assert values(result_df, "as_of_date", *columns) == [
        (day("2025-04-30"), 0, 15, 1, 28),
        (day("2025-05-31"), 0, 15, 1, 59),
        (day("2025-06-30"), 700, 5, 2, 30),
    ]


def test_loan_book_uses_only_events_loaded_by_as_of_date(report):
    load_times = {1: "2025-03-10 10:00", 3: "2025-04-30 18:30", 2: "2025-06-05 10:00"}
    loans = [
        event("L1", sequence, loaded_at) for sequence, loaded_at in load_times.items()
    ]
    result_df = report("loan_book_as_known", lending_events=loans)
    actual = [
        (date.month, sequence)
        for date, sequence in values(result_df, "as_of_date", "sequence")
    ]
    assert actual == [(3, 1), (4, 1), (5, 3), (6, 3)]


def test_sequence_audit_detects_missing_and_reused_sequences(report):
    valid_events = [event("sound", 2), event("sound", 1), event("sound", 1)]
    invalid_events = [
        event("broken", 1),
        event("broken", 4),
        event("broken", 4, event_id="other"),
    ]
    result_df = report(
        "sequence_audit", lending_events=[*valid_events, *invalid_events]
    )
    columns = (
        "events",
        "max_sequence",
        "missing_sequences",
        "first_missing",
        "reused_sequences",
    )
    assert values(result_df, "aggregate_id", *columns) == [("broken", 3, 4, 2, 2, 1)]
