"""An entity ends at its highest version regardless of duplicates, late events or batching."""

import pytest

from reckonry.jobs import cleaning
from reckonry.operators import audits, delivery, entities, events, schedules
from reckonry.operators.entities import APPLICATION, LOAN
from reckonry.sources.raw import RawTables
from tests.builders import at, event, installment, make_loan_state, values
from tests.oracle import assert_same_rows


def version(
    loan_id: str, sequence: int, status: str, loaded_at: str = "2026-10-03 11:00"
) -> dict:
    return event(loan_id, sequence, loaded_at, state={"status": status})


@pytest.fixture
def messages(raw_tables):
    return lambda *rows: raw_tables(lending_events=list(rows)).events("lending")


@pytest.mark.parametrize(
    "batch, expected",
    [
        (
            [("L1", 6, "ACTIVE"), ("L2", 1, "ACTIVE")],
            [("L1", 7, "ACTIVE"), ("L2", 1, "ACTIVE")],
        ),
        ([("L1", 8, "CLOSED")], [("L1", 8, "CLOSED")]),
        (
            [("L1", 9, "CLOSED"), ("L1", 8, "ACTIVE"), ("L1", 9, "CLOSED")],
            [("L1", 9, "CLOSED")],
        ),
    ],
    ids=["late older event", "newer event", "repeated and out of order"],
)
def test_upsert_keeps_highest_version(lake, messages, batch, expected):
    cleaning.upsert_state(
        lake, LOAN, messages(version("L1", 7, "ACTIVE", "2026-10-03 10:00"))
    )
    cleaning.upsert_state(lake, LOAN, messages(*(version(*row) for row in batch)))
    assert (
        values(cleaning.read_current_state(lake, LOAN), "loan_id", "sequence", "status")
        == expected
    )


def test_unparseable_events_do_not_override_valid_event(messages):
    # The truncated payloads are synthetic.
    events_df = messages(
        event("L1", 2, "2025-06-01 10:00", payload='{"state": {"sta'),
        version("L1", 2, "CLOSED", "2025-06-02 10:00"),
        event("L1", 3, payload=None),
    )
    assert values(entities.current_state(LOAN, events_df), "sequence", "status") == [
        (2, "CLOSED")
    ]
    dead_letters_df = events.dead_letters(events_df, events.filter_readable(events_df))
    assert values(dead_letters_df, "reason", "has_good_copy") == [
        ("EMPTY", False),
        ("MALFORMED", True),
    ]


def test_deduplicates_events_regardless_of_lateness(lake, messages):
    for loaded_at in ("2024-05-28 10:00", "2025-06-20 10:00"):
        payment_df = messages(event("L1", 1, loaded_at, data={"amount_paise": 500}))
        cleaning.append_history(lake, payment_df)
        cleaning.merge_movements(lake, payment_df)
    assert lake["loan_event_history"].read().count() == 1
    assert values(cleaning.read_movements(lake), "amount_paise") == [500]


@pytest.mark.parametrize("entity", entities.ENTITIES, ids=lambda entity: entity.table)
def test_upserts_match_full_load_when_duplicate_has_higher_version(
    lake, raw_tables, entity
):
    def make_event(event_id: str, sequence: int, load_day: int) -> dict:
        return event(
            "X",
            sequence,
            f"2025-06-0{load_day} 10:00",
            event_id=event_id,
            topic=topic.name,
        )

    topic = entity.topic
    rows = [make_event("e1", 1, 1), make_event("e1", 5, 2), make_event("e2", 2, 3)]
    events_df = raw_tables(**{f"{topic.unit}_events": rows}).events(topic.unit)
    for batch in delivery.split_into_batches(
        events_df, [row["_loaded_at"] for row in rows]
    ):
        cleaning.upsert_state(lake, entity, batch)
    assert_same_rows(
        lake[entity.table].read(), entities.current_state(entity, events_df)
    )


def test_payload_mimicking_parser_wrapper_is_dead_lettered(messages):
    # The payloads are synthetic.
    payloads = [
        '{"customer_id":"a"},null] junk',
        '{"customer_id":"a"},null]} junk',
        '{"state":5}]}',
    ]
    events_df = messages(
        *(event("L1", n, payload=text) for n, text in enumerate(payloads))
    )
    assert events.stage_events(events_df).isEmpty()
    assert (
        events.dead_letters(events_df, events.filter_readable(events_df)).count() == 3
    )


def test_empty_schedule_deletes_existing_installments(lake, messages):
    state = make_loan_state(
        installment("2025-02-15"), installment("2025-03-15", number=2)
    )
    for batch in (
        messages(event("L1", state=state), event("L2", state=state)),
        messages(event("L1", 2, "2025-06-02 10:00", state=make_loan_state())),
    ):
        cleaning.update_loans(lake, batch)
        cleaning.replace_installments(lake, batch)
    assert values(lake["loan_installments"].read(), "loan_id") == ["L2", "L2"]


def test_out_of_order_change_does_not_restore_deleted_mandate(lake, raw_tables):
    def apply_and_get_active_lsns(lsn: int, op: str) -> list[int]:
        change = {"lsn": lsn, "mandate_id": 1, "op": op, "_loaded_at": at("2025-06-01")}
        cleaning.apply_change_log(
            lake, raw_tables(legacy_changes=[change])["legacy_changes"]
        )
        return values(
            entities.get_current_mandates(lake["mandate_changes"].read()), "lsn"
        )

    assert [
        apply_and_get_active_lsns(20, "d"),
        apply_and_get_active_lsns(10, "u"),
        apply_and_get_active_lsns(30, "c"),
    ] == [[], [], [30]]


@pytest.mark.parametrize("entity", [LOAN, APPLICATION], ids=lambda entity: entity.table)
def test_timeline_returns_state_as_of_each_cutoff(spark, awkward_dir, entity):
    raw = RawTables.in_folder(spark, awkward_dir)
    cutoffs = delivery.compute_batch_boundaries(raw.envelopes(), 3)[:2]
    timeline_df = entities.build_state_timeline(entity, raw.events("lending"), cutoffs)
    for cutoff in cutoffs:
        expected_df = entities.current_state(
            entity, raw.known_before(cutoff).events("lending")
        )
        assert_same_rows(entities.known_before(timeline_df, cutoff), expected_df)


def test_audit_finds_missing_and_stale_loans(messages):
    applied = [event("stale", 1), event("fine", 2)]
    pending = [event("stale", 2), event("stale", 3), event("fine", 1), event("new", 1)]
    stored_df = entities.current_state(LOAN, messages(*applied))
    audit_df = audits.find_stale_loans(
        stored_df, events.loan_event_history(messages(*applied, *pending))
    )
    expected = [("new", None, 1, "MISSING", 1), ("stale", 1, 3, "STALE", 2)]
    assert values(audit_df, *audit_df.columns) == expected


def test_outbox_events_round_trip_loan_state(spark, awkward_dir):
    loans_df = entities.current_state(
        LOAN, RawTables.in_folder(spark, awkward_dir).events("lending")
    )
    outbox_df = schedules.build_next_state_events(
        loans_df, schedules.installments(loans_df)
    ).selectExpr(
        "* EXCEPT (customer_id, next_emi_date, next_emi_paise, installments)",
        "'lending' AS business_unit",
        f"'{LOAN.topic.name}' AS topic",
        *(
            f"0 AS {c}"
            for c in "event_type occurred_at kafka_offset _file_name _file_row".split()
        ),
        "0 AS _loaded_at",
    )
    round_trip_df = entities.current_state(LOAN, outbox_df)
    state_columns = [
        name
        for name in LOAN.topic.state
        if not name.startswith(("next_emi", "installments"))
    ]
    assert_same_rows(
        round_trip_df.selectExpr(
            *state_columns, "sort_array(installments) AS schedule"
        ),
        loans_df.selectExpr(
            *state_columns, "sort_array(coalesce(installments, array())) AS schedule"
        ),
    )


def test_later_payment_does_not_change_settlement_time(messages):
    def make_payment(sequence: int, ref: str, paise: int) -> dict:
        data = {"amount_paise": paise, "payment_ref": ref, "installment_no": 1}
        state = make_loan_state(installment("2025-02-15"))
        occurred_at = at(f"2025-02-1{sequence} 10:00")
        return event("L1", sequence, data=data, state=state, occurred_at=occurred_at)

    payments_df = messages(
        make_payment(1, "a", 7000),
        make_payment(2, "a", 7000),
        make_payment(3, "b", 5000),
        make_payment(4, "c", 1),
    )
    schedule_df = schedules.installments(entities.current_state(LOAN, payments_df))
    row = schedules.allocate_payments(
        schedule_df, events.loan_event_history(payments_df)
    ).first()
    assert (row.payments, row.allocated_paise, row.remaining_paise) == (3, 12_001, 0)
    assert row.settled_at == at("2025-02-13 10:00")
