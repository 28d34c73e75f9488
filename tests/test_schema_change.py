"""Tests for schema evolution: mapping new payload fields into populated tables."""

import pytest

from reckonry.errors import SchemaDrift
from reckonry.jobs import cleaning
from reckonry.jobs.schema_change import map_loan_fields
from tests.builders import event, values
from tests.faults import stopped_before_publishing

FIELDS = {"state.share_bps": "integer", "data.note": "text"}


def test_fields_are_mapped_for_existing_and_new_rows_after_interrupted_run(
    lake, raw_tables
):
    def load_events(*rows: dict) -> None:
        cleaning.update_loans(
            lake, raw_tables(lending_events=list(rows)).events("lending")
        )

    load_events(
        event("A", 1, state={"share_bps": "20"}, data={"note": " é\n"}), event("B", 2)
    )
    with stopped_before_publishing("loans_current"):
        map_loan_fields(lake, FIELDS)
    load_events(event("B", 1, state={"share_bps": 7}))
    map_loan_fields(lake, FIELDS)
    map_loan_fields(lake, FIELDS)
    load_events(
        event("C", 1, state={"share_bps": 30}),
        event("D", 1, state={"share_bps": "junk"}),
    )

    history_df = lake["loan_event_history"].read()
    loans_df = lake["loans_current"].read()
    populated_rows = values(
        history_df.filter("share_bps IS NOT NULL"), "loan_id", "share_bps", "note"
    )
    assert populated_rows == [("A", 20, " é\n"), ("B", 7, None), ("C", 30, None)]
    assert dict(values(loans_df, "loan_id", "share_bps")) == {
        "A": 20,
        "B": None,
        "C": 30,
        "D": None,
    }
    for conflicting_fields in (
        {"state.share_bps": "text"},
        {"state.sequence": "integer"},
    ):
        with pytest.raises(SchemaDrift):
            map_loan_fields(lake, conflicting_fields)
    with pytest.raises(ValueError):
        map_loan_fields(lake, {"share_bps": "money"})
