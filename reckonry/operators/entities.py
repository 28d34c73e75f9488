"""Resolve each entity's current state from its highest version.

Every event carries a full snapshot of the entity, so versions are selected, never merged. Versions
are ordered by the source service's sequence number. Because of clock skew and out-of-order
delivery, event time is never used for ordering and load time is only a tiebreaker.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from reckonry.functions.business_days import ist_day
from reckonry.functions.expressions import literal
from reckonry.operators.events import (
    decode,
    decode_readable,
    first_copies,
    filter_readable,
)
from reckonry.operators.groups import (
    forward_fill_to_month_ends,
    first_per_key,
    prefilter_max_per_key,
    split_duplicate_candidates,
)
from reckonry.operators.schedules import parse_schedule
from reckonry.sources import topics

EARLIEST_LOAD_WINS = "sequence DESC, last_loaded_at, last_event_id DESC"
LATEST_LOAD_WINS = "sequence DESC, last_loaded_at DESC, last_event_id DESC"
FIRST_DELIVERY_WINS = f"{EARLIEST_LOAD_WINS}, kafka_offset, _file_name, _file_row"
LOG_ORDER = "lsn DESC, _loaded_at"


@dataclass(frozen=True)
class Entity:
    """Configuration for reading one entity type from its topic.

    ``fields`` maps columns to payload paths, and ``derived`` maps additional columns to SQL
    expressions over those fields. ``columns`` lists the columns exposed to consumers, key first;
    stored rows also retain the metadata needed to order later events. ``counts_copies`` includes
    redeliveries as candidates. ``is_bulky`` marks large payloads that are cheaper to rescan than
    to shuffle.
    """

    table: str
    topic: topics.Topic
    columns: Sequence[str]
    fields: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    precedence: str = EARLIEST_LOAD_WINS
    counts_copies: bool = False
    is_bulky: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def ledger(self) -> str:
        """Name of the table that tracks processed event IDs for this entity."""
        return f"{self.table}_event_ids"


def _build_field_paths(
    section: str, names: Iterable[str], but: Sequence[str] = ()
) -> dict[str, str]:
    return {name: f"{section}.{name}" for name in names if name not in but}


_CUSTOMER_ID_FIELD = {"customer_id": "customer_id"}

LOAN = Entity(
    "loans_current",
    topics.LOANS,
    columns="""loan_id sequence application_id customer_id lender_id product_code status
        principal_paise processing_fee_paise net_disbursed_paise interest_rate_bps apr_bps
        tenure_months emi_paise outstanding_principal_paise next_emi_paise next_emi_date
        first_emi_date maturity_date disbursed_at closed_at written_off_at disbursal_date
        closed_date written_off_date schedule_version last_event_type as_of_event_time
        last_loaded_at""".split(),
    fields=_build_field_paths("state", topics.LOANS.state, but=["loan_id"])
    | _CUSTOMER_ID_FIELD,
    derived={
        "disbursal_date": ist_day("disbursed_at"),
        "closed_date": ist_day("closed_at"),
        "written_off_date": ist_day("written_off_at"),
    },
    is_bulky=True,
)
APPLICATION = Entity(
    "applications_current",
    topics.APPLICATIONS,
    columns="""application_id sequence customer_id product_code channel lender_id status
        requested_amount_paise requested_tenure_months approved_amount_paise
        approved_tenure_months approved_rate_bps rejection_reason submitted_at decided_at
        accepted_at disbursed_at closed_at submitted_date loan_id last_event_type
        last_loaded_at""".split(),
    fields=_build_field_paths("state", topics.APPLICATIONS.state) | _CUSTOMER_ID_FIELD,
    derived={"submitted_date": ist_day("submitted_at")},
    precedence=LATEST_LOAD_WINS,
    counts_copies=True,
)
POLICY = Entity(
    "policies_current",
    topics.POLICIES,
    columns="""policy_id sequence customer_id insurer_id status sum_assured_paise start_date
        end_date next_premium_date last_event_type last_loaded_at""".split(),
    fields=_build_field_paths("state", topics.POLICIES.state) | _CUSTOMER_ID_FIELD,
)
CLAIM = Entity(
    "claims_current",
    topics.CLAIMS,
    columns="""claim_id sequence customer_id policy_id claim_amount_paise status
        approved_amount_paise settled_at last_event_type last_loaded_at""".split(),
    fields=_build_field_paths("data", topics.CLAIMS.data)
    | _build_field_paths("state", topics.CLAIMS.state)
    | _CUSTOMER_ID_FIELD,
)
ORDER = Entity(
    "recharge_orders_current",
    topics.ORDERS,
    columns="""order_id sequence customer_id status refund_paise failure_reason gateway operator
        plan_id last_amount_paise last_event_type last_loaded_at""".split(),
    fields={
        **_build_field_paths("data", ["gateway", "operator", "plan_id"]),
        **_build_field_paths("state", topics.ORDERS.state),
        "last_amount_paise": "data.amount_paise",
        **_CUSTOMER_ID_FIELD,
    },
)
PROFILE = Entity(
    "customer_profiles_current",
    topics.PROFILES,
    columns="""customer_id sequence kyc_status consent_marketing consent_data_sharing city
        last_event_type last_loaded_at""".split(),
    fields=_build_field_paths("state", topics.PROFILES.state, but=["phone_token"]),
)

ENTITIES = (LOAN, APPLICATION, POLICY, CLAIM, ORDER, PROFILE)


def get_candidate_events(entity: Entity, messages: DataFrame) -> DataFrame:
    """Return the entity's readable messages, deduplicated to first copies unless ``counts_copies``."""
    messages = messages.filter(entity.topic.condition)
    if entity.is_bulky and not entity.counts_copies:
        unique_messages, duplicate_candidates = split_duplicate_candidates(
            messages, ["event_id"]
        )
        return filter_readable(unique_messages).union(
            first_copies(filter_readable(duplicate_candidates))
        )
    events = filter_readable(messages)
    return events if entity.counts_copies else first_copies(events)


def _versions(entity: Entity, messages: DataFrame) -> DataFrame:
    return _events_to_versions(entity, get_candidate_events(entity, messages))


def _events_to_versions(entity: Entity, events: DataFrame) -> DataFrame:
    return events.withColumnsRenamed(
        {
            "aggregate_id": entity.key,
            "event_id": "last_event_id",
            "event_type": "last_event_type",
            "occurred_at": "as_of_event_time",
            "_loaded_at": "last_loaded_at",
        }
    )


def _deduplicate_versions(
    entity: Entity, versions: DataFrame, *extra_keys: str
) -> DataFrame:
    tiebreaker = ", _file_name DESC, _file_row DESC" if entity.counts_copies else ""
    return first_per_key(
        versions, [entity.key, *extra_keys], entity.precedence + tiebreaker
    )


def _get_current_versions(entity: Entity, versions: DataFrame) -> DataFrame:
    """Return each entity's latest version. For large payloads, drop stale versions before sorting."""
    if entity.is_bulky:
        versions = prefilter_max_per_key(versions, [entity.key], "sequence")
    return _deduplicate_versions(entity, versions)


def _parse_state(entity: Entity, versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse typed state from the selected versions. Discarded payloads are only validated upstream."""

    def cast_column(column: str) -> str:
        return (
            parse_schedule(column)
            if column == "installments"
            else topics.cast_field(column, column)
        )

    typed_state = decode_readable(versions, entity.fields).selectExpr(
        entity.key,
        "sequence",
        *(f"{cast_column(column)} AS {column}" for column in entity.fields),
        "last_event_id",
        "last_event_type",
        "as_of_event_time",
        "last_loaded_at",
        *extra_columns,
    )
    return typed_state.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in entity.derived.items())
    )


def current_state(entity: Entity, messages: DataFrame) -> DataFrame:
    """Return the latest state of each entity. Loans include their schedule in ``installments``."""
    return build_state_from_events(entity, get_candidate_events(entity, messages))


def build_state_from_events(entity: Entity, events: DataFrame) -> DataFrame:
    """Build `current_state` from the output of `get_candidate_events`."""
    return _parse_state(
        entity, _get_current_versions(entity, _events_to_versions(entity, events))
    )


def build_loan_state_from_history(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Build `current_state` for loans from their event history, passing through ``extra_columns``."""
    versions = history.selectExpr(
        "loan_id",
        "sequence",
        "customer_id",
        "event_id AS last_event_id",
        "event_type AS last_event_type",
        "event_time_utc AS as_of_event_time",
        "loaded_at AS last_loaded_at",
        """concat('{"state":', coalesce(state_json, 'null'), '}') AS payload""",
        *extra_columns,
    )
    state_fields = {
        column: path
        for column, path in LOAN.fields.items()
        if column not in _CUSTOMER_ID_FIELD
    }
    current_versions = _get_current_versions(LOAN, versions)
    return _parse_state(
        replace(LOAN, fields=state_fields),
        current_versions,
        "customer_id",
        *extra_columns,
    )


def _get_period_end_versions(
    entity: Entity, versions: DataFrame, period_expr: str
) -> DataFrame:
    """Return the versions that were current at the end of the period in which they were loaded.

    Versions are deduplicated per period first, so an entity's window has one row per period.
    """
    prev_max_sequence = (
        f"max(sequence) OVER (PARTITION BY {entity.key} ORDER BY period "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    comparison_op = ">=" if entity.precedence == LATEST_LOAD_WINS else ">"
    return (
        _deduplicate_versions(
            entity, versions.selectExpr("*", f"{period_expr} AS period"), "period"
        )
        .selectExpr("*", f"{prev_max_sequence} AS highest_before")
        .filter(f"highest_before IS NULL OR sequence {comparison_op} highest_before")
    )


def build_state_timeline(
    entity: Entity, messages: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the current states and those in effect at each cutoff, with ``superseded_at``.

    `known_before` only filters this result, so multiple point-in-time queries read the events once.
    """
    period_expr = " + ".join(
        f"int(last_loaded_at >= {literal(cutoff)})" for cutoff in cutoffs
    )
    period_end_versions = _get_period_end_versions(
        entity, _versions(entity, messages), period_expr
    ).selectExpr(
        "*",
        f"lead(last_loaded_at) OVER (PARTITION BY {entity.key} ORDER BY period) superseded_at",
    )
    return _parse_state(entity, period_end_versions, "superseded_at")


def known_before(timeline: DataFrame, cutoff: datetime = datetime.max) -> DataFrame:
    """Return the state as of a cutoff passed to `build_state_timeline`, or current state by default."""
    cutoff_literal = literal(cutoff)
    return timeline.filter(
        f"last_loaded_at < {cutoff_literal} AND (superseded_at IS NULL OR superseded_at >= {cutoff_literal})"
    ).drop("superseded_at")


def loan_book_as_known(messages: DataFrame, end_date: date) -> DataFrame:
    """Snapshot every loan as known at each month end. Later loads never restate earlier snapshots."""
    state_columns = ("lender_id", "status", "outstanding_principal_paise")
    month_end = f"last_day({ist_day('last_loaded_at')})"
    month_end_versions = _get_period_end_versions(
        LOAN, _versions(LOAN, messages), month_end
    )
    states = _parse_state(
        replace(LOAN, fields=_build_field_paths("state", state_columns), derived={}),
        month_end_versions,
    )
    changes = states.selectExpr(
        f"{month_end} AS known_on",
        "loan_id",
        "sequence",
        "last_event_id AS event_id",
        *state_columns,
    )
    return forward_fill_to_month_ends(changes, "loan_id", "known_on", end_date)


def latest_statuses(messages: DataFrame) -> DataFrame:
    """Return the latest customer ID and status of every entity across all topics and units."""
    versions = decode(
        messages, _CUSTOMER_ID_FIELD | {"status": "state.status"}
    ).withColumnsRenamed({"event_id": "last_event_id", "_loaded_at": "last_loaded_at"})
    entity_keys = ["business_unit", "topic", "aggregate_id"]
    state_columns = [
        "sequence",
        "last_event_id",
        "event_type",
        "customer_id",
        "status",
        "last_loaded_at",
    ]
    current_versions = first_per_key(versions, entity_keys[::-1], FIRST_DELIVERY_WINS)
    return current_versions.selectExpr(
        *entity_keys, *state_columns, "kafka_offset", "_file_name", "_file_row"
    )


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return the latest CDC record per mandate, ordered by LSN as the service emits no events.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore a mandate.
    """
    return first_per_key(change_log, ["mandate_id"], LOG_ORDER)


def get_current_mandates(latest_changes: DataFrame) -> DataFrame:
    """Build the current mandate table from `get_latest_changes`, excluding deletes."""
    return latest_changes.filter("op != 'd'").selectExpr(
        "mandate_id", "lsn", "row_image.*", "changed_at", "_loaded_at AS last_loaded_at"
    )
