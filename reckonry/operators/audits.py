"""Data quality audits of the ordering guard's assumptions and its stored results."""

from pyspark.sql import DataFrame

from reckonry.functions.expressions import literal, named_columns, is_in
from reckonry.operators.events import first_copies, parse_payloads, filter_readable
from reckonry.operators.groups import join_lookup
from reckonry.sources.topics import TOPICS
from reckonry.storage.scratch import broadcast_if_small, materialize

DUPLICATE_WINDOW_DAYS = 8

_ENTITY_KEY = ["business_unit", "topic", "aggregate_id"]
_EVENT_KEY = ["business_unit", "event_id"]
_PAYLOAD_SECTIONS = ("data", "state")


def find_stale_loans(current_state: DataFrame, history: DataFrame) -> DataFrame:
    """Return loans absent from the current-state table (MISSING) or at another version (STALE)."""
    current_versions = current_state.selectExpr(
        "loan_id", "sequence AS current_sequence"
    )
    return (
        join_lookup(history, current_versions, "loan_id")
        .groupBy("loan_id", "current_sequence")
        .agg(
            *named_columns(
                max_sequence="max(sequence)",
                finding="if(current_sequence IS NULL, 'MISSING', 'STALE')",
                newer_events="count_if((sequence <= current_sequence) IS NOT TRUE)",
            )
        )
        .filter("NOT (max_sequence <=> current_sequence)")
    )


def find_sequence_violations(messages: DataFrame) -> DataFrame:
    """Return entities with missing or reused sequence numbers.

    Each event emits its own version and a placeholder for the next one. A version that has only
    placeholders starts a gap, so gaps are found by aggregation without sorting an entity's events.
    """
    events = first_copies(filter_readable(messages), ["business_unit"])
    version_markers = (
        "stack(2, sequence, 1, try_add(sequence, 1), 0) AS (version, carried)"
    )
    version_counts = (
        events.selectExpr(*_ENTITY_KEY, version_markers)
        .groupBy(*_ENTITY_KEY, "version")
        .agg(*named_columns(carriers="sum(carried)"))
    )
    entity_stats = version_counts.groupBy(*_ENTITY_KEY).agg(
        *named_columns(
            events="sum(carriers)",
            max_sequence="max(version) FILTER (WHERE carriers > 0)",
            present="count_if(carriers > 0 AND version > 0)",
            starts_at_one="bool_or(carriers > 0 AND version = 1)",
            first_gap="min(version) FILTER (WHERE carriers = 0 AND version > 0)",
            reused_sequences="count_if(carriers > 1)",
        )
    )
    return entity_stats.filter(
        "max_sequence > present OR reused_sequences > 0"
    ).selectExpr(
        *_ENTITY_KEY,
        "events",
        "max_sequence",
        "greatest(max_sequence, 0) - present AS missing_sequences",
        "if(max_sequence > present, if(starts_at_one, first_gap, 1), NULL) AS first_missing",
        "reused_sequences",
    )


def find_late_duplicates(
    messages: DataFrame, window_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Return events with a duplicate that arrived after the deduplication window.

    Candidates are selected by load time first, so only their payloads need validating.
    """
    dedup_window = f"INTERVAL {window_days * 24} HOURS"
    candidates = (
        messages.groupBy(*_EVENT_KEY)
        .agg(
            *named_columns(
                is_suspect=f"max(_loaded_at) > min(_loaded_at) + {dedup_window}"
            )
        )
        .filter("is_suspect")
    )
    deliveries = filter_readable(
        messages.join(broadcast_if_small(candidates), _EVENT_KEY)
    )
    deliveries = materialize(deliveries.drop("payload"))
    first_deliveries = first_copies(deliveries, ["business_unit"]).selectExpr(
        *_EVENT_KEY, "event_type", "aggregate_id", "_loaded_at AS first_loaded_at"
    )
    return (
        deliveries.select(*_EVENT_KEY, "_loaded_at")
        .join(broadcast_if_small(first_deliveries), _EVENT_KEY)
        .groupBy(*first_deliveries.columns)
        .agg(
            *named_columns(
                last_loaded_at="max(_loaded_at)",
                copies="count(*)",
                late_copies=f"count_if(_loaded_at > first_loaded_at + {dedup_window})",
            )
        )
        .filter("late_copies > 0")
    )


def _is_declared() -> str:
    cases = (
        f"WHEN topic = {literal(topic.name)} AND section = '{section}' "
        f"THEN {is_in('field_name', getattr(topic, section))}"
        for topic in TOPICS
        for section in _PAYLOAD_SECTIONS
    )
    return f"CASE {' '.join(cases)} ELSE false END"


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return each observed payload field's event count, load time range and declaration status.

    A topic has only a few distinct schemas (lists of field names), so events are counted per schema
    rather than per field. Event ids are retained only when duplicates differ in schema.
    """
    schema_columns = [f"{section}_fields" for section in _PAYLOAD_SECTIONS]
    load_time_aggs = {
        "first_loaded_at": "min(first_loaded_at)",
        "last_loaded_at": "max(last_loaded_at)",
    }
    parsed = parse_payloads(
        messages, "struct<data:map<string,string>,state:map<string,string>>"
    )
    has_multiple_schemas = "count(*) OVER (PARTITION BY event_id, topic) > 1"
    schema_counts = (
        parsed.groupBy(
            "event_id",
            "topic",
            *named_columns(
                **{f"{s}_fields": f"map_keys(body.{s})" for s in _PAYLOAD_SECTIONS}
            ),
        )
        .agg(
            *named_columns(
                first_loaded_at="min(_loaded_at)", last_loaded_at="max(_loaded_at)"
            )
        )
        .selectExpr("*", f"if({has_multiple_schemas}, event_id, NULL) AS varying_event")
        .groupBy("topic", "varying_event", *schema_columns)
        .agg(*named_columns(events="count(*)", **load_time_aggs))
    )
    return (
        schema_counts.selectExpr(
            "*",
            "stack(2, 'data', data_fields, 'state', state_fields) AS (section, fields)",
        )
        .selectExpr("*", "explode(array_distinct(fields)) AS field_name")
        .groupBy("topic", "section", "field_name", "varying_event")
        .agg(
            *named_columns(
                events="if(varying_event IS NULL, sum(events), 1)", **load_time_aggs
            )
        )
        .groupBy("topic", "section", "field_name")
        .agg(
            *named_columns(
                events="sum(events)", **load_time_aggs, is_declared=_is_declared()
            )
        )
    )
