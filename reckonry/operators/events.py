"""Parse raw messages into typed, deduplicated events.

A message is readable if its payload is a single well-formed JSON object. Delivery is at least
once, so an event may have duplicates; deduplication keeps the first copy loaded.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reckonry.functions.expressions import named_columns, evaluate_once
from reckonry.functions.json_text import (
    is_json_object,
    try_parse_object,
    get_parsed_object,
    is_well_formed,
)
from reckonry.functions.parsing import integer
from reckonry.operators.groups import (
    first_per_key,
    join_lookup,
    with_running_aggregates,
    split_duplicate_candidates,
)
from reckonry.sources import topics
from reckonry.storage.scratch import broadcast_if_small, materialize

LOAD_ORDER = "_loaded_at, kafka_offset, _file_name, _file_row"

_STAGED_FIELDS = {
    "customer_id": "customer_id",
    "lender_id": "state.lender_id",
    "amount_paise": "data.amount_paise",
    "payment_ref": "data.payment_ref",
    "installment_no": "data.installment_no",
}
_HISTORY_COLUMNS = (
    """event_id event_type loan_id sequence event_time_utc loaded_at customer_id
    lender_id amount_paise payment_ref installment_no data_json state_json topic kafka_partition
    kafka_offset""".split()
)


def _build_payload_schema(paths: Iterable[str]) -> str:
    sections: dict[str, list[str]] = {}
    for path in dict.fromkeys(paths):
        section, _, field = path.rpartition(".")
        sections.setdefault(section, []).append(
            f"{field}:{topics.get_json_type(field)}"
        )
    root_fields = sections.pop("", [])
    root_fields += [
        f"{section}:struct<{','.join(fields)}>" for section, fields in sections.items()
    ]
    return f"struct<{','.join(root_fields)}>"


def with_readable_flag(messages: DataFrame) -> DataFrame:
    """Add ``is_readable``, which is true if the payload is a well-formed JSON object."""
    return messages.selectExpr(
        "*", f"{evaluate_once(is_json_object('payload'))} AS is_readable"
    )


def filter_readable(messages: DataFrame) -> DataFrame:
    """Return the messages whose payload is a single well-formed JSON object, unchanged."""
    return with_readable_flag(messages).filter("is_readable").drop("is_readable")


def unreadable(messages: DataFrame) -> DataFrame:
    """Return the messages rejected by `filter_readable`."""
    return with_readable_flag(messages).filter("NOT is_readable").drop("is_readable")


def with_json_body(df: DataFrame, json_column: str, struct_type: str) -> DataFrame:
    """Parse a JSON column as ``struct_type`` into ``body``; null unless it is a well-formed object."""
    parsed = df.selectExpr(
        "*", f"{evaluate_once(try_parse_object(json_column, struct_type))} AS _attempt"
    )
    body_expr = f"if({is_well_formed('_attempt', json_column)}, {get_parsed_object('_attempt')}, NULL)"
    return parsed.selectExpr(
        "* EXCEPT (_attempt)", f"{evaluate_once(body_expr)} AS body"
    )


def parse_payloads(messages: DataFrame, struct_type: str) -> DataFrame:
    """Return readable messages with the payload parsed as ``struct_type`` in a ``body`` column."""
    return with_json_body(messages, "payload", struct_type).filter("body IS NOT NULL")


def _build_field_exprs(fields: Mapping[str, str]) -> list[str]:
    return [f"body.{path} AS {name}" for name, path in fields.items()]


def decode(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return readable messages with a column added for each ``{column: "state.field"}`` entry.

    Values remain strings, so callers only need to cast the rows they keep.
    """
    parsed = parse_payloads(messages, _build_payload_schema(fields.values()))
    return parsed.selectExpr("*", *_build_field_exprs(fields))


def decode_readable(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Extract fields like `decode`, skipping validation for messages known to be readable."""
    body_expr = evaluate_once(
        f"from_json(payload, '{_build_payload_schema(fields.values())}')"
    )
    return messages.selectExpr("*", f"{body_expr} AS body").selectExpr(
        "*", *_build_field_exprs(fields)
    )


def first_copies(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate messages by ``event_id`` and ``extra_keys``, keeping the first copy loaded."""
    return first_per_key(messages, ["event_id", *extra_keys], LOAD_ORDER)


def _section_json_expr(section: str) -> str:
    """Return SQL for a payload section as JSON text. Non-objects use VARIANT to preserve quoting."""
    variant_expr = f"from_json(payload, '{section} variant').{section}"
    return f"if(body.{section} IS NOT NULL OR _{section} IS NULL, _{section}, to_json({variant_expr}))"


def stage_events(messages: DataFrame) -> DataFrame:
    """Stage readable lending messages as typed rows, with data and state as JSON. Keeps duplicates."""
    sections_expr = "json_tuple(payload, 'data', 'state') AS (_data, _state)"
    return (
        decode(messages, _STAGED_FIELDS)
        .selectExpr("*", sections_expr)
        .selectExpr(
            "_file_name AS file_name",
            "_file_row AS file_row",
            "_loaded_at AS loaded_at",
            "topic",
            "kafka_partition",
            "kafka_offset",
            "event_id",
            "event_type",
            "aggregate_id",
            "sequence",
            "occurred_at AS event_time_utc",
            "customer_id",
            "lender_id",
            f"{integer('amount_paise')} AS amount_paise",
            "payment_ref",
            f"{integer('installment_no')} AS installment_no",
            f"{_section_json_expr('data')} AS data_json",
            f"{_section_json_expr('state')} AS state_json",
        )
    )


def distinct_events(staged_events: DataFrame) -> DataFrame:
    """Deduplicate `stage_events` output by ``event_id``, keeping the first copy loaded."""
    return first_per_key(
        staged_events, ["event_id"], "loaded_at, kafka_offset, file_name, file_row"
    )


def loan_event_history(messages: DataFrame) -> DataFrame:
    """Return deduplicated loan events, including late and out-of-order events.

    Each event carries a full repayment schedule, so only potential duplicates are shuffled.
    """
    unique_messages, duplicate_candidates = split_duplicate_candidates(
        messages.filter(topics.LOANS.condition), ["event_id"]
    )
    events = stage_events(unique_messages).union(
        distinct_events(stage_events(duplicate_candidates))
    )
    return events.withColumnRenamed("aggregate_id", "loan_id").selectExpr(
        *_HISTORY_COLUMNS
    )


def count_out_of_order_events(history: DataFrame) -> DataFrame:
    """Count each loan's total events and those loaded after a higher version."""
    timeline = with_running_aggregates(
        history.select("loan_id", "sequence", "loaded_at", "event_id"),
        keys=["loan_id"],
        order=[desc("sequence"), desc("loaded_at"), "event_id"],
        first_load_from_here_up=("min", "loaded_at"),
    )
    return timeline.groupBy("loan_id").agg(
        *named_columns(
            history_events="count(*)",
            late_events="count_if(first_load_from_here_up < loaded_at)",
        )
    )


def parse_error_expr(json_column: str) -> str:
    """Return SQL that classifies an unreadable JSON value as EMPTY or MALFORMED."""
    return f"if(coalesce(trim({json_column}), '') = '', 'EMPTY', 'MALFORMED')"


def dead_letters(messages: DataFrame, valid_messages: DataFrame) -> DataFrame:
    """Return unreadable messages with source metadata, flagging events also in ``valid_messages``."""
    join_keys = ["business_unit", "event_id"]
    unreadable_messages = materialize(unreadable(messages))
    recovered_events = (
        valid_messages.join(
            broadcast_if_small(unreadable_messages.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .selectExpr(*join_keys, "true AS rescued")
        .distinct()
    )
    return join_lookup(unreadable_messages, recovered_events, *join_keys).selectExpr(
        "business_unit",
        "_file_name AS file_name",
        "_file_row AS file_row",
        "_loaded_at AS loaded_at",
        "topic",
        "kafka_partition",
        "kafka_offset",
        "event_id",
        "payload",
        f"{parse_error_expr('payload')} AS reason",
        "rescued IS NOT NULL AS has_good_copy",
    )
