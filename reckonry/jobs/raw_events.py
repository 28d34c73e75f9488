"""Loading landed event files into each unit's raw table, and setting unreadable rows aside."""

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from reckonry.alerts import alert_on
from reckonry.functions.business_days import require_date, trailing_days
from reckonry.functions.parsing import extract_partition_date
from reckonry.operators import delivery, events
from reckonry.operators.groups import KeySet, anti_join_stored
from reckonry.session import run_concurrently
from reckonry.sources import landing as files
from reckonry.sources.raw import union_business_units
from reckonry.sources.schemas import EVENTS
from reckonry.sources.topics import UNITS
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import broadcast_if_small, materialize
from reckonry.storage.table import Table


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def load_event_files(
    lake: Lake,
    landing_path: str,
    run_date: date | str,
    loaded_at: datetime | None = None,
) -> None:
    """Append the files that arrived on the run date or the day before, unmodified and exactly once.

    Files recorded in ``loaded_files`` are skipped without being opened. Each row also stores its
    source file name, so a retry adds no duplicates even if a run failed before recording its files.
    """
    days, loaded_at = trailing_days(require_date(run_date), 1), loaded_at or utc_now()

    def load_unit(unit: str) -> list[str]:
        table = lake[f"{unit}_events"]
        paths = _list_new_files(lake, landing_path, unit, days)
        if paths or not table.exists:
            _append_files(
                table, files.read_event_files(lake.spark, paths, loaded_at), days[0]
            )
        return paths

    _record_loaded_files(
        lake,
        run_concurrently(lake.spark, *(partial(load_unit, unit) for unit in UNITS)),
    )


def load_event_files_with_validation(
    lake: Lake,
    landing_path: str,
    listing: DataFrame,
    run_date: date | str,
    loaded_at: datetime,
) -> None:
    """Load new files as in `load_event_files`, but through `validate_and_load_files`.

    A bad file or row does not block the rest of the load.
    """
    days = trailing_days(require_date(run_date), 1)

    def read_unit(unit: str) -> tuple[list[str], DataFrame, DataFrame]:
        paths = _list_new_files(lake, landing_path, unit, days)
        return paths, *files.read_valid_event_files(lake.spark, paths, loaded_at)

    paths, *read_results = zip(
        *run_concurrently(lake.spark, *(partial(read_unit, unit) for unit in UNITS))
    )
    messages, corrupt_files = (
        union_business_units(dict(zip(UNITS, unit_dfs))) for unit_dfs in read_results
    )
    validate_and_load_files(lake, messages, corrupt_files, listing, days[0])
    _record_loaded_files(lake, paths)


def validate_and_load_files(
    lake: Lake,
    messages: DataFrame,
    corrupt_files: DataFrame,
    listing: DataFrame,
    arrived_from: date = date.min,
) -> None:
    """Load the files whose record count matches the listing, and record each file's outcome.

    Readable rows go to their business unit's raw table and the rest to ``unreadable_events``.
    Nothing is loaded from ``corrupt_files`` or files with a count mismatch; the ``event_files``
    ledger records them with their error. Files already in the ledger are never revalidated.
    """
    ledger = lake["event_files"]
    flagged_messages = materialize(events.with_readable_flag(messages))
    outcomes = delivery.classify_file_outcomes(flagged_messages, corrupt_files, listing)
    if ledger.exists:
        outcomes = anti_join_stored(outcomes, ledger.read(), ledger.layout.key)
    outcomes = materialize(outcomes)
    valid_file_keys = KeySet(
        outcomes.filter("status = 'LOADED'").select(*ledger.layout.key), is_stored=True
    )
    accepted_messages = valid_file_keys.pick(
        flagged_messages, "business_unit", "_file_name"
    )
    readable = accepted_messages.filter("is_readable")
    rows_by_table = {
        f"{unit}_events": readable.filter(f"business_unit = '{unit}'").select(*EVENTS)
        for unit in UNITS
    }
    rows_by_table["unreadable_events"] = accepted_messages.filter(
        "NOT is_readable"
    ).selectExpr(
        "business_unit", *EVENTS, f"{events.parse_error_expr('payload')} AS reason"
    )
    run_concurrently(
        lake.spark,
        *(
            partial(_append_files, lake[name], rows, arrived_from)
            for name, rows in rows_by_table.items()
        ),
        partial(
            alert_on,
            outcomes.filter("status != 'LOADED'"),
            "event files are quarantined",
        ),
        partial(
            alert_on,
            outcomes.filter("dead_letters > 0"),
            "event files hold unreadable rows",
        ),
    )
    ledger.append(outcomes)


def _list_new_files(
    lake: Lake, landing_path: str, unit: str, days: list[date]
) -> list[str]:
    listing, ledger = (
        files.list_event_files(lake.spark, landing_path, unit, days),
        lake["loaded_files"],
    )
    if ledger.exists:
        listing = listing.join(ledger.read(days.__contains__), "path", "left_anti")
    return sorted(path for (path,) in listing.collect())


def _record_loaded_files(lake: Lake, paths_per_unit: list[list[str]]) -> None:
    if paths := [path for unit_paths in paths_per_unit for path in unit_paths]:
        ingest_date_expr = (
            f"{extract_partition_date('path', 'ingest_date')} AS ingest_date"
        )
        lake["loaded_files"].append(
            files.create_string_df(lake.spark, path=paths).selectExpr(
                "*", ingest_date_expr
            )
        )


def _append_files(table: Table, rows: DataFrame, arrived_from: date) -> None:
    """Append the rows, skipping files an interrupted run stored on or after ``arrived_from``."""
    if table.exists:
        join_keys = [
            column
            for column in ("business_unit", "_file_name")
            if column in rows.columns
        ]
        loaded_files = (
            table.read(lambda day: day >= arrived_from).select(*join_keys).distinct()
        )
        rows = rows.join(broadcast_if_small(loaded_files), join_keys, "left_anti")
    table.append(rows)


def read_loaded_events(lake: Lake) -> DataFrame:
    """Return all raw events with their business unit, source file, row number and load time."""
    return union_business_units(
        {unit: lake[f"{unit}_events"].read() for unit in UNITS}
    ).selectExpr(
        "business_unit",
        "_file_name AS file_name",
        "_file_row AS file_row",
        "* EXCEPT (business_unit, _file_name, _file_row, _loaded_at)",
        "_loaded_at AS loaded_at",
    )


def route_dead_letters(lake: Lake, messages: DataFrame) -> None:
    """Store each message in exactly one of ``readable_events`` and ``dead_letters``."""
    readable_table = lake["readable_events"]
    readable_table.insert_new(events.filter_readable(messages))
    lake["dead_letters"].upsert(events.dead_letters(messages, readable_table.read()))
