"""Completeness gates. Freshness does not imply completeness: a day is final only once validated.

Analysts depend only on the internal gate. Finance also depends on every expected partner feed.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from reckonry.functions.business_days import DAY, ist_to_utc_datetime, utc_to_ist
from reckonry.functions.expressions import between, literal, named_columns, is_in, total
from reckonry.functions.parsing import extract_partition_date
from reckonry.operators import delivery, gateway
from reckonry.operators.groups import collect_distinct_dates, union_by_name
from reckonry.sources.topics import UNITS

STALE_BEAT_SECONDS = 60


def _explode_date_range(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    day_offsets = f"sequence(0, {(last_day - first_day).days})"
    dates_expr = f"transform({day_offsets}, n -> {literal(first_day)} + n)"
    return df.selectExpr(f"explode({dates_expr}) AS business_date", "*")


def internal_gate(
    messages: DataFrame,
    listing: DataFrame,
    probes: DataFrame,
    first_day: date,
    last_day: date,
    gaps: DataFrame | None = None,
) -> DataFrame:
    """Check offset continuity, load counts and connector heartbeats per day and business unit.

    A day's window extends past midnight by the allowed lateness, so its last hour overlaps the
    next day's first. If precomputed offset ``gaps`` are given, earlier messages are not required.
    """
    start = ist_to_utc_datetime(first_day)
    end = ist_to_utc_datetime(last_day + DAY) + timedelta(
        seconds=delivery.ALLOWED_LATENESS_SECONDS
    )
    window_messages = messages.filter(between("kafka_ts", start, end))
    landed_files = listing.filter(
        between(
            extract_partition_date("path", "ingest_date"), first_day, last_day + DAY
        )
    )
    heartbeat_is_fresh = (
        f"last_beat_at >= probed_at - INTERVAL {STALE_BEAT_SECONDS} SECONDS"
    )
    gaps = (
        delivery.find_offset_gaps_in_period(messages, start, end)
        if gaps is None
        else gaps
    )
    check_results = union_by_name(
        gaps.selectExpr(
            "business_unit", f"{utc_to_ist('resumed_at')} AS clock", "1 AS offset_gaps"
        ),
        delivery.reconcile_load_counts(landed_files, window_messages).selectExpr(
            "business_unit",
            "CAST(ingest_date AS TIMESTAMP_NTZ) + make_dt_interval(0, ingest_hour) AS clock",
            "int(NOT is_match) AS mismatched_hours",
        ),
        probes.selectExpr(
            "business_unit",
            f"{utc_to_ist('probed_at')} AS clock",
            "1 AS probes",
            f"int(({heartbeat_is_fresh}) IS NOT TRUE) AS stale_probes",
        ),
    )
    lateness = f"INTERVAL {delivery.ALLOWED_LATENESS_SECONDS} SECONDS"
    dates_expr = f"array_distinct(array(date(clock), date(clock - {lateness})))"
    spine = _explode_date_range(
        delivery.build_unit_spine(messages.sparkSession), first_day, last_day
    )
    count_columns = ("offset_gaps", "mismatched_hours", "probes", "stale_probes")
    return (
        union_by_name(
            spine,
            check_results.selectExpr("*", f"explode({dates_expr}) AS business_date"),
        )
        .filter(between("business_date", first_day, last_day))
        .filter(is_in("business_unit", UNITS))
        .groupBy("business_date", "business_unit")
        .agg(*named_columns(**{name: total(name) for name in count_columns}))
        .selectExpr(
            "*",
            "probes > 0 AND offset_gaps + mismatched_hours + stale_probes = 0 AS is_complete",
        )
    )


def partner_gate(
    roster: DataFrame,
    files: DataFrame,
    control_totals: DataFrame,
    header_checks: DataFrame,
    pages: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the gate state per day and expected vendor: READY, or the first failed check.

    Takes the outputs of `build_snapshot_approval`, `check_control_totals` and `check_headers`,
    plus the raw gateway pages. Only pages within the date range are parsed.
    """
    pages = gateway.parse_pages(
        pages.filter(between(gateway.PULL_DATE, first_day, last_day))
    )
    key_exprs = ("vendor", "snapshot_date AS business_date")
    check_results = (
        union_by_name(
            files.selectExpr(*key_exprs, "is_approved"),
            header_checks.selectExpr(*key_exprs, "is_held"),
            control_totals.selectExpr(*key_exprs, "status = 'ACCEPTED' AS is_accepted"),
        )
        .groupBy("vendor", "business_date")
        .agg(
            *named_columns(
                **{c: f"max({c})" for c in ("is_approved", "is_held", "is_accepted")}
            )
        )
    )
    pulls = pages.groupBy(*named_columns(business_date="pull_date")).agg(
        *named_columns(pulled="max(is_readable)")
    )
    return (
        _explode_date_range(roster, first_day, last_day)
        .join(check_results, ["vendor", "business_date"], "left")
        .join(pulls, "business_date", "left")
        .selectExpr(
            "business_date",
            "vendor",
            "feed",
            """CASE WHEN feed = 'API' THEN if(pulled, 'READY', 'MISSING')
                    WHEN is_approved IS NULL THEN 'MISSING'
                    WHEN is_held THEN 'BAD_HEADER'
                    WHEN NOT is_approved THEN 'NOT_APPROVED'
                    WHEN is_accepted THEN 'READY'
                    ELSE 'CONTROL_FAILED' END AS gate_state""",
        )
    )


def mark_broken_pulls(gate: DataFrame, pulls: DataFrame) -> DataFrame:
    """Change API feeds in the `partner_gate` output from READY to BROKEN on days missing a page."""
    broken_dates = collect_distinct_dates(
        pulls.filter("day_state = 'BROKEN'"), "pull_date"
    )
    is_broken = is_in("business_date", broken_dates)
    state_expr = f"if(feed = 'API' AND gate_state = 'READY' AND {is_broken}, 'BROKEN', gate_state)"
    return gate.selectExpr("* EXCEPT (gate_state)", f"{state_expr} AS gate_state")


def publish_status(
    internal_gate_df: DataFrame, partner_gate_df: DataFrame
) -> DataFrame:
    """Return each day's FINAL or PROVISIONAL status per audience, with late units and vendors."""
    late_sources = union_by_name(
        internal_gate_df.selectExpr(
            "business_date", "if(is_complete, NULL, business_unit) AS unit"
        ),
        partner_gate_df.selectExpr(
            "business_date", "if(gate_state = 'READY', NULL, vendor) AS vendor"
        ),
    )
    return late_sources.groupBy("business_date").agg(
        *named_columns(
            analyst_status="if(count(unit) = 0, 'FINAL', 'PROVISIONAL')",
            finance_status="if(count(unit) + count(vendor) = 0, 'FINAL', 'PROVISIONAL')",
            late_units="sort_array(collect_set(unit))",
            late_vendors="sort_array(collect_set(vendor))",
        )
    )
