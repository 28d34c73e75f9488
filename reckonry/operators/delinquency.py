"""Days past due (DPD), risk buckets and non-performing (NPA) status under the RBI day-end rule.

An unpaid loan emits no events, so these metrics are derived from the repayment schedule as of a
date. Day counts are inclusive: an unpaid EMI due on 31 March is 1 day past due at that day's end,
SMA-1 on 30 April, SMA-2 on 30 May and NPA on 29 June. A loan then stays NPA until a day ends with
nothing overdue.

Each loan row contains its full schedule, so the calculation needs no joins or loops over days.
"""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.business_days import (
    ist_day,
    month_boundaries,
    month_ends,
    month_of,
)
from reckonry.functions.expressions import literal, named_columns
from reckonry.operators.groups import union_by_name

NPA_AFTER_DAYS = 90
# Ordered by increasing severity. SMA stands for special mention account.
DPD_BUCKETS = ("CURRENT", "SMA_0", "SMA_1", "SMA_2", "NPA")
MILESTONE_DPDS = (1, 31, 61, 91)

_MAX_DATE = literal(date.max)
_LOAN_COLUMNS = ("loan_id", "customer_id", "lender_id", "product_code")
_DUES_EXPR = f"""transform(installments, item -> struct(
    coalesce(item.due_date, {_MAX_DATE}) AS due,
    coalesce({ist_day("item.fully_paid_at")}, {_MAX_DATE}) AS paid,
    item.principal_due_paise AS principal,
    item.emi_due_paise
        - if(item.fully_paid_at IS NULL, least(item.paid_paise, item.emi_due_paise), 0) AS owed))"""
_DPD_BUCKET_EXPR = """CASE WHEN npa_since_date IS NOT NULL THEN 'NPA' WHEN dpd = 0 THEN 'CURRENT'
    WHEN dpd <= 30 THEN 'SMA_0' WHEN dpd <= 60 THEN 'SMA_1' ELSE 'SMA_2' END"""


def _array_sum(array_expr: str) -> str:
    return (
        f"aggregate({array_expr}, 0L, (so_far, amount) -> so_far + coalesce(amount, 0))"
    )


def _get_open_loans(
    loans: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Return loans open on any day in the range, with their candidate NPA transition dates.

    ``npa_starts`` holds the dates on which an unpaid installment exceeds the NPA threshold.
    ``clear_days`` holds the dates on which a payment clears all arrears.
    """
    npa_start_date = f"greatest(item.due + {NPA_AFTER_DAYS}, disbursal_date)"
    is_overdue_on_day = "exists(dues, item -> item.due <= day AND day < item.paid)"
    return (
        loans.selectExpr(
            "*",
            f"greatest(disbursal_date, {literal(start_date)}) AS open_from",
            f"least(closed_date - 1, written_off_date - 1, {literal(end_date)}) AS open_to",
        )
        .filter("disbursal_date IS NOT NULL AND open_from <= open_to")
        .selectExpr("*", f"{_DUES_EXPR} AS dues")
        .selectExpr(
            "*",
            f"transform(filter(dues, item -> {npa_start_date} < item.paid), item -> {npa_start_date}) "
            "AS npa_starts",
        )
        .selectExpr(
            "*",
            f"filter(dues.paid, day -> size(npa_starts) > 0 AND NOT {is_overdue_on_day}) AS clear_days",
        )
    )


def _compute_positions(open_loans: DataFrame, intervals_expr: str) -> DataFrame:
    """Return one row per loan and ``(from_day, to_day)`` interval.

    Assumes no installment falls due or is paid within an interval after its first day.
    """
    is_uncured = "NOT exists(clear_days, day -> day BETWEEN start AND from_day)"
    return (
        open_loans.selectExpr(
            "*", f"inline(if(size(dues) > 0, {intervals_expr}, NULL))"
        )
        .selectExpr("*", "filter(dues, item -> item.paid > from_day) AS unpaid")
        .selectExpr("*", "filter(unpaid, item -> item.due <= from_day) AS overdue")
        .selectExpr(
            *_LOAN_COLUMNS,
            "disbursal_date",
            "closed_date",
            "written_off_date",
            "principal_paise",
            "from_day",
            "to_day",
            f"{_array_sum('unpaid.principal')} AS pos_paise",
            f"{_array_sum('overdue.owed')} AS overdue_paise",
            "bigint(size(overdue)) AS installments_overdue",
            "array_min(overdue.due) AS oldest_overdue_due_date",
            f"array_min(filter(npa_starts, start -> {is_uncured})) AS npa_from",
        )
    )


def _compute_position_history(
    open_loans: DataFrame, condition: str = "true"
) -> DataFrame:
    change_dates = (
        "filter(dues.due || dues.paid, day -> day > open_from AND day <= open_to)"
    )
    interval_starts = f"if({condition}, sort_array(array_union(array(open_from), {change_dates})), NULL)"
    return _compute_positions(
        open_loans.selectExpr("*", f"{interval_starts} AS starts"),
        "transform(starts, (day, n) -> "
        "struct(day AS from_day, coalesce(get(starts, n + 1) - 1, open_to) AS to_day))",
    )


def _dpd(date_expr: str) -> str:
    return f"coalesce(datediff({date_expr}, oldest_overdue_due_date) + 1, 0)"


def _add_dpd_buckets(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr(
        "* EXCEPT (npa_since_date)",
        f"{_DPD_BUCKET_EXPR} AS dpd_bucket",
        "npa_since_date IS NOT NULL AS is_npa",
        "npa_since_date",
    )


def _explode_to_daily(positions: DataFrame) -> DataFrame:
    day_numbers = (
        "explode(sequence(unix_date(from_day), unix_date(to_day))) AS day_number"
    )
    daily_positions = positions.selectExpr(
        "*", f"{month_of('disbursal_date')} AS cohort_month"
    ).selectExpr("*", day_numbers)
    return _add_dpd_buckets(
        daily_positions.selectExpr(
            "*", "date_from_unix_date(day_number) AS as_of_date"
        ).selectExpr(
            "as_of_date",
            *_LOAN_COLUMNS,
            "disbursal_date",
            "cohort_month",
            f"{month_boundaries('disbursal_date', 'as_of_date')} AS mob",
            "principal_paise",
            "pos_paise",
            "overdue_paise",
            "installments_overdue",
            "oldest_overdue_due_date",
            f"{_dpd('as_of_date')} AS dpd",
            "if(npa_from <= as_of_date, npa_from, NULL) AS npa_since_date",
        )
    )


def build_daily_snapshots(
    loans: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Build a day-end snapshot of every open loan for each day in the range.

    If ``start_date`` is None, snapshots begin at disbursal. Each schedule is evaluated once per
    change rather than once per day.
    """
    return _explode_to_daily(
        _compute_position_history(_get_open_loans(loans, start_date, end_date))
    )


def _build_snapshots_for_days(open_loans: DataFrame, dates_expr: str) -> DataFrame:
    intervals_expr = (
        f"transform({dates_expr}, day -> struct(day AS from_day, day AS to_day))"
    )
    return _explode_to_daily(_compute_positions(open_loans, intervals_expr))


def build_snapshot_for_day(loans: DataFrame, as_of_date: date) -> DataFrame:
    """Return the `build_daily_snapshots` rows for a single day."""
    return _build_snapshots_for_days(
        _get_open_loans(loans, as_of_date, as_of_date), "array(open_from)"
    )


def build_month_end_snapshots(
    loans: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Return the `build_daily_snapshots` rows for only the month ends in the range."""
    return _build_snapshots_for_days(
        _get_open_loans(loans, start_date, end_date), month_ends("open_from", "open_to")
    )


def carry_forward_npa(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Carry NPA status forward from the previous day's published snapshot into the current one.

    This prevents late-arriving payments from changing the start date of a reported NPA spell.
    """
    reported_npa = previous.filter("is_npa").selectExpr(
        "loan_id", "npa_since_date AS reported_since"
    )
    npa_since_expr = f"""CASE WHEN dpd > 0 AND reported_since IS NOT NULL THEN reported_since
                     WHEN dpd > {NPA_AFTER_DAYS} THEN as_of_date END AS npa_since_date"""
    base_columns = [
        c
        for c in current.columns
        if c not in ("dpd_bucket", "is_npa", "npa_since_date")
    ]
    return _add_dpd_buckets(
        current.join(reported_npa, "loan_id", "left").selectExpr(
            *base_columns, npa_since_expr
        )
    )


def flag_restated(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return stored snapshot rows with ``is_restated`` set where the recomputed metrics differ."""
    join_keys = ["as_of_date", "loan_id"]
    metrics = ["pos_paise", "overdue_paise", "dpd", "dpd_bucket"]
    metrics_struct = f"struct({', '.join(metrics)})"
    return stored.join(
        recomputed.selectExpr(*join_keys, f"{metrics_struct} AS now"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        *metrics,
        "is_npa",
        "npa_since_date",
        f"NOT (now <=> {metrics_struct}) AS is_restated",
    )


def find_first_changed_day(stored: DataFrame, recomputed: DataFrame) -> date | None:
    """Return the first day on which two snapshots differ. Only one checksum per day is shuffled."""
    row_hash = f"xxhash64({', '.join(stored.columns)})"
    checksums = (
        union_by_name(stored, recomputed)
        .groupBy("as_of_date")
        .agg(*named_columns(odd=f"bit_xor({row_hash})"))
    )
    return checksums.filter("odd != 0").selectExpr("min(as_of_date)").first()[0]


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ADDED, REMOVED and CHANGED snapshot rows with their before and after metrics."""
    join_keys = ["as_of_date", "loan_id"]
    sides = ("before", "after")
    metrics = ("pos_paise", "overdue_paise", "dpd", "dpd_bucket", "npa_since_date")
    old, new = (
        snapshot.selectExpr(*join_keys, f"struct({', '.join(metrics)}) AS {side}")
        for snapshot, side in zip((before, after), sides)
    )
    return (
        old.join(new, join_keys, "full")
        .filter("NOT (before <=> after)")
        .selectExpr(
            *join_keys,
            """CASE WHEN before IS NULL THEN 'ADDED' WHEN after IS NULL THEN 'REMOVED'
                    ELSE 'CHANGED' END AS change_type""",
            *(
                f"{side}.{metric} AS {metric}_{side}"
                for metric in metrics
                for side in sides
            ),
        )
    )


def npa_spells(loans: DataFrame, end_date: date) -> DataFrame:
    """Return each contiguous NPA period up to ``end_date`` and the reason it ended."""
    positions = _compute_position_history(
        _get_open_loans(loans, None, end_date), "size(npa_starts) > 0"
    )
    spells = (
        positions.groupBy(
            "loan_id", "npa_from", "lender_id", "closed_date", "written_off_date"
        )
        .agg(
            *named_columns(
                last_npa_date="max(to_day)",
                max_dpd=f"max({_dpd('to_day')})",
                entry_pos_paise="max(if(npa_from BETWEEN from_day AND to_day, pos_paise, NULL))",
            )
        )
        .filter("npa_from <= last_npa_date")
    )
    return spells.selectExpr(
        "loan_id",
        "npa_from AS npa_since_date",
        "last_npa_date",
        "datediff(last_npa_date, npa_from) + 1 AS npa_days",
        "max_dpd",
        "entry_pos_paise",
        "lender_id",
        f"""CASE last_npa_date WHEN {literal(end_date)} THEN 'OPEN'
                               WHEN written_off_date - 1 THEN 'WRITTEN_OFF'
                               WHEN closed_date - 1 THEN 'CLOSED'
                               ELSE 'CURED' END AS ended_by""",
    )


def _dates_reaching_dpd(dpd: int, condition: str = "true") -> str:
    """Return SQL for the date each installment reaches the given DPD, or null if paid by then."""
    dpd_date = f"item.due_date + {dpd - 1}"
    is_unpaid = f"({ist_day('item.fully_paid_at')} <= {dpd_date}) IS NOT TRUE"
    return f"transform(installments, item -> if({condition} AND {is_unpaid}, {dpd_date}, NULL))"


def compute_milestones(loans: DataFrame) -> DataFrame:
    """Return each loan's first date at every DPD milestone and its first-payment default (fpd30).

    Dates are derived from the schedule alone, so late-arriving payments correct them. Future
    dates are projections; consumers should compare them with their own as-of date.
    """
    return loans.selectExpr(
        *_LOAN_COLUMNS,
        f"{month_of('disbursal_date')} AS cohort_month",
        "disbursal_date",
        "principal_paise",
        "status",
        "closed_date",
        "written_off_date",
        "status = 'CANCELLED' AS is_cancelled_cooling_off",
        "array_min(installments.due_date) AS first_due_date",
        *(
            f"array_min({_dates_reaching_dpd(dpd)}) AS first_dpd{dpd}_date"
            for dpd in MILESTONE_DPDS
        ),
        f"array_max({_dates_reaching_dpd(31, 'item.installment_no = 1')}) AS fpd30_date",
        "last_event_id",
    )
