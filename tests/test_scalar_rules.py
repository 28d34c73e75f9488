from datetime import date, datetime

import pytest

from reckonry.errors import ReckonryError
from reckonry.functions import business_days as calendar
from reckonry.functions import json_text, money, parsing
from reckonry.functions.expressions import literal
from reckonry.operators.access import pseudonymize
from tests.builders import at, day


@pytest.fixture
def check(spark):
    """Check a SQL rule against ``{input: expected}`` cases; pass multiple inputs as a tuple."""

    def check_rule(rule, cases: dict) -> None:
        inputs = [args if isinstance(args, tuple) else (args,) for args in cases]
        values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in inputs)
        columns = [f"col{n + 1}" for n in range(len(inputs[0]))]
        actual = spark.sql(
            f"SELECT {rule(*columns)} FROM VALUES {values_sql}"
        ).collect()
        assert dict(zip(cases, (result for (result,) in actual))) == cases

    return check_rule


def test_rupee_strings_convert_to_exact_paise(check):
    exact = {
        "1499.50": 149950,
        " 7 ": 700,
        "+0.1": 10,
        "1.15": 115,
        "9" * 15: 10**17 - 100,
    }
    rounded = {
        "12.345": 1235,
        "-12.345": -1235,
        "0.00" + "4" * 60: 0,
        "9" * 15 + ".999": 10**17,
    }
    invalid = [
        "",
        ".5",
        "5.",
        "1,000",
        "1e3",
        "Rs 5",
        "\t5",
        "5\n",
        "१२",
        "1" * 16,
        None,
    ]
    check(money.rupees_to_paise, exact | rounded | dict.fromkeys(invalid))


def test_shares_round_half_away_from_zero_without_overflow(check):
    check(
        money.share,
        {(25, 200): 1, (24, 200): 0, (-25, 200): -1, (2**62, 10_000): 2**62},
    )


def test_integer_parsing_requires_plain_digits_in_bigint_range(check):
    invalid = [str(2**63), "+1", " 1", "1.0", "", "n/a"]
    check(
        parsing.integer,
        {"007": 7, "-5": -5, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid),
    )


def test_date_parsing_requires_valid_full_iso_date(check):
    invalid = [
        "2025-02-29",
        "2025-6-1",
        "2025",
        " 2025-06-01",
        "2025-06-01T00:00:00",
        "0000-01-01",
    ]
    check(parsing.iso_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_timestamp_parsing_requires_timezone_and_converts_to_utc(check):
    valid = {
        "2025-06-30T00:10:00+05:30": at("2025-06-29 18:40"),
        "2025-03-09T02:30:00.25Z": at("2025-03-09 02:30:00.25"),
        "2025-06-30T10:00-0400": at("2025-06-30 14:00"),
    }
    invalid = [
        "2025-06-30T10:00:00",
        "2025-06-30",
        "2025-06-31T10:00:00Z",
        "2025-06-30T25:00:00Z",
    ]
    check(parsing.utc_time, valid | dict.fromkeys(invalid))


def test_is_json_object_accepts_only_one_complete_object(check):
    # The invalid inputs are synthetic.
    invalid = [
        None,
        "",
        "{",
        "[]",
        "[{}]",
        "null",
        "{} x",
        "{}{}",
        "{},{}",
        "{'a':1}",
        '{"a":1,}',
    ]
    invalid += ['{"a":NaN}', '{"a":01}', '{"a":"\n"}', "{a:1}"]
    invalid += ["{},null] junk", "{},null]} junk", '{}],"items":[{}', "{}]}", '""', "5"]
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    check(
        json_text.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_business_day_rolls_over_at_midnight_ist(check):
    before_midnight = at("2025-06-29 18:29:59.999999")
    midnight = at("2025-06-29 18:30")
    check(
        calendar.ist_day,
        {before_midnight: day("2025-06-29"), midnight: day("2025-06-30")},
    )


def test_months_and_minutes_count_boundaries_not_durations(check):
    check(
        calendar.month_boundaries,
        {
            (day("2025-01-31"), day("2025-02-01")): 1,
            (day("2024-12-01"), day("2024-12-31")): 0,
        },
    )
    before = at("2025-03-09 01:59:59")
    after = at("2025-03-09 03:00")
    check(calendar.minute_boundaries, {(before, after): 61, (after, before): -61})


def test_month_closes_after_second_working_day_of_next_month(check):
    close_dates = {
        "2025-03": "04-02",
        "2025-07": "08-04",
        "2025-01": "02-04",
        "2025-05": "06-03",
    }
    cases = {
        day(f"{month}-01"): at(f"2025-{close_date} 18:30")
        for month, close_date in close_dates.items()
    }
    check(calendar.closing_time, cases)
    assert {month: calendar.get_month_close_time(month) for month in cases} == cases
    assert [
        calendar.last_closed_month(close_time) for close_time in cases.values()
    ] == list(cases)


def test_strings_round_trip_through_sql_literals(check):
    check(
        str,
        {text: text for text in ("it's", "back\\slash", "${spark.master}", "नमस्ते")},
    )


def test_pseudonyms_depend_on_the_secret(spark):
    first_expr, second_expr = (
        pseudonymize("'a'", secret) for secret in ("made-up key", "another made-up key")
    )
    tokens = spark.sql(f"SELECT {first_expr}, {second_expr}").first()
    assert tokens[0] != tokens[1] and "a" not in tokens[0] + tokens[1]


def test_pseudonymize_requires_secret():
    with pytest.raises(ReckonryError, match="secret"):
        pseudonymize("'a'", "")


def test_subtract_months_clamps_to_month_end():
    assert calendar.subtract_months(day("2025-03-31"), 13) == day("2024-02-29")


@pytest.mark.parametrize("given", [None, "", "yesterday", datetime(2025, 6, 30)])
def test_require_date_rejects_missing_or_invalid_input(given):
    with pytest.raises(ValueError):
        calendar.require_date(given)
