"""Strict parsers for external input. Each accepts one format and returns null for anything else.

``try_cast`` alone is too permissive for financial data. It parses ``' 12'`` as 12 and ``'2025'``
as a date, so every parser validates the format first.
"""

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regex pattern."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def integer(text: str) -> str:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return f"if({matches_pattern(text, '-?[0-9]+')}, try_cast({text} AS BIGINT), NULL)"


def iso_date(text: str) -> str:
    """Parse a valid date in YYYY-MM-DD format."""
    return f"if({matches_pattern(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def utc_time(text: str) -> str:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset as a ``TIMESTAMP_NTZ`` in UTC."""
    has_second_precision = matches_pattern(
        text, _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d+)?" + _TIMEZONE_PATTERN
    )
    has_minute_precision = matches_pattern(
        text, _DATE_PATTERN + r"T\d\d:\d\d" + _TIMEZONE_PATTERN
    )
    with_seconds = (
        f"CASE WHEN {has_second_precision} THEN {text} "
        f"WHEN {has_minute_precision} THEN overlay({text}, ':00', 17, 0) END"
    )
    micros = f"unix_micros(try_cast({with_seconds} AS TIMESTAMP_LTZ))"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"


def cell(text: str) -> str:
    """Trim spaces from a spreadsheet cell, returning null if it is blank."""
    return f"nullif(trim({text}), '')"


def extract_partition_value(path: str, name: str) -> str:
    """Extract the value of a ``name=value`` partition from a path; empty string if absent."""
    return f"regexp_extract({path}, '{name}=([^/]*)', 1)"


def extract_partition_date(path: str, name: str) -> str:
    """Extract the date of a ``name=YYYY-MM-DD`` partition from a path."""
    return iso_date(extract_partition_value(path, name))
