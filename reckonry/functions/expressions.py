"""Helpers for building SQL expressions from Python values and column names."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape "{" because Spark applies ${name} variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` arguments."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression to prevent predicate pushdown from re-evaluating it.

    The optimizer inlines an expression into every filter that uses it and pushes those filters
    down to the scan. Producing the value from a single-row generator blocks this optimization.
    """
    return f"explode(array({expr}))"


def literal(value: str | int | date | None) -> str:
    """Format a Python value as a SQL literal. Datetimes are naive and assumed to be UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return str(value)


def is_in(column: str, values: Iterable[str | int | date]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"({column} IN ({literals}))" if literals else "false"


def between(column: str, lower_bound: str | date, upper_bound: str | date) -> str:
    """Build a ``BETWEEN`` predicate with inclusive bounds."""
    return f"({column} BETWEEN {literal(lower_bound)} AND {literal(upper_bound)})"


def total(amount: str, where: str | None = None) -> str:
    """Build a sum that ignores nulls and returns 0 instead of null when there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"
