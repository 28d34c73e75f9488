"""Money arithmetic. Amounts are integer paise and are never converted to floating point."""

from reckonry.functions.parsing import matches_pattern

_RUPEES_PATTERN = r" *[+-]?\d{1,15}(\.\d+)? *"


def rupees_to_paise(text: str) -> str:
    """Convert rupees such as ``1499.50`` to paise, rounded half away from zero; null if invalid."""
    rupees = f"try_cast({text} AS DECIMAL(18, 2))"
    return f"if({matches_pattern(text, _RUPEES_PATTERN)}, CAST({rupees} * 100 AS BIGINT), NULL)"


def share(paise: str, basis_points: str | int) -> str:
    """Apply a rate in basis points to an amount, rounding half away from zero."""
    scaled = f"(CAST({paise} AS DECIMAL(19, 0)) * {basis_points})"
    return f"(({scaled} + if({scaled} < 0, -5000, 5000)) div 10000)"
