"""Numeric expressions and aggregates shared across reports."""

from __future__ import annotations

MONEY = "decimal(38,12)"


def to_money(column: str) -> str:
    """Cast a double to ``MONEY`` via its shortest decimal form, rounded half up to 12 places; null on overflow.

    Before Java 19, very large doubles are formatted with extra digits, so lower precisions are tried first.
    """
    candidates = (
        f"format_string('%.{digits - 1}e', {column})" for digits in (15, 16, 17)
    )
    branches = " ".join(
        f"WHEN try_cast({candidate} AS double) = {column} THEN {candidate}"
        for candidate in candidates
    )
    return (
        f"CASE WHEN abs({column}) >= 1e15 THEN try_cast(CASE {branches} END AS {MONEY}) "
        f"ELSE cast({column} AS {MONEY}) END"
    )


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if the denominator is zero."""
    return f"try_divide(cast({numerator} AS double), {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Return :func:`ratio` as a percentage."""
    return ratio(f"100D * ({numerator})", denominator)


def percentiles(column: str, **quantiles: float) -> dict[str, str]:
    """Build named approximate percentiles of a column from a single mergeable, bounded-size sketch.

    Each result is an actual column value whose rank is within 0.01 percent of the exact rank.
    """
    sketch = f"percentile_approx({column}, array({', '.join(f'{q}D' for q in quantiles.values())}), 10000)"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}


def latest_non_null(column: str, time_column: str) -> str:
    """Return the latest non-null value by ``time_column``, breaking ties by the greatest value."""
    return f"max(CASE WHEN {column} IS NOT NULL THEN struct({time_column}, {column} AS value) END).value"
