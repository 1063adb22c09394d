"""String and key expressions. Like all expression builders in this package, they take and return Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quoted(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Iterable[str]) -> str:
    """Check whether a string is in ``values``; null for null input."""
    return f"{column} IN ({', '.join(map(quoted, values))})"


def is_not_in(column: str, values: Iterable[str]) -> str:
    """Check whether a string is not in ``values``; true for null input."""
    return f"({is_in(column, values)}) IS NOT TRUE"


def trimmed(column: str) -> str:
    """Trim surrounding spaces, returning null if the result is empty."""
    return f"CASE WHEN trim({column}) != '' THEN trim({column}) END"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first matching condition. Used to assign error reasons, statuses and classes."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def bind_variable(name: str, value: str, expression: str) -> str:
    """Bind ``name`` to ``value`` within ``expression`` so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def hash_key(*columns: str) -> str:
    """Return the hex SHA-256 of the values joined by ``|``, treating nulls as empty strings."""
    parts = ", ".join(f"coalesce(cast({column} AS string), '')" for column in columns)
    return f"sha2(concat_ws('|', {parts}), 256)"
