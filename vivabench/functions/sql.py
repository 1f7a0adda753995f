"""Helpers for building SQL expressions and safely embedding Python values in them."""

from collections.abc import Iterable
from datetime import datetime, timezone


def literal(value: str | int | float | bool | datetime | None) -> str:
    """Format a value as a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape the dollar sign because Spark applies ${...} variable substitution to SQL text.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ'{to_utc(value).isoformat()}'"
    if isinstance(value, float):
        return f"DOUBLE('{value!r}')"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote an arbitrary column or field name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def listed(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def array_literal(values: Iterable) -> str:
    """Format values as a SQL array literal."""
    return f"array({listed(map(literal, values))})"


def is_in(expression: str, values: Iterable) -> str:
    """Check whether the expression equals one of the values; false if ``values`` is empty."""
    in_list = listed(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def to_comma_separated(array_expr: str) -> str:
    """Sort an array of strings and join it with commas, skipping nulls."""
    return f"array_join(sort_array({array_expr}), ',')"


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Catalyst inlines an expression into every filter that references its column. It cannot do so through a generator,
    so an expensive expression is evaluated once per row regardless of how many filters use it.
    """
    return f"explode(array({expression}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
