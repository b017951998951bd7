"""Helpers for quoting identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from numbers import Integral, Real


def quote_identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote several column names."""
    return [quote_identifier(name) for name in names]


def literal(value: object) -> str:
    """Render None, a boolean, a number, a string or a list of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return f"({value})"
    if isinstance(value, Real):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        # Escape dollar signs because Spark substitutes ${...} variables before parsing.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, (list, tuple)):
        return array(literal(item) for item in value)
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(fields: dict[str, str]) -> str:
    """Build a struct from the given field names and expressions."""
    args = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({args})"


def present(items: Iterable[str]) -> str:
    """Build an array from the given expressions, dropping nulls and preserving order."""
    return f"array_compact({array(items)})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build a null-safe IN predicate that is true if ``value`` is in ``choices`` and false otherwise."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "FALSE"


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a select list."""
    return [
        f"{value} AS {quote_identifier(name)}" for name, value in expressions.items()
    ]


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def severity(alert_condition: str, warn_condition: str) -> str:
    """Build a CASE expression that yields 'alert' or 'warn' for the first true condition, otherwise 'none'."""
    return f"CASE WHEN {alert_condition} THEN 'alert' WHEN {warn_condition} THEN 'warn' ELSE 'none' END"
