"""Strict parsers for string columns. Unlike Spark's casts, they reject padding, 'NaN' and '1d'."""

from __future__ import annotations

from sparkmon.functions.sql import literal

ASCII_SPACE = " \t\n\r\f\v"

DIGITS = r"[0-9]+"
INTEGER = r"[+-]?[0-9]+"
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL = PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]+)?"


def matches(text: str, pattern: str) -> str:
    """Build a predicate that is true if the entire string matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def strip(text: str) -> str:
    """Trim leading and trailing ASCII whitespace."""
    return f"btrim({text}, {literal(ASCII_SPACE)})"


def as_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an optionally signed integer. Invalid or out-of-range values become null."""
    return f"IF({matches(text, INTEGER)}, try_cast({text} AS {sql_type}), NULL)"


def as_double(text: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent. Other values become null."""
    number = f"try_cast({text} AS double)"
    return f"IF({matches(text, DECIMAL)} AND abs({number}) < double('inf'), {number}, NULL)"


def as_boolean(text: str) -> str:
    """Parse 'True' or 'False' as a boolean. Other values become null."""
    return f"CASE {text} WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END"


def as_type(text: str, sql_type: str) -> str:
    """Parse text as string, int, bigint, double or boolean. Empty or invalid values become null."""
    if sql_type == "string":
        return f"IF({text} = '', NULL, {text})"
    if sql_type in ("int", "bigint"):
        return as_integer(text, sql_type)
    if sql_type == "double":
        return as_double(text)
    if sql_type == "boolean":
        return as_boolean(text)
    raise ValueError(f"cannot read text as {sql_type}")
