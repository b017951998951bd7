"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def timestamp_literal(dt: datetime) -> str:
    """Build a SQL timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    since_epoch = aware_dt - datetime.fromtimestamp(0, UTC)
    return f"timestamp_micros({since_epoch // timedelta(microseconds=1)}L)"


def period_index(ts: str, seconds: int) -> str:
    """Return the index of the epoch-aligned period of the given length that contains ``ts``."""
    period_micros = f"{seconds * MICROS_PER_SECOND}L"
    return f"((unix_micros({ts}) - pmod(unix_micros({ts}), {period_micros})) DIV {period_micros})"


def period_start(ts: str, seconds: int) -> str:
    """Truncate ``ts`` to the start of its epoch-aligned period."""
    return f"timestamp_seconds({period_index(ts, seconds)} * {seconds})"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(ts, DAY)}))"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"
