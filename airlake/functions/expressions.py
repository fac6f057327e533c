"""Scalar expressions used across the operators.

Every function returns a ``Column`` built from ``pyspark.sql.functions``, so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: Column) -> Column:
    """Parse ISO-8601 UTC text to a timestamp; null when absent or unparseable.

    ``2024-01-01T00:00:00Z``, ``2024-01-01T00:00:00+00:00`` and the staging
    form ``2024-01-01 00:00:00+00:00`` give the same instant.
    """
    return F.try_to_timestamp(text)


def request_window(request: Column) -> tuple[Column, Column]:
    """The requested time window of a pull, as the text the request carried.

    Pulls spell the bounds ``datetime_from``/``datetime_to``; some older pulls
    use ``date_from``/``date_to`` with dates only.
    """
    window_from = F.coalesce(request.getItem("datetime_from"), request.getItem("date_from"))
    window_to = F.coalesce(request.getItem("datetime_to"), request.getItem("date_to"))
    return window_from, window_to


def window_bounds(window_from: Column, window_to: Column) -> tuple[Column, Column]:
    """First and last instant of a requested window, both included; null where a bound is open.

    Bounds are UTC unless they carry an offset. An end that is only a date means that whole
    day. A text that is no time leaves its side open.
    """
    end = utc_instant(window_to)
    whole_day = window_to.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$")
    return utc_instant(window_from), F.when(whole_day, end + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")).otherwise(end)


def label_date(text: Column) -> Column:
    """``yyyyMMdd`` of a date or date-time text as written, with no zone shift.

    ``2025-07-31T23:59:59Z`` gives ``20250731`` and so does ``2025-07-31``.
    The wall-clock part is read as a ``timestamp_ntz`` so that an offset in
    the text never moves the date.
    """
    wall = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})", 1)
    parsed = F.try_to_timestamp(F.nullif(wall, F.lit("")), F.lit("yyyy-MM-dd"))
    return F.date_format(parsed, "yyyyMMdd")


def job_id_for(start: Column) -> Column:
    """Ledger job id ``job_yyyyMMdd_HHmmss`` of a UTC start instant."""
    return F.concat(F.lit("job_"), F.date_format(start, "yyyyMMdd_HHmmss"))


def whole_hours_between(start: datetime, end: datetime) -> int:
    """Whole hours elapsed between two instants (a constant for a report)."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=timezone.utc)
    if end.tzinfo is None:
        end = end.replace(tzinfo=timezone.utc)
    return int((end - start).total_seconds() // 3600)


def parse_utc_literal(text: str) -> datetime:
    """A Python UTC datetime from ISO text with ``Z``."""
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
