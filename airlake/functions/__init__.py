"""Column expressions shared by the operators (all JVM-side built-ins)."""

from airlake.functions.expressions import (
    job_id_for,
    label_date,
    parse_utc_literal,
    request_window,
    utc_instant,
    whole_hours_between,
    window_bounds,
)

__all__ = [
    "job_id_for",
    "label_date",
    "parse_utc_literal",
    "request_window",
    "utc_instant",
    "whole_hours_between",
    "window_bounds",
]
