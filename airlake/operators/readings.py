"""Hourly and raw readings from landed pulls, and operations on reading tables."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators.joins import semi_join_checked
from airlake.operators.pulls import MAX_PAGES, pull_results

# The backfill range of the hourly pull (both ends included), as the request
# texts give it.
BACKFILL_FROM = "2016-01-01T00:00:00Z"
BACKFILL_TO = "2025-07-31T23:59:59Z"


def flatten_hourly(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every accepted result of every ``hours`` pull as a nine-column reading."""
    return pull_results(pages, "hours", max_pages).select(*schemas.READING_COLUMNS)


def raw_measurements(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every accepted result of every ``measurements`` pull (raw, un-averaged)."""
    return pull_results(pages, "measurements", max_pages).select(*schemas.READING_COLUMNS)


def select_sensors(data: DataFrame, sensors: DataFrame, first_n: int | None = None) -> DataFrame:
    """Rows of ``data`` whose ``sensor_id`` is one of ``sensors`` (each read once).

    With ``first_n``, only the ``first_n`` smallest distinct sensor ids are
    used, as in a trial run.
    """
    ids = sensors.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    if first_n is not None:
        ids = ids.orderBy("sensor_id").limit(first_n)
        return data.join(F.broadcast(ids), "sensor_id", "left_semi")
    return semi_join_checked(data, ids, ["sensor_id"])


def filter_time_range(readings: DataFrame, date_from: datetime | str | None = None,
                      date_to: datetime | str | None = None,
                      column: str = "datetime_from_utc") -> DataFrame:
    """Readings with ``column`` in the closed range; either bound is optional.

    With any bound set, readings with a null time drop out.
    """
    ts = F.col(column)
    if date_from is not None:
        readings = readings.where(ts >= _instant(date_from))
    if date_to is not None:
        readings = readings.where(ts <= _instant(date_to))
    return readings


def _instant(value: datetime | str):
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def backfill(pages: DataFrame, sensors: DataFrame, date_from: str | None = BACKFILL_FROM,
             date_to: str | None = BACKFILL_TO, max_pages: int = MAX_PAGES,
             first_n: int | None = None) -> DataFrame:
    """The whole hourly pull: accepted readings of the chosen sensors in a range.

    The sensor restriction is applied to the landed pages before any body is
    parsed; the range is applied to the parsed readings.
    """
    chosen = select_sensors(pages.where(F.col("endpoint") == "hours"), sensors, first_n)
    return filter_time_range(flatten_hourly(chosen, max_pages), date_from, date_to)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union aligned by column name; duplicates kept, empty inputs allowed."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def as_readings(df: DataFrame) -> DataFrame:
    """The nine reading columns, cast to the reading schema, in table order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.READINGS.fields])
