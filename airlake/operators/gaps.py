"""Why hours are missing from the sensors' histories.

Windows of pulls overlap, and each can span years. So they aren't expanded into hours:
each window, and each hour with a reading, becomes a step up where it begins and a step
down where it ends. Steps of one sensor and hour are added up first, so that a sensor has
at most one row for each hour of the range, however many pulls it has. One pass over them
in order knows what covers each stretch of hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import window_bounds
from airlake.operators import pulls

PRESENT = "present"
NO_DATA = "no_data"
NOT_REQUESTED = "not_requested"
END = "end"     # of the range
# What an hour is, by the first of these that covers it; reasons to stop in alphabetical order.
COVERS = [PRESENT, NO_DATA, pulls.BAD_BODY, pulls.HTTP_ERROR, pulls.MISSING_PAGE, pulls.PAGE_CAP]
HOUR_MICROS = 3_600_000_000


def _hours_since(first: datetime, time: Column) -> Column:
    return (F.unix_micros(time) - F.unix_micros(F.lit(first))) / HOUR_MICROS


def _steps(stretches: DataFrame, hours: int) -> DataFrame:
    """Steps of ``sensor_id, low, high, cover``: hours ``low`` to ``high``, both included, cut to the range."""
    cut = stretches.withColumns({"low": F.greatest("low", F.lit(0)), "high": F.least("high", F.lit(hours - 1))})
    ends = F.array(F.struct(F.col("low").alias("hour"), F.lit(1).alias("step")),
                   F.struct((F.col("high") + 1).alias("hour"), F.lit(-1).alias("step")))
    return cut.where("low <= high").select("sensor_id", "cover", F.inline(ends))


def accepted_times(pages: DataFrame, max_pages: int = pulls.MAX_PAGES) -> DataFrame:
    """Outcomes of landed hourly pages, with the ``times`` of their readings in place of the readings."""
    times = F.transform("readings", lambda r: r["datetime_from_utc"])
    return pulls.outcomes_of(pulls.landed_readings(pages).withColumn("times", times).drop("readings"), max_pages)


def gaps_by_cause(sensors: DataFrame, outcomes: DataFrame, first: datetime, hours: int,
                  max_pages: int = pulls.MAX_PAGES) -> DataFrame:
    """Runs of missing hours with one cause: ``sensor_id, gap_start, gap_hours, cause``.

    ``sensors`` has each ``sensor_id`` once, ``outcomes`` is what :func:`accepted_times` gives
    for their pages; it is read twice. The range is ``hours`` hours from ``first``. An hour is
    missing if no accepted reading begins in it. Its cause is ``no_data`` if a pull has read
    it: an exhausted pull has read its window, any other its window up to the latest reading
    it got. Otherwise the cause is why a pull stopped whose window holds the hour, or
    ``not_requested``. A sensor's gaps and its hours with readings add up to ``hours``.
    """
    latest = F.max(F.when(F.col("accepted"), F.array_max("times")))
    report = pulls.report_of(outcomes, max_pages, {"latest": latest})
    start, end = window_bounds(F.col("window_from"), F.col("window_to"))
    windows = report.select(        # the first hour that begins in the window, and the last
        "sensor_id", "stop_reason", F.coalesce(F.ceil(_hours_since(first, start)), F.lit(0)).alias("low"),
        F.coalesce(F.floor(_hours_since(first, end)), F.lit(hours - 1)).alias("high"),
        F.floor(_hours_since(first, F.col("latest"))).alias("latest"))
    exhausted = F.col("stop_reason") == pulls.EXHAUSTED
    read = windows.where(exhausted | F.col("latest").isNotNull()).select(
        "sensor_id", "low", F.when(exhausted, F.col("high")).otherwise(F.least("high", "latest")).alias("high"),
        F.lit(NO_DATA).alias("cover"))
    stopped = windows.where(~exhausted).select("sensor_id", "low", "high", F.col("stop_reason").alias("cover"))
    times = outcomes.where("accepted").select("sensor_id", F.explode("times").alias("time")).where("time is not null")
    present = times.select("sensor_id", F.floor(_hours_since(first, F.col("time"))).alias("low")).distinct().select(
        "sensor_id", "low", F.col("low").alias("high"), F.lit(PRESENT).alias("cover"))

    ends = sensors.select("sensor_id", F.lit(None).cast("string").alias("cover"),
                          F.explode(F.array(*[F.lit(h).cast("long") for h in (0, hours)])).alias("hour"), F.lit(0).alias("step"))
    by_hour = _steps(read.union(stopped).union(present), hours).union(ends).groupBy("sensor_id", "hour").agg(
        *[F.sum(F.when(F.col("cover") == c, F.col("step")).otherwise(0)).alias(c) for c in COVERS])
    in_order = Window.partitionBy("sensor_id").orderBy("hour")
    cover = F.coalesce(*[F.when(F.sum(c).over(in_order) > 0, F.lit(c)) for c in COVERS], F.lit(NOT_REQUESTED))
    covered = by_hour.select("sensor_id", "hour", F.when(F.col("hour") < hours, cover).otherwise(END).alias("cause"))
    changes = covered.withColumn("before", F.lag("cause").over(in_order)).where("before is null or before != cause")
    runs = changes.withColumn("gap_hours", F.lead("hour").over(in_order) - F.col("hour"))
    start = F.timestamp_micros(F.unix_micros(F.lit(first)) + F.col("hour") * HOUR_MICROS)
    return runs.where(~F.col("cause").isin(PRESENT, END)).select("sensor_id", start.alias("gap_start"), "gap_hours", "cause")
