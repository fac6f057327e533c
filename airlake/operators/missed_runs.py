"""What daily runs would have appended, found in one pass instead of a replay of every day.

What a pull's pages count for changes only on days on which one of them lands: a landing
counts from its own day until a later landing of the same page replaces it. So the page
rules are applied to each pull as it stood on each of those days. Every landing then has a
first day on which it was accepted, and every sensor hour the first day on which any
landing offered it. That is the run that would have appended it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import pulls


def first_accepted(landings: DataFrame, first_day: date, max_pages: int = pulls.MAX_PAGES) -> DataFrame:
    """``response_id, run_date`` of all landings that a daily run accepts, with the first such run.

    ``landings`` are :func:`airlake.operators.pulls.page_meta` rows. Runs begin on
    ``first_day``, which sees all that landed before.
    """
    own = landings.withColumn("day", F.greatest(F.to_date("fetched_at"), F.lit(first_day)))
    page = Window.partitionBy(*pulls.PULL_KEYS, "page").orderBy("fetched_at", "response_id")
    days = F.collect_set("day").over(Window.partitionBy(*pulls.PULL_KEYS))       # of one pull's landings
    counted = own.withColumn("replaced", F.lead("day").over(page)).withColumn("days", days)
    states = counted.withColumn("run_date", F.explode(F.filter(
        "days", lambda d: (d >= F.col("day")) & (F.col("replaced").isNull() | (d < F.col("replaced"))))))
    accepted = pulls.outcomes_of(states.drop("days", "day", "replaced"), max_pages, [*pulls.PULL_KEYS, "run_date"])
    return accepted.where("accepted").groupBy("response_id").agg(F.min("run_date").alias("run_date"))


def first_counted(landed: DataFrame, first_day: date, max_pages: int = pulls.MAX_PAGES) -> DataFrame:
    """One reading for each sensor hour, with the ``run_date`` of the first daily run that finds it.

    ``landed`` is what :func:`airlake.operators.pulls.landed_readings` gives, written, as it is
    read twice. Of the readings that a run finds for one hour, the greatest by the other
    columns in table order is taken, nulls lowest. Readings without sensor or hour are left out.
    """
    days = first_accepted(landed.drop("readings"), first_day, max_pages)
    rows = landed.join(days, "response_id").select("sensor_id", "run_date", F.inline("readings")).where(
        "sensor_id is not null and datetime_from_utc is not null")
    others = [c for c in schemas.READING_COLUMNS if c not in schemas.READING_KEY]
    earliest = F.struct((-F.unix_date("run_date")).alias("day"), "run_date", *others)
    best = rows.groupBy(*schemas.READING_KEY).agg(F.max(earliest).alias("best"))
    return best.select(*schemas.READING_KEY, "best.run_date", *[f"best.{c}" for c in others]).select(
        *schemas.READING_COLUMNS, "run_date")
