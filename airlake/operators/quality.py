"""Data-quality checks on readings: sentinels, units, DST, duplicates, revisions.

Every check is an aggregation keyed by sensor or by sensor hour. None of
them collects a group into one row: duplicates and set differences are found
by grouping on (key, value) first, which Spark pre-aggregates per map task,
so even a key with a huge number of copies costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators.joins import broadcast_if_small

# Value the API uses for "no measurement".
SENTINEL_VALUE = -999.0


def value_quality_summary(readings: DataFrame) -> DataFrame:
    """Per sensor: rows, null / negative / sentinel values, rows with no time."""
    value = F.col("value")
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(value < 0).alias("negative_values"),
        F.count_if(value == SENTINEL_VALUE).alias("sentinel_values"),
        F.count_if(F.col("datetime_from_utc").isNull()).alias("null_times"))


def unit_inventory(readings: DataFrame) -> DataFrame:
    """Rows and distinct sensors per (pollutant, units) text, exactly as written."""
    return readings.groupBy("pollutant", "units").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sensor_id").alias("sensors"))


def dst_repeated_local_hours(readings: DataFrame) -> DataFrame:
    """Local wall-clock times of a sensor that map to more than one UTC instant.

    This is the repeated hour when clocks go back in autumn: the local text
    differs only in its offset.
    """
    rows = readings.where(F.col("datetime_from_local").isNotNull()
                          & F.col("datetime_from_utc").isNotNull())
    per_wall = rows.groupBy("sensor_id", F.substring("datetime_from_local", 1, 19).alias("local_wall")
                            ).agg(F.count_distinct("datetime_from_utc").alias("n_instants"))
    return per_wall.where(F.col("n_instants") > 1)


def duplicate_reading_keys(readings: DataFrame) -> DataFrame:
    """Sensor hours stored more than once; ``exact`` when all copies are equal.

    Copies are compared as whole rows with nulls equal: the rows are grouped
    by every column first (one row per distinct copy, pre-aggregated), then
    by key.
    """
    keyed = readings.where(F.col("datetime_from_utc").isNotNull())
    distinct_rows = keyed.groupBy(*schemas.READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*schemas.READING_KEY).agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.where(F.col("n_rows") > 1).select(
        *schemas.READING_KEY, "n_rows", (F.col("_variants") == 1).alias("exact"))


def revised_values(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Sensor hours in both tables whose sets of non-null values differ.

    Both sides are tagged and unioned, grouped by (key, value) to learn which
    side holds each value, then grouped by key.
    """
    def side(df: DataFrame, in_stored: int) -> DataFrame:
        return (df.where(F.col("datetime_from_utc").isNotNull())
                .select(*schemas.READING_KEY, "value",
                        F.lit(in_stored).alias("_s"), F.lit(1 - in_stored).alias("_l")))

    both = side(stored, 1).unionByName(side(landed, 0))
    per_value = both.groupBy(*schemas.READING_KEY, "value").agg(
        F.max("_s").alias("in_s"), F.max("_l").alias("in_l"))
    has_value = F.col("value").isNotNull()
    only_one_side = has_value & (F.col("in_s") != F.col("in_l"))
    per_key = per_value.groupBy(*schemas.READING_KEY).agg(
        F.max("in_s").alias("_any_s"), F.max("in_l").alias("_any_l"),
        F.max(only_one_side.cast("int")).alias("_differs"),
        F.min(F.when(F.col("in_s") == 1, F.col("value"))).alias("stored_min"),
        F.max(F.when(F.col("in_s") == 1, F.col("value"))).alias("stored_max"),
        F.min(F.when(F.col("in_l") == 1, F.col("value"))).alias("landed_min"),
        F.max(F.when(F.col("in_l") == 1, F.col("value"))).alias("landed_max"))
    return (per_key.where((F.col("_any_s") == 1) & (F.col("_any_l") == 1) & (F.col("_differs") == 1))
            .select(*schemas.READING_KEY, "stored_min", "stored_max", "landed_min", "landed_max"))


def stored_marks(stored: DataFrame) -> DataFrame:
    """Each sensor's mark: its latest stored non-null ``datetime_from_utc``.

    One row per sensor; joined to readings it is broadcast after a size
    check, so a sensor with a large share of the readings is not shuffled
    into one task.
    """
    return (stored.where(F.col("datetime_from_utc").isNotNull())
            .groupBy("sensor_id").agg(F.max("datetime_from_utc").alias("_mark")))


def latest_readings(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings newer than their sensor's mark, and all readings of unmarked sensors.

    Older readings missing from the table are skipped by design (see
    :func:`late_readings`); repeated readings stay.
    """
    marked = readings.join(broadcast_if_small(stored_marks(stored)), "sensor_id", "left")
    keep = F.col("_mark").isNull() | (F.col("datetime_from_utc") > F.col("_mark"))
    return marked.where(keep).select(*schemas.READING_COLUMNS)


def late_readings(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings at or before their sensor's mark whose sensor hour is not stored.

    These are the gaps that only a full de-duplicating append fills.
    """
    marked = readings.join(broadcast_if_small(stored_marks(stored)), "sensor_id", "inner")
    older = marked.where(F.col("datetime_from_utc").isNotNull()
                         & (F.col("datetime_from_utc") <= F.col("_mark")))
    stored_keys = stored.select(*schemas.READING_KEY).where(
        F.col("datetime_from_utc").isNotNull()).distinct()
    return older.join(stored_keys, schemas.READING_KEY, "left_anti").select(*schemas.READING_COLUMNS)


def refreshed_readings(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row for each sensor hour of either side, with what it changes in the stored table.

    ``landed`` has the columns of :func:`airlake.operators.pulls.pull_results`; both need whole
    keys. A row with a value beats one without, a landed row a stored one, a later fetched
    page an earlier one, then the greater ``response_id`` and the greater row. ``change`` is
    ``added`` for new keys, ``kept`` if the stored table has the very row, else ``revised``.

    Equal rows are joined first, so that it is known of each whether it is stored.
    """
    columns, others = schemas.READING_COLUMNS, [c for c in schemas.READING_COLUMNS if c not in schemas.READING_KEY]
    both = landed.select(*columns, F.struct(F.lit(True).alias("landed"), "fetched_at", "response_id").alias("rank"),
                         F.lit(False).alias("stored")).union(
        stored.select(*columns, F.struct(F.lit(False), F.lit(None).cast("timestamp"), F.lit(None).cast("long")), F.lit(True)))
    rows = both.groupBy(*columns).agg(F.max("rank").alias("rank"), F.max("stored").alias("stored"))
    best = F.max(F.struct(F.col("value").isNotNull().alias("has_value"), "rank", *others, "stored"))
    keys = rows.groupBy(*schemas.READING_KEY).agg(best.alias("best"), F.max("stored").alias("stored"))
    change = F.when(~F.col("stored"), "added").when(F.col("best.stored"), "kept").otherwise("revised")
    return keys.select(*schemas.READING_KEY, *[F.col(f"best.{c}").alias(c) for c in others], change.alias("change")).select(
        *columns, "change")
