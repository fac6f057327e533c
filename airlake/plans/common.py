"""What every job shares: UTC, the input tables, and a run's own work area."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import catalog, readings, storage
from airlake.session import run_dir, unique_name, use_utc
from airlake.sources import tables


class Run:
    """One run of one job: its folder and (on first use) its own database.

    Everything a run writes goes below ``folder``, which lies in the shared
    folder named by ``spark.checkpoint.dir``; nothing outside it is changed.
    """

    def __init__(self, spark: SparkSession, job: str):
        use_utc(spark)
        self.spark = spark
        self.job = job
        self.folder = run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @cached_property
    def database(self) -> str:
        name = unique_name("airlake")
        storage.create_database(self.spark, name, self.path("warehouse"))
        return name

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def copy_table(self, df: DataFrame, name: str) -> str:
        """A table of the run holding a copy of ``df``; returns its name."""
        target = self.table(name)
        storage.replace_table(df, target)
        return target


def pages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.landed_pages(spark, root)


def wide_catalog(landed: DataFrame) -> DataFrame:
    """PM2.5 sensors at US locations inside the wide California box."""
    return catalog.sensor_catalog(catalog.filter_bbox(catalog.locations(landed), catalog.WIDE_BOX))


def tight_catalog(landed: DataFrame) -> DataFrame:
    """PM2.5 sensors at US locations inside the tight California box."""
    return catalog.sensor_catalog(catalog.filter_bbox(catalog.locations(landed), catalog.TIGHT_BOX))


def backfill_rows(spark: SparkSession, root: str, tight: bool = False,
                  first_n: int | None = None) -> DataFrame:
    """Readings of the catalog sensors within the backfill range."""
    landed = pages(spark, root)
    sensors = tight_catalog(landed) if tight else wide_catalog(landed)
    return readings.backfill(landed, sensors, first_n=first_n)


def stored(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return readings.as_readings(tables.stored_readings(spark, root))
