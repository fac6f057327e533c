"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``{table}.parquet``.
Reads are lazy, so filters and column selections of the jobs reach the
Parquet scan (``PushedFilters`` and a pruned ``ReadSchema``).

In production, ``landed_pages`` is best stored partitioned by ``endpoint``
(and by fetch date): every job filters on the endpoint first, and the
partition filter then skips the large ``body`` column of all other endpoints.
A Parquet split is at least one row group, so land pages with small row groups:
each group's bodies are parsed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READ_AT_ONCE = "spark.sql.parquet.columnarReaderBatchSize"
PAGES_AT_ONCE = 128

LANDED_PAGES = "landed_pages"
STORED_READINGS = "stored_readings"
JOB_LEDGER = "job_ledger"
RUN_REQUESTS = "run_requests"
RUN_OUTCOMES = "run_outcomes"
STAGED_CSV = "staged_csv"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses, whose bodies can have half a megabyte each.

    The Parquet reader decodes thousands of rows at once by default, which here would take
    gigabytes in every task. The session reads at most ``PAGES_AT_ONCE`` rows at a time from now on.
    """
    spark.conf.set(READ_AT_ONCE, min(PAGES_AT_ONCE, int(spark.conf.get(READ_AT_ONCE))))
    return read_table(spark, root, LANDED_PAGES)


def stored_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STORED_READINGS)


def job_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JOB_LEDGER)


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_REQUESTS)


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_OUTCOMES)


def staged_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STAGED_CSV)
