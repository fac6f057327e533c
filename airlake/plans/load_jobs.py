"""Loading jobs: staged CSV into tables, de-duplicating appends, the daily run.

Jobs that append take the names of the readings table and of the ledger, which last from
day to day. Tables that don't exist yet are made from the input folder, which is only ever
read. Without names, a job makes tables of its own run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.operators import ledger, missed_runs, pulls, quality, readings, storage
from airlake.plans.common import Run, backfill_rows, pages, stored
from airlake.sources import staged_lines, staging, tables

RUN_RESULT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("source_start_time", T.TimestampType()),
    T.StructField("source_end_time", T.TimestampType()),
])


@dataclass
class LoadResult:
    table: str
    rows_loaded: int


def staged_good_rows(spark: SparkSession, root: str, run: Run | None = None
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(good typed records, bad records with reason, per-file header check).

    With a ``run``, the parsed records and header checks are written to the
    run's folder once and read back, so each output does not parse again.
    """
    typed, headers = staged_lines.parse_staged(tables.staged_csv(spark, root))
    if run is not None:
        typed = storage.materialize(typed, run.path("parsed/records"))
        headers = storage.materialize(headers, run.path("parsed/headers"))
    good = typed.where(F.col("header_ok") & F.col("reason").isNull()).select(
        *schemas.READING_COLUMNS)
    bad = typed.where(~F.col("header_ok") | F.col("reason").isNotNull()).select(
        "file_name", "start_line",
        F.when(~F.col("header_ok"), F.lit("bad_header")).otherwise(F.col("reason")).alias("reason"))
    return good, bad, headers


def bulk_load(spark: SparkSession, root: str, run: Run, table: str = "readings") -> LoadResult:
    """Replace a readings table with the good records of the staged CSV files.

    Bad records (wrong field count, a number or UTC time that does not parse)
    and the records of files whose header is not the nine reading columns
    are written to the run's quarantine folder with file name and reason.
    """
    good, bad, headers = staged_good_rows(spark, root, run)
    bad.write.mode("overwrite").parquet(run.path("quarantine/records"))
    (headers.where(~F.col("header_ok"))
     .select("file_name", F.lit("bad_header").alias("reason"))
     .write.mode("overwrite").parquet(run.path("quarantine/files")))
    target = run.table(table)
    storage.replace_table(readings.as_readings(good), target)
    return LoadResult(target, spark.table(target).count())


def load_csv(spark: SparkSession, path: str, table: str) -> int:
    """Replace ``table`` with the readings staged as CSV in ``path``; returns the rows loaded.

    ``path`` is a folder or file that :func:`airlake.sources.staging.write_csv` wrote, or a
    label's folder of a labelled stage. A header that differs fails the load.
    """
    storage.replace_table(staging.read_csv(spark, path), table)
    return spark.table(table).count()


def initial_table_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stage the backfill as CSV under its label, then load those files into ``table``.

    The table's earlier rows are replaced. By default it is a table of the run.
    """
    run = Run(spark, "initial_table_load")
    label = staging.staging_label("hourly", "ca", F.lit(readings.BACKFILL_FROM), F.lit(readings.BACKFILL_TO))
    path = run.path("staging/" + spark.range(1).select(label).first()[0])
    staging.write_csv(backfill_rows(spark, root), path)
    table = table or run.table("readings")
    load_csv(spark, path, table)
    return spark.table(table)


def bulk_load_staging(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged CSV files into a readings table that they replace."""
    run = Run(spark, "bulk_load_staging")
    result = bulk_load(spark, root, run)
    return spark.table(result.table)


def staged_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Per staged file: lines, header check, records and bad records."""
    typed, headers = staged_lines.parse_staged(tables.staged_csv(spark, root))
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("header_ok") | F.col("reason").isNotNull()).alias("bad_records"))
    return (headers.join(per_file, "file_name", "left")
            .select("file_name", F.col("lines").cast("bigint"), "header_ok",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records")))


def readings_table(spark: SparkSession, root: str, run: Run, table: str | None = None) -> str:
    """The name of a readings table, which starts with the stored readings if it is new.

    A named table is laid out by month, so that later appends read little of it. One of the
    run alone is appended to once and not worth that.
    """
    if table is None:
        return run.copy_table(stored(spark, root), "readings")
    if not spark.catalog.tableExists(table):
        storage.replace_by_month(stored(spark, root), table)
    return table


def ledger_table_of(spark: SparkSession, root: str, run: Run, table: str | None = None) -> str:
    """The name of a job ledger; it starts with the rows of the input folder if it is new."""
    table = table or run.table("job_ledger")
    if not spark.catalog.tableExists(table):
        storage.replace_table(tables.job_ledger(spark, root), table)
    return table


def append_staged_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append only new readings from the staged CSV files to the readings table."""
    run = Run(spark, "append_staged_readings")
    table = readings_table(spark, root, run, table)
    good, _, _ = staged_good_rows(spark, root, run)
    return storage.append_new(spark, good, table, run.path("append")).appended


def _now() -> datetime:
    return datetime.now(timezone.utc)


def push_new_readings(spark: SparkSession, root: str, table: str | None = None,
                      ledger_table: str | None = None) -> DataFrame:
    """Append new hourly readings of all landed pulls, and record the run in the ledger."""
    run = Run(spark, "push_new_readings")
    table = readings_table(spark, root, run, table)
    ledger_table = ledger_table_of(spark, root, run, ledger_table)
    outcome = record_run(spark, run, "push_new_readings", table, ledger_table,
                         readings.flatten_hourly(pages(spark, root)))
    return outcome.appended


@dataclass
class RunOutcome:
    status: str
    appended: DataFrame | None
    rows_inserted: int
    source_start_time: datetime | None
    source_end_time: datetime | None


def record_run(spark: SparkSession, run: Run, job_name: str, table: str, ledger_table: str,
               batch: DataFrame, step: str = "append", raise_errors: bool = True) -> RunOutcome:
    """Start a ledger run, append new rows of ``batch`` to ``table``, close the run.

    An error in the append closes the run as FAILED with its message, and is raised again
    unless the caller reports the outcome.
    """
    started = _now()
    start = ledger.start_row(spark, job_name, started, notes="Job started.")
    job_id = start.first()["job_id"]
    storage.append_table(start, ledger_table)

    def close(status: str, rows: int = 0, first: datetime | None = None, last: datetime | None = None,
              error: str | None = None) -> None:
        storage.append_table(ledger.closing_row(job_id, job_name, started, _now(), status, rows,
                                                first, last, error, spark), ledger_table)

    try:
        result = storage.append_new(spark, batch, table, run.path(step))
    except Exception as error:
        close(ledger.FAILED, error=str(error))
        if raise_errors:
            raise
        return RunOutcome(ledger.FAILED, None, 0, None, None)
    close(ledger.SUCCESS, result.rows_inserted, result.source_start_time, result.source_end_time)
    return RunOutcome(ledger.SUCCESS, result.appended, result.rows_inserted,
                      result.source_start_time, result.source_end_time)


def daily_run(spark: SparkSession, root: str, table: str | None = None,
              ledger_table: str | None = None) -> DataFrame:
    """The daily job: start a ledger run, append new landed readings, close the run.

    Returns how the run was closed. A failed run's message is in the ledger.
    """
    run = Run(spark, "daily_run")
    table = readings_table(spark, root, run, table)
    ledger_table = ledger_table_of(spark, root, run, ledger_table)
    outcome = record_run(spark, run, "daily_run", table, ledger_table,
                         readings.flatten_hourly(pages(spark, root)), raise_errors=False)
    return spark.createDataFrame(
        [(outcome.status, outcome.rows_inserted, outcome.source_start_time,
          outcome.source_end_time)], RUN_RESULT)


def refresh_stored_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring the readings table up to date: new hours, revised values, no repeated rows.

    Returns the table's rows afterwards with their ``change``. Rows without sensor or hour are
    written to the run's folder ``set_aside``, the number of rows by change to ``report``.
    """
    run = Run(spark, "refresh_stored_readings")
    table = readings_table(spark, root, run, table)
    old, old_aside = storage.split_null_keys(spark.table(table).select(*schemas.READING_COLUMNS))
    landed = storage.materialize(pulls.pull_results(pages(spark, root), "hours").select(
        *schemas.READING_COLUMNS, "fetched_at", "response_id"), run.path("landed"))
    new, new_aside = storage.split_null_keys(landed)
    old_aside.union(new_aside.select(*schemas.READING_COLUMNS)).write.parquet(run.path("set_aside"))
    rows = storage.materialize(quality.refreshed_readings(old, new), run.path("rows"))
    removed = spark.table(table).count() - rows.where("change != 'added'").count()
    counts = rows.groupBy("change").count().union(spark.createDataFrame([("removed", removed)], "change string, count long"))
    counts.coalesce(1).write.parquet(run.path("report"))
    (storage.replace_by_month if storage.is_by_month(spark, table) else storage.replace_table)(
        rows.select(*schemas.READING_COLUMNS), table)
    return rows


CATCH_UP_RESULT = T.StructType([
    T.StructField("run_date", T.DateType()), *RUN_RESULT.fields, T.StructField("table_rows", T.LongType())])


def catch_up_runs(spark: SparkSession, root: str, table: str | None = None, ledger_table: str | None = None,
                  since: date | None = None, until: date | None = None) -> DataFrame:
    """Make up for missed daily runs: one for each UTC date on which hourly pages were fetched.

    Appends what daily runs would have appended, each seeing the pages fetched up to the end
    of its date, in a single pass over the pages. ``since`` and ``until`` bound the dates of
    the runs, so that a job that stopped can go on where it was. Every run gets its ledger rows.
    """
    run = Run(spark, "catch_up_runs")
    table = readings_table(spark, root, run, table)
    ledger_table = ledger_table_of(spark, root, run, ledger_table)
    landed = pages(spark, root).where("endpoint = 'hours'")
    if until is not None:
        landed = landed.where(F.to_date("fetched_at") <= F.lit(until))
    fetched = landed.select(F.to_date("fetched_at").alias("run_date")).distinct()
    dates = sorted(r["run_date"] for r in fetched.collect() if since is None or r["run_date"] >= since)
    if not dates:
        return spark.createDataFrame([], CATCH_UP_RESULT)

    started = _now()
    runs = spark.createDataFrame([(d,) for d in dates], "run_date date").coalesce(1)
    rows_before = spark.table(table).count()
    storage.append_table(ledger.dated_rows(runs, "catch_up_runs", started), ledger_table)
    parsed = storage.materialize(pulls.landed_readings(landed), run.path("landed"))
    batch = storage.materialize(missed_runs.first_counted(parsed, dates[0]), run.path("batch"))
    appended = storage.materialize(batch.join(
        storage.stored_beside(spark, table, batch).select(*schemas.READING_KEY).distinct(), schemas.READING_KEY, "left_anti"),
        run.path("appended"))
    storage.append_rows(appended.select(*schemas.READING_COLUMNS), table)

    found = appended.groupBy("run_date").agg(
        F.count("*").alias("rows_inserted"), F.min("datetime_from_utc").alias("source_start_time"),
        F.max("datetime_from_utc").alias("source_end_time"))
    closed = storage.materialize(runs.join(found, "run_date", "left").fillna(0, ["rows_inserted"]).coalesce(1), run.path("runs"))
    storage.append_table(ledger.dated_rows(closed, "catch_up_runs", started, _now()), ledger_table)
    total = F.sum("rows_inserted").over(Window.orderBy("run_date")) + rows_before     # a row for each date
    return closed.select("run_date", F.lit(ledger.SUCCESS).alias("status"), "rows_inserted", "source_start_time",
                         "source_end_time", total.alias("table_rows"))


def daily_latest_pull(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Landed readings newer than each sensor's last stored hour (or of new sensors).

    The kept rows are also appended to the readings table with the de-duplicating append.
    """
    run = Run(spark, "daily_latest_pull")
    table = readings_table(spark, root, run, table)
    landed = storage.materialize(readings.flatten_hourly(pages(spark, root)), run.path("landed"))
    kept = storage.materialize(quality.latest_readings(landed, storage.stored_since(spark, table, landed)), run.path("latest"))
    storage.append_new(spark, kept, table, run.path("append"))
    return kept


def reset_readings_table(spark: SparkSession, root: str) -> DataFrame:
    """Truncate a readings table (and show that dropping works, even twice)."""
    run = Run(spark, "reset_readings_table")
    table = run.copy_table(stored(spark, root), "readings")
    storage.reset_table(spark, table)
    after = spark.table(table)
    result = spark.createDataFrame([(after.count(), len(after.columns))],
                                   "rows_after bigint, n_columns int")
    scratch = run.copy_table(stored(spark, root), "readings_to_drop")
    storage.reset_table(spark, scratch, drop=True)
    storage.reset_table(spark, scratch, drop=True)
    return result
