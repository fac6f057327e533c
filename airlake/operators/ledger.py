"""The append-only job ledger: start rows, closing rows, current state.

A run has a start row (status ``RUNNING``) and, once closed, a later row
with the same ``job_id`` carrying the end time, final status, row count and
the time range of the data it loaded. Rows are never updated; a job's current
state is derived from all of its rows.

Per-job choices are ``max_by`` aggregates rather than windows: they have a
map-side phase, so even a ``job_id`` shared by very many rows is reduced per
task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import job_id_for

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def _null(name: str) -> Column:
    field = next(f for f in schemas.LEDGER.fields if f.name == name)
    return F.lit(None).cast(field.dataType).alias(name)


def start_rows(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(RUNNING ledger rows with their ``request_id``, rejected requests).

    A request needs a ``job_name`` with a character other than white space. Its job id is the id the
    caller chose, else ``job_`` and the UTC request second (two requests in
    one second share it).
    """
    valid = F.coalesce(F.col("job_name").rlike(r"\S"), F.lit(False))
    rows = requests.where(valid).select(
        "request_id",
        F.coalesce(F.col("job_id"), job_id_for(F.col("requested_at"))).alias("job_id"),
        "job_name", F.col("requested_at").alias("start_time"), _null("end_time"),
        F.lit(RUNNING).alias("status"), "notes", _null("error_message"),
        _null("rows_inserted"), _null("source_start_time"), _null("source_end_time"))
    rejected = requests.where(~valid).select(
        "request_id", "job_name", F.lit("job_name missing or blank").alias("reason"))
    return rows, rejected


def start_row(spark, job_name: str, start_time, notes: str | None = None,
              job_id: str | None = None) -> DataFrame:
    """One RUNNING ledger row for a run starting at ``start_time`` (UTC)."""
    df = spark.createDataFrame([(job_id, job_name, start_time, notes)],
                               "job_id string, job_name string, start_time timestamp, notes string")
    return df.select(
        F.coalesce(F.col("job_id"), job_id_for(F.col("start_time"))).alias("job_id"),
        "job_name", "start_time", _null("end_time"), F.lit(RUNNING).alias("status"), "notes",
        _null("error_message"), _null("rows_inserted"), _null("source_start_time"),
        _null("source_end_time"))


def dated_rows(runs: DataFrame, job_name: str, start_time, end_time=None) -> DataFrame:
    """Ledger rows of runs that make up for those of earlier dates, one for each ``run_date``.

    Without ``end_time`` they are RUNNING rows, else closing rows with the counts and times in
    ``runs``. The date is part of the job id, since such runs start together.
    """
    closed = end_time is not None
    return runs.select(
        F.concat_ws("_", job_id_for(F.lit(start_time)), F.date_format("run_date", "yyyyMMdd")).alias("job_id"),
        F.lit(job_name).alias("job_name"), F.lit(start_time).alias("start_time"),
        F.lit(end_time).cast("timestamp").alias("end_time"), F.lit(SUCCESS if closed else RUNNING).alias("status"),
        F.concat(F.lit("Run of "), F.col("run_date").cast("string")).alias("notes"), _null("error_message"),
        *[c if closed else _null(c) for c in ("rows_inserted", "source_start_time", "source_end_time")])


def closing_rows(outcomes: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(closing ledger rows, rejected outcomes with a reason).

    Status is trimmed and upper-cased and must be SUCCESS or FAILED; the job
    must have a ledger row. Per job the outcome with the latest ``ended_at``
    wins, then the greater ``outcome_id``. A closing row repeats the name and
    start time of the job's earliest-starting ledger row; a row without a start
    time counts only where the job has no other.
    """
    status = F.upper(F.regexp_replace("status", r"^\s+|\s+$", ""))
    first = F.struct("start_time", "job_name")
    jobs = ledger.groupBy("job_id").agg(
        F.coalesce(F.min_by(first, "start_time"), F.min(first)).alias("_first"))
    tagged = (outcomes.withColumn("_status", status)
              .join(jobs, "job_id", "left"))
    ok_status = F.coalesce(F.col("_status").isin(SUCCESS, FAILED), F.lit(False))
    known = F.col("_first").isNotNull()
    rejected = tagged.where(~(ok_status & known)).select(
        "outcome_id", "job_id",
        F.when(~known, F.lit("unknown job_id")).otherwise(F.lit("invalid status")).alias("reason"))
    winners = (tagged.where(ok_status & known)
               .groupBy("job_id")
               .agg(F.max_by(F.struct("*"), F.struct("ended_at", "outcome_id")).alias("o")))
    rows = winners.select(
        "job_id", F.col("o._first.job_name").alias("job_name"),
        F.col("o._first.start_time").alias("start_time"),
        F.col("o.ended_at").alias("end_time"), F.col("o._status").alias("status"),
        _null("notes"), F.col("o.error_message").alias("error_message"),
        F.col("o.rows_inserted").alias("rows_inserted"),
        F.col("o.source_start_time").alias("source_start_time"),
        F.col("o.source_end_time").alias("source_end_time"))
    return rows, rejected


def closing_row(job_id: str, job_name: str, start_time, end_time, status: str,
                rows_inserted: int | None, source_start_time, source_end_time,
                error_message: str | None, spark) -> DataFrame:
    """One closing ledger row."""
    return spark.createDataFrame(
        [(job_id, job_name, start_time, end_time, status, None, error_message,
          rows_inserted, source_start_time, source_end_time)], schemas.LEDGER)


def current_state(ledger: DataFrame, appended_order: str | None = None) -> DataFrame:
    """Each job's current row.

    The row with the latest non-null ``end_time``; with none, the row with the
    latest ``start_time`` (nulls last). Rows with the same end time prefer a status other
    than ``RUNNING``; with ``appended_order`` given, a later-appended row
    wins ties on ``end_time``. Status text is returned as stored.
    """
    has_end = F.col("end_time").isNotNull()
    later = [F.col(appended_order)] if appended_order else []
    rank = F.struct(
        has_end.cast("int"), F.col("end_time"), *later,
        F.when(~has_end, F.struct(F.col("start_time").isNotNull().cast("int"), F.col("start_time"))),
        F.coalesce(F.col("status") != F.lit(RUNNING), F.lit(True)).cast("int"))
    best = ledger.groupBy("job_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in schemas.LEDGER_COLUMNS]), rank).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in schemas.LEDGER_COLUMNS])


def validate(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every required field, rows lacking one with ``reason``).

    ``reason`` names the first missing field in the order job_id, job_name,
    start_time, status. Empty text is not null.
    """
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.LEDGER_REQUIRED])
    tagged = ledger.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(
        F.col("reason").isNotNull())


def recent_jobs(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k newest ledger rows by start time, fully ordered for ties."""
    rest = [c for c in schemas.LEDGER_COLUMNS if c not in ("start_time", "job_id", "end_time")]
    return ledger.orderBy(
        F.col("start_time").desc_nulls_last(), F.col("job_id").asc_nulls_first(),
        F.col("end_time").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]
    ).limit(k)
