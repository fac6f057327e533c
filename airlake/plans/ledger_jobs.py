"""Job ledger jobs: start runs, close runs, current state, validation, recent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import ledger, storage
from airlake.plans.common import Run
from airlake.session import use_utc
from airlake.sources import tables


def start_job_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Create the ledger if absent and append a RUNNING row per valid run request."""
    run = Run(spark, "start_job_tracking")
    ledger_table = run.table("job_ledger")
    storage.ensure_table(spark, ledger_table, schemas.LEDGER)
    rows, rejected = ledger.start_rows(tables.run_requests(spark, root))
    rows = storage.materialize(rows, run.path("started"))
    rejected.write.mode("overwrite").parquet(run.path("rejected"))
    storage.append_table(rows.select(*schemas.LEDGER_COLUMNS), ledger_table)
    return rows


def finish_job_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Close runs from their outcomes; each job's current state afterwards."""
    run = Run(spark, "finish_job_tracking")
    use_utc(spark)
    existing = tables.job_ledger(spark, root)
    ledger_table = run.copy_table(existing, "job_ledger")
    closing, rejected = ledger.closing_rows(tables.run_outcomes(spark, root), existing)
    closing = storage.materialize(closing, run.path("closing"))
    rejected.write.mode("overwrite").parquet(run.path("rejected"))
    storage.append_table(closing, ledger_table)
    after = (existing.select(*schemas.LEDGER_COLUMNS).withColumn("_appended", F.lit(0))
             .unionByName(closing.withColumn("_appended", F.lit(1))))
    return ledger.current_state(after, appended_order="_appended")


def job_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Each job's current state from the append-only ledger."""
    use_utc(spark)
    return ledger.current_state(tables.job_ledger(spark, root))


def ledger_validation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows lacking a required field, written apart from the valid ones."""
    run = Run(spark, "ledger_validation")
    valid, quarantined = ledger.validate(tables.job_ledger(spark, root))
    valid.write.mode("overwrite").parquet(run.path("valid"))
    quarantined.write.mode("overwrite").parquet(run.path("quarantine"))
    return spark.read.parquet(run.path("quarantine")).select("job_id", "reason")


def recent_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest ledger rows by start time."""
    use_utc(spark)
    return ledger.recent_jobs(tables.job_ledger(spark, root))


# Reference SQL (DuckDB, tables as views) stating what these jobs return.
_LEDGER_COLUMNS_SQL = ("job_id, job_name, start_time, end_time, status, notes, error_message, "
                       "rows_inserted, source_start_time, source_end_time")

RECENT_JOBS_SQL = f"""
SELECT {_LEDGER_COLUMNS_SQL} FROM job_ledger
ORDER BY start_time DESC NULLS LAST, job_id NULLS FIRST, end_time DESC NULLS LAST,
         job_name NULLS FIRST, status NULLS FIRST, notes NULLS FIRST, error_message NULLS FIRST,
         rows_inserted NULLS FIRST, source_start_time NULLS FIRST, source_end_time NULLS FIRST
LIMIT 10"""

JOB_CURRENT_STATE_SQL = f"""
SELECT {_LEDGER_COLUMNS_SQL} FROM job_ledger
QUALIFY row_number() OVER (
  PARTITION BY job_id
  ORDER BY end_time IS NOT NULL DESC, end_time DESC,
           CASE WHEN end_time IS NULL THEN start_time END DESC NULLS LAST,
           coalesce(status <> 'RUNNING', true) DESC) = 1"""

LEDGER_VALIDATION_SQL = """
SELECT job_id, CASE WHEN job_id IS NULL THEN 'job_id' WHEN job_name IS NULL THEN 'job_name'
                    WHEN start_time IS NULL THEN 'start_time' ELSE 'status' END AS reason
FROM job_ledger
WHERE job_id IS NULL OR job_name IS NULL OR start_time IS NULL OR status IS NULL"""

START_JOB_TRACKING_SQL = """
SELECT request_id,
       coalesce(job_id, 'job_' || strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S')) AS job_id,
       job_name, requested_at AS start_time, NULL::TIMESTAMPTZ AS end_time, 'RUNNING' AS status,
       notes, NULL::VARCHAR AS error_message, NULL::BIGINT AS rows_inserted,
       NULL::TIMESTAMPTZ AS source_start_time, NULL::TIMESTAMPTZ AS source_end_time
FROM run_requests WHERE regexp_matches(job_name, '[^ \\t\\n\\r\\f\\v]')"""
