"""Tables in Spark's catalog: create, reset, replace, and append without duplicates.

Parquet tables have no ``MERGE`` and cannot overwrite themselves, so new
rows are found with an anti-join against the stored keys, written to a
folder of their own first, and only then appended. The returned DataFrame
reads that folder, so it does not change when the table grows, and a lost
executor recomputes from durable files. Writes assume one writer at a time;
a Parquet append or overwrite is not atomic.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.operators.joins import broadcast_if_small


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database (and its folder) if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create a Parquet table when absent; otherwise do nothing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet")


def reset_table(spark: SparkSession, table: str, drop: bool = False) -> None:
    """Empty a table, or drop it so it can be recreated with a new schema.

    Dropping an absent table is not an error.
    """
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    else:
        spark.sql(f"TRUNCATE TABLE {table}")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace a table's rows (and schema) with ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by name."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def _month():
    return F.date_format("datetime_from_utc", "yyyy-MM")


def replace_by_month(df: DataFrame, table: str) -> None:
    """Replace a readings table with ``df``, laid out by UTC month (column ``month``)."""
    (df.withColumn("month", _month()).hint("rebalance", "month").write.mode("overwrite")
     .partitionBy("month").format("parquet").saveAsTable(table))


def append_by_month(df: DataFrame, table: str) -> None:
    """Append readings to a table that :func:`replace_by_month` made."""
    (df.withColumn("month", _month()).hint("rebalance", "month").write.mode("append")
     .partitionBy("month").format("parquet").saveAsTable(table))


def months_of(rows: DataFrame) -> list[str]:
    """The UTC months of ``rows``: one short text for each month of the data's time span."""
    return [r["month"] for r in rows.select(_month().alias("month")).distinct().collect()]


def stored_months(spark: SparkSession, table: str, keys: DataFrame) -> DataFrame:
    """The months of a readings table that hold the hours of ``keys``; others aren't read."""
    return spark.table(table).where(F.col("month").isin(months_of(keys)))


def is_by_month(spark: SparkSession, table: str) -> bool:
    return "month" in spark.table(table).columns


def stored_beside(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """The part of a readings table that can hold the hours of ``rows``."""
    return stored_months(spark, table, rows) if is_by_month(spark, table) else spark.table(table)


def stored_since(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """The part of a readings table from the first month of ``rows`` on."""
    if not is_by_month(spark, table):
        return spark.table(table)
    first = min(filter(None, months_of(rows)), default=None)
    return spark.table(table).where(F.col("month") >= F.lit(first))


def append_rows(rows: DataFrame, table: str) -> None:
    """Append readings in the table's own layout."""
    (append_by_month if is_by_month(rows.sparkSession, table) else append_table)(rows, table)


def replace_rows(spark: SparkSession, table: str, keys: DataFrame, rows: DataFrame, work_dir: str) -> None:
    """Replace the rows of a readings table by month that have one of ``keys`` with ``rows``.

    The new months are written to ``work_dir`` before the old ones go. If that is cut
    short, :func:`finish_replacing` with the same folder completes it.
    """
    months = months_of(keys)
    kept = spark.table(table).where(F.col("month").isin(months)).join(
        keys, schemas.READING_KEY, "left_anti").select(*schemas.READING_COLUMNS)
    materialize(kept.unionByName(rows.select(*schemas.READING_COLUMNS)), f"{work_dir}/rows")
    materialize(spark.createDataFrame([(m,) for m in months], "month string").coalesce(1), f"{work_dir}/months")
    finish_replacing(spark, table, work_dir)


def finish_replacing(spark: SparkSession, table: str, work_dir: str) -> None:
    """Put the months that :func:`replace_rows` prepared in ``work_dir``, if any, into the table."""
    months = read_if_exists(spark, f"{work_dir}/months")
    parts = [f"PARTITION (month='{r['month']}')" for r in months.collect()] if months is not None else []
    if not parts:
        return
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(parts)}")
    append_by_month(spark.read.schema(schemas.READINGS).parquet(f"{work_dir}/rows"), table)
    # No months are left to put in, so the folder can serve the next replacement.
    spark.createDataFrame([], "month string").write.mode("overwrite").parquet(f"{work_dir}/months")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a Parquet folder and read it back.

    Cuts the lineage (later reads do not recompute the plan) and gives the
    planner the true size of the result.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_null_keys(rows: DataFrame, key: list[str] = schemas.READING_KEY
                    ) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete key, rows with a null in the key)."""
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    return rows.where(complete), rows.where(~complete)


def one_per_key(rows: DataFrame, key: list[str] = schemas.READING_KEY,
                columns: list[str] = schemas.READING_COLUMNS) -> DataFrame:
    """One row per key: the greatest by the other columns in table order, nulls lowest.

    ``max`` of a struct compares field by field with nulls lowest, and it is
    an aggregate with a map-side phase, so a key with many copies costs one
    row per task before the exchange.
    """
    others = [c for c in columns if c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct(*others)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*columns)


def new_rows(batch: DataFrame, stored: DataFrame, key: list[str] = schemas.READING_KEY,
             columns: list[str] = schemas.READING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(rows of ``batch`` to append, rows set aside for a null key).

    Keys already stored are skipped (stored rows win); within the batch one
    row per key is kept by :func:`one_per_key`.
    """
    keyed, set_aside = split_null_keys(batch.select(*columns), key)
    stored_keys = split_null_keys(stored.select(*key), key)[0].distinct()
    fresh = one_per_key(keyed, key, columns).join(stored_keys, key, "left_anti").select(*columns)
    return fresh, set_aside


@dataclass
class AppendResult:
    """What an append did: the rows appended (durable) and how many."""

    appended: DataFrame
    rows_inserted: int
    source_start_time: object
    source_end_time: object


def append_new(spark: SparkSession, batch: DataFrame, table: str, work_dir: str,
               key: list[str] = schemas.READING_KEY,
               columns: list[str] = schemas.READING_COLUMNS) -> AppendResult:
    """Append to ``table`` only rows whose key is not stored yet.

    The batch is first written to ``{work_dir}/batch`` (so that its plan,
    often a JSON parse, runs once for both outputs and a lost executor
    recomputes from files). Null-key rows are written to
    ``{work_dir}/set_aside``; the new rows to ``{work_dir}/appended`` before
    they are appended. Running it again with the same batch appends nothing.

    Of a table that :func:`replace_by_month` made, only the months of the batch are read.
    """
    batch = materialize(batch.select(*columns), f"{work_dir}/batch")
    fresh, set_aside = new_rows(batch, stored_beside(spark, table, batch), key, columns)
    set_aside.write.mode("overwrite").parquet(f"{work_dir}/set_aside")
    appended = materialize(fresh, f"{work_dir}/appended")
    append_rows(appended, table)
    stats = appended.agg(F.count(F.lit(1)).alias("n"),
                         F.min("datetime_from_utc").alias("lo"),
                         F.max("datetime_from_utc").alias("hi")).first()
    return AppendResult(appended, int(stats["n"]), stats["lo"], stats["hi"])


def key_bucket(key: list[str], buckets: int):
    """A stable bucket number of a key, for partitioning keyed tables."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _null_safe(left: DataFrame, right: DataFrame, key: list[str]):
    return [left[k].eqNullSafe(right[k]) for k in key]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: list[str],
           replace_keys: DataFrame | None = None, buckets: int = 64) -> None:
    """Replace the rows of a keyed Parquet table whose key is in ``replace_keys``.

    ``replace_keys`` defaults to the keys of ``updates``; all stored rows with
    one of those keys are replaced by the ``updates`` rows (so one key may
    hold several rows). The table is partitioned by a bucket of the key:
    only touched buckets are read and rewritten, via a staging folder and a
    dynamic partition overwrite (a Parquet folder cannot overwrite itself).
    """
    bucket = key_bucket(key, buckets)
    updates = updates.withColumn("_bucket", bucket)
    keys = (replace_keys if replace_keys is not None else updates).select(*key).distinct()
    keys = keys.withColumn("_bucket", bucket)
    current = read_if_exists(spark, path)
    if current is None:
        updates.write.mode("overwrite").partitionBy("_bucket").parquet(path)
        return
    touched = [r["_bucket"] for r in keys.select("_bucket").distinct().collect()]
    old = current.where(F.col("_bucket").isin(touched))
    kept = old.join(broadcast_if_small(keys), _null_safe(old, keys, key + ["_bucket"]), "left_anti")
    merged = materialize(kept.unionByName(updates.select(*current.columns)),
                         f"{path}_staging/{uuid.uuid4().hex}")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        merged.write.mode("overwrite").partitionBy("_bucket").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
