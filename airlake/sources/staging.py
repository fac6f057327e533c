"""Staging formats: CSV folders and month-partitioned Parquet.

CSV options are chosen so that a write followed by a read gives back the
same rows: doubled quotes as the escape, multi-line records, no trimming of
outer spaces, nothing for a null and ``""`` for an empty text, timestamps with microseconds and an offset, and an explicit schema
whose column names must match the header (a file whose header differs fails
the read instead of binding columns by position).
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.functions import label_date

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
}


def _read_options() -> dict[str, str]:
    """Options for reading back what was written.

    The reader takes a field that equals its null marker for null, as it does an absent one.
    The files don't hold the marker, so each read has one of its own that no text equals.
    """
    return CSV_OPTIONS | {"nullValue": uuid4().hex, "emptyValue": ""}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """Write a CSV folder with a header and no index column."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = schemas.READINGS
             ) -> DataFrame:
    """Read a CSV folder back with an explicit schema (or inferred types).

    The header is checked against the schema's column names.
    """
    reader = spark.read.options(**_read_options()).option("enforceSchema", "false").option(
        "mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def staging_label(prefix: str, region: str, window_from, window_to):
    """``{prefix}_{region}_{yyyyMMdd}_to_{yyyyMMdd}`` from window texts as written."""
    return F.concat_ws("_", F.lit(prefix), F.lit(region), label_date(window_from),
                       F.lit("to"), label_date(window_to))


def _label_folder(root: str, label: str, value: str) -> str:
    """The folder that a partitioned write gives to a label, special characters escaped."""
    escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)
    return f"{root}/{label}={escaped}"


def stage_by_label(df: DataFrame, root: str, label: str = "label", fmt: str = "csv", labels: tuple[str, ...] = ()) -> None:
    """Write rows under one folder per label; a rerun replaces only its own labels.

    Uses dynamic partition overwrite, so labels absent from ``df`` keep their
    earlier files. ``labels`` names those that the rows are meant to cover: one
    without rows is left empty. With ``labels``, ``df`` is read twice and should be
    a written table. Rows are dealt by label first, large labels over several tasks,
    so the number of files follows the data.
    """
    spark = df.sparkSession
    covered = {row[0] for row in df.select(label).distinct().collect()} if labels else set()
    nothing, df = df.drop(label).limit(0), df.hint("rebalance", label)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        if fmt == "csv":
            write_csv(df, root, partition_by=[label])
        else:
            df.write.mode("overwrite").partitionBy(label).parquet(root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for value in set(labels) - covered:
        nothing.write.mode("overwrite").options(**CSV_OPTIONS if fmt == "csv" else {}).format(fmt).save(
            _label_folder(root, label, value))


def read_staged(spark: SparkSession, root: str, fmt: str = "csv",
                label: str = "label") -> DataFrame:
    """Staged rows with their label column."""
    if fmt == "csv":
        schema = T.StructType(schemas.READINGS.fields + [T.StructField(label, T.StringType())])
        return (spark.read.options(**_read_options()).option("mode", "FAILFAST")
                .schema(schema).csv(root))
    return spark.read.parquet(root)


def stage_parquet(df: DataFrame, path: str, time_column: str = "datetime_from_utc") -> None:
    """Write Parquet partitioned by the UTC month of ``time_column``.

    Rows with a null time go to their own (null) partition.
    """
    month = F.date_format(F.col(time_column), "yyyy-MM")
    (df.withColumn("month", month).hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(path))


def read_parquet_stage(spark: SparkSession, path: str,
                       schema: T.StructType = schemas.READINGS) -> DataFrame:
    """Read a month-partitioned Parquet stage back, without the month column."""
    staged = T.StructType([*schema.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(staged).parquet(path).drop("month")
