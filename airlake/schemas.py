"""Schemas of the input tables, of API result objects, and of the outputs.

Result-object schemas are given to ``from_json`` explicitly, so that a body
that lacks a field gives a null instead of changing the inferred type, and so
that only the fields the jobs use are materialized.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Nine reading columns, in the order the staging CSV files and the warehouse
# table use.
READING_COLUMNS = [
    "sensor_id", "value", "units", "pollutant",
    "datetime_from_utc", "datetime_from_local",
    "datetime_to_utc", "datetime_to_local", "coverage_pct",
]

READINGS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("units", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("datetime_from_utc", T.TimestampType()),
    T.StructField("datetime_from_local", T.StringType()),
    T.StructField("datetime_to_utc", T.TimestampType()),
    T.StructField("datetime_to_local", T.StringType()),
    T.StructField("coverage_pct", T.DoubleType()),
])

READING_KEY = ["sensor_id", "datetime_from_utc"]

LEDGER_COLUMNS = [
    "job_id", "job_name", "start_time", "end_time", "status", "notes",
    "error_message", "rows_inserted", "source_start_time", "source_end_time",
]

LEDGER = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("source_start_time", T.TimestampType()),
    T.StructField("source_end_time", T.TimestampType()),
])

# Columns a ledger row must carry; Parquet tables do not enforce NOT NULL.
LEDGER_REQUIRED = ["job_id", "job_name", "start_time", "status"]

LANDED_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("request", T.MapType(T.StringType(), T.StringType())),
    T.StructField("status", T.IntegerType()),
    T.StructField("quota_limit", T.IntegerType()),
    T.StructField("quota_remaining", T.IntegerType()),
    T.StructField("quota_reset", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

_TIME_PAIR = "struct<utc:string,local:string>"

# One element of ``results`` on the ``hours`` and ``measurements`` endpoints.
MEASUREMENT_RESULT = (
    "struct<value:double,"
    "parameter:struct<name:string,units:string>,"
    f"period:struct<datetimeFrom:{_TIME_PAIR},datetimeTo:{_TIME_PAIR}>,"
    "coverage:struct<percentCoverage:double>>"
)

# One element of ``results`` on the ``locations`` endpoint.
LOCATION_RESULT = (
    "struct<id:bigint,name:string,"
    "coordinates:struct<latitude:double,longitude:double>,"
    "sensors:array<struct<id:bigint,parameter:struct<name:string>>>,"
    f"datetimeLast:{_TIME_PAIR}>"
)

PARAMETER_RESULT = (
    "struct<id:bigint,name:string,displayName:string,units:string,description:string>"
)

COUNTRY_RESULT = "struct<id:bigint,code:string,name:string>"

CATALOG = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("datetimeLast", T.StructType([
        T.StructField("utc", T.StringType()),
        T.StructField("local", T.StringType()),
    ])),
])
