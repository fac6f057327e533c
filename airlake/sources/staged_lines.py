"""CSV records from the physical lines of staging files.

The ``staged_csv`` table holds staging CSV files line by line: ``file_name``,
``line_no`` (1-based) and ``line`` (end of line removed). A record ends at the
first line break outside double quotes, so a quoted field holding a line
break makes one record of two lines.

Whether a line starts a record depends on the parity of all double quotes
before it in its file: a running sum. To keep a very large file from landing
in one task, the running sum is computed in two levels: lines are cut into
chunks of ``CHUNK_LINES`` consecutive lines, each chunk's parity is summed,
the chunk parities are prefix-summed per file (one small row per chunk), and
each chunk then finishes its own running sum in a window partitioned by
(file, chunk). The start line of a record that began in an earlier chunk is
carried over the same way.

The fields of a record are its commas outside quotes and one more. They are
counted line by line, and only records with the right number of fields and no
unclosed quote are put together, so an unclosed quote never gathers the rest of
its file in one task. Fields are then split with ``from_csv``. Empty fields are
null, quoted or not; all other text (``NA``, outer spaces) is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators.joins import broadcast_if_small

CHUNK_LINES = 100_000

HEADER = ",".join(schemas.READING_COLUMNS)

# Staging UTC text such as ``2017-05-04 00:00:00+00:00``.
_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed."""
    return lines.select("file_name", "line_no",
                        F.regexp_replace("line", "\r$", "").alias("line"))


def logical_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES,
                    fields: int = len(schemas.READING_COLUMNS)) -> DataFrame:
    """One row per CSV record: ``file_name, start_line, n_lines, record``.

    ``lines`` are cleaned physical lines (see :func:`clean_lines`). The header
    line is a record like any other (``start_line`` 1). A record with another
    number of fields, or with a quote that is never closed, has a null ``record``.
    """
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    base = lines.select("file_name", "line_no", "line",
                        (quotes % 2).cast("int").alias("_odd"),
                        F.floor((F.col("line_no") - 1) / chunk_lines).cast("bigint").alias("_chunk"))

    by_chunk = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunk_parity = (base.groupBy("file_name", "_chunk").agg((F.sum("_odd") % 2).alias("_p"))
                    .withColumn("_offset",
                                F.coalesce(F.sum("_p").over(by_chunk), F.lit(0)) % 2))

    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (base.join(chunk_parity.select("file_name", "_chunk", "_offset"),
                        ["file_name", "_chunk"])
              .withColumn("_starts", ((F.col("_offset")
                                       + F.coalesce(F.sum("_odd").over(before), F.lit(0))) % 2) == 0)
              .withColumn("_start_here",
                          F.max(F.when(F.col("_starts"), F.col("line_no"))).over(upto)))

    carried = (marked.groupBy("file_name", "_chunk")
               .agg(F.max(F.when(F.col("_starts"), F.col("line_no"))).alias("_last_start"))
               .withColumn("_carried", F.max("_last_start").over(by_chunk))
               .select("file_name", "_chunk", "_carried"))
    assigned = (marked.join(carried, ["file_name", "_chunk"])
                .withColumn("start_line", F.coalesce("_start_here", "_carried")))

    # A line's parts between quotes are outside and inside a quoted field in turn.
    first_inside = F.when(F.col("_starts"), 0).otherwise(1)
    commas = F.aggregate(
        F.transform(F.split("line", '"'), lambda part, i: F.when(
            (i + first_inside) % 2 == 0, F.length(part) - F.length(F.translate(part, ",", ""))).otherwise(0)),
        F.lit(0), lambda total, n: total + n)
    counted = assigned.withColumn("_commas", commas)
    record = ["file_name", "start_line"]
    sizes = counted.groupBy(*record).agg(
        F.count(F.lit(1)).alias("n_lines"),
        ((F.sum("_commas") == fields - 1) & (F.sum("_odd") % 2 == 0)).alias("_whole"))
    parts = counted.join(sizes.where("_whole"), record, "left_semi").groupBy(*record).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    text = F.array_join(F.transform("_parts", lambda p: p.getField("line")), "\n")
    return sizes.join(parts, record, "left").select(*record, "n_lines", text.alias("record"))


_CSV = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "nullValue": "",
        "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": "_broken"}


def split_fields(record):
    """The nine fields of a record as text, and ``_broken`` where it has another number."""
    columns = ", ".join(f"{name} string" for name in schemas.READING_COLUMNS)
    return F.from_csv(record, f"{columns}, _broken string", _CSV)


def typed_records(records: DataFrame) -> DataFrame:
    """Records (other than headers) split and typed, with a reason when bad.

    Columns: ``file_name, start_line``, the nine reading columns, and
    ``reason``: null for a good record, else ``field_count`` or the name of the
    first column that does not parse.
    """
    fields = split_fields(F.col("record"))
    rows = records.select("file_name", "start_line", fields.alias("_f"))
    raw = {name: F.nullif(F.col("_f")[name], F.lit("")) for name in schemas.READING_COLUMNS}
    parsed = {
        "sensor_id": raw["sensor_id"].try_cast("bigint"),
        "value": raw["value"].try_cast("double"),
        "units": raw["units"],
        "pollutant": raw["pollutant"],
        "datetime_from_utc": _utc(raw["datetime_from_utc"]),
        "datetime_from_local": raw["datetime_from_local"],
        "datetime_to_utc": _utc(raw["datetime_to_utc"]),
        "datetime_to_local": raw["datetime_to_local"],
        "coverage_pct": raw["coverage_pct"].try_cast("double"),
    }
    checks = [F.when(F.col("_f").isNull() | F.col("_f._broken").isNotNull(), F.lit("field_count"))]
    for name in ("sensor_id", "value", "datetime_from_utc", "datetime_to_utc", "coverage_pct"):
        checks.append(F.when(raw[name].isNotNull() & parsed[name].isNull(), F.lit(name)))
    return rows.select("file_name", "start_line",
                       *[parsed[n].alias(n) for n in schemas.READING_COLUMNS],
                       F.coalesce(*checks).alias("reason"))


def _utc(text):
    valid = text.rlike(_UTC_TEXT)
    return F.when(valid, F.try_to_timestamp(text))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: physical line count and whether line 1 is the expected header."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(HEADER))),
                   F.lit(False)).alias("header_ok"))


def parse_staged(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records of files with a good header, per-file header check)."""
    cleaned = clean_lines(lines)
    headers = file_headers(cleaned)
    records = logical_records(cleaned).where(F.col("start_line") > 1)
    header_flags = broadcast_if_small(headers.select("file_name", "header_ok"))
    typed = typed_records(records).join(header_flags, "file_name")
    return typed, headers
