"""Tables, de-duplicating appends, staging formats and staged CSV parsing."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from airlake import schemas, session
from airlake.operators import storage
from airlake.plans import load_jobs
from airlake.plans.common import Run
from airlake.session import run_dir
from airlake.sources import staged_lines, staging
from tests.test_readings import _reading


@pytest.fixture()
def database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    storage.create_database(spark, name, run_dir(spark, "tests") + "/warehouse")
    return name


def test_append_twice_equals_append_once(spark, database, tmp_path):
    table = f"{database}.readings"
    storage.ensure_table(spark, table, schemas.READINGS)
    rows = ([_reading(1, h) for h in range(5)] + [_reading(2, 0), _reading(2, 0, value=7.0),
                                                    _reading(2, 1, value=None)]
            + [(3, 1.0, "u", "p", None, None, None, None, None)])
    batch = spark.createDataFrame(rows, schemas.READINGS)
    first = storage.append_new(spark, batch, table, str(tmp_path / "a"))
    second = storage.append_new(spark, batch, table, str(tmp_path / "b"))
    assert (first.rows_inserted, second.rows_inserted) == (7, 0)
    assert spark.table(table).count() == 7
    assert spark.read.parquet(str(tmp_path / "a/set_aside")).count() == 1
    winner = spark.table(table).where("sensor_id = 2 and hour(datetime_from_utc) = 0").first()
    assert winner["value"] == 7.0


def test_stored_rows_win(spark, database, tmp_path):
    table = f"{database}.readings"
    storage.replace_table(spark.createDataFrame([_reading(1, 0, value=1.0)], schemas.READINGS), table)
    batch = spark.createDataFrame([_reading(1, 0, value=9.0), _reading(1, 1)], schemas.READINGS)
    result = storage.append_new(spark, batch, table, str(tmp_path / "a"))
    assert result.rows_inserted == 1
    assert spark.table(table).where("hour(datetime_from_utc) = 0").first()["value"] == 1.0


def test_reset_truncates_and_drops(spark, database):
    table = f"{database}.readings"
    storage.replace_table(spark.createDataFrame([_reading(1, 0)], schemas.READINGS), table)
    storage.reset_table(spark, table)
    assert spark.table(table).count() == 0 and len(spark.table(table).columns) == 9
    storage.reset_table(spark, table, drop=True)
    storage.reset_table(spark, table, drop=True)
    assert not spark.catalog.tableExists(table)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Awkward unit texts made up for the test.
    texts = ['µg/m³', 'a "b", c', "NA", None, "two\nlines", "  padded  ", "", "\\N", "\0", '"']
    rows = [(i, 1.5, t, "pm25", None, t, None, None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.READINGS)
    path = str(tmp_path / "csv")
    staging.write_csv(df, path)
    back = staging.read_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_csv_header_mismatch_fails(spark, tmp_path):
    df = spark.createDataFrame([_reading(1, 0)], schemas.READINGS)
    swapped = df.select("sensor_id", "value", "units", "pollutant", "datetime_to_utc",
                        "datetime_from_local", "datetime_from_utc", "datetime_to_local",
                        "coverage_pct")
    path = str(tmp_path / "swapped")
    staging.write_csv(swapped, path)
    with pytest.raises(Exception):
        staging.read_csv(spark, path).collect()


def test_staging_label_uses_dates_as_written(spark):
    got = spark.range(1).select(staging.staging_label(
        "hourly", "ca", F.lit("2016-01-01T00:00:00Z"), F.lit("2025-07-31T23:59:59-08:00"))).first()[0]
    assert got == "hourly_ca_20160101_to_20250731"


def _lines(spark, lines, name="hourly_ca_20240101_to_20240102.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_staged_lines_become_typed_records(spark):
    # Staging lines made up for the test: quoted commas, a record over two lines,
    # a cut line, an extra field, NA and a carriage return.
    lines = [
        staged_lines.HEADER + "\r",
        '1,2.5,"µg/m³ ""approx"", est",pm25,2024-01-01 00:00:00+00:00,L,2024-01-01 01:00:00+00:00,L,100.0',
        '2,3.5,"first',
        'second",pm25,2024-01-01 00:00:00+00:00,L,2024-01-01 01:00:00+00:00,L,100.0\r',
        '3,4.5,ug,pm25,2024-01-01 00:00:00+00:00,2024-01-0',
        '4,NA,ug,pm25,2024-01-01 00:00:00+00:00,L,2024-01-01 01:00:00+00:00,L,100.0',
        '5,1.0,NA, pm25 ,2024-01-01 00:00:00+00:00,,2024-01-01 01:00:00+00:00,L,100.0,extra',
        '6,1.0,NA, pm25 ,2024-01-01 00:00:00+00:00,,2024-01-01 01:00:00+00:00,L,',
    ]
    typed, headers = staged_lines.parse_staged(_lines(spark, lines))
    got = {r["start_line"]: r for r in typed.collect()}
    assert headers.first()["header_ok"] and headers.first()["lines"] == 8
    assert got[2]["units"] == 'µg/m³ "approx", est' and got[2]["reason"] is None
    assert got[3]["units"] == "first\nsecond" and got[3]["reason"] is None
    assert got[5]["reason"] == "field_count"
    assert got[6]["reason"] == "value"
    assert got[7]["reason"] == "field_count"
    assert got[8]["reason"] is None and got[8]["pollutant"] == " pm25 "
    assert got[8]["datetime_from_local"] is None and got[8]["coverage_pct"] is None
    assert got[8]["units"] == "NA"


def test_record_spanning_a_chunk_boundary(spark):
    lines = [staged_lines.HEADER, '1,1.0,"a', 'b",p,2024-01-01 00:00:00+00:00,L,,L,1.0',
             '2,1.0,u,p,2024-01-01 00:00:00+00:00,L,,L,1.0']
    records = staged_lines.logical_records(staged_lines.clean_lines(_lines(spark, lines)),
                                           chunk_lines=2).collect()
    got = {r["start_line"]: (r["n_lines"], r["record"]) for r in records}
    assert got[2][0] == 2 and got[2][1].startswith('1,1.0,"a\nb"')
    assert got[4][0] == 1


def test_records_of_any_length(spark):
    # Made up for the test: a very long quoted field, a record over 1,200 lines, quoted
    # empty fields, text after a closing quote, and a quote that is never closed.
    times = "2024-01-01 00:00:00+00:00,,2024-01-01 01:00:00+00:00,"
    lines = [staged_lines.HEADER, f'1,2.0,"{"x" * 200_000}",pm25,{times},', f'2,"",u,"",{times},""',
             '3,2.0,"' + "a", *["b,"] * 1_200, f'c",pm25,{times},', f'4,1.0,"abc"def,p,{times},',
             f'5,1.0,"never closed,p,{times},', *[f"6,1.0,u,p,{times},"] * 3_000]
    typed, _ = staged_lines.parse_staged(_lines(spark, lines))
    rows = {r["start_line"]: r for r in typed.collect()}
    assert sorted(rows) == [2, 3, 4, 1206, 1207]
    assert [rows[i]["reason"] for i in (2, 3, 4, 1207)] == [None, None, None, "field_count"]
    assert len(rows[2]["units"]) == 200_000 and len(rows[4]["units"].split("\n")) == 1_202
    assert (rows[3]["value"], rows[3]["pollutant"], rows[3]["coverage_pct"]) == (None, None, None)
    assert rows[1206]["reason"] or rows[1206]["units"] == '"abc"def'


def test_bad_header_rejects_the_file(spark):
    lines = ["sensor_id,value", "1,2.0"]
    typed, headers = staged_lines.parse_staged(_lines(spark, lines))
    assert not headers.first()["header_ok"]
    assert typed.where("header_ok").count() == 0


def test_staged_readings_load_unchanged(spark, tmp_path, database):
    rows = [_reading(1, 0), (2, None, None, "", None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.READINGS).withColumn("label", F.col("sensor_id").cast("string"))
    staging.stage_by_label(df, str(tmp_path / "staged"))
    again = spark.createDataFrame([(2, 7.0, "new", None, None, None, None, None, None)], schemas.READINGS)
    staging.stage_by_label(again.withColumn("label", F.lit("2")), str(tmp_path / "staged"))
    back = staging.read_staged(spark, str(tmp_path / "staged")).orderBy("sensor_id").collect()
    assert [(r["sensor_id"], r["value"]) for r in back] == [(1, rows[0][1]), (2, 7.0)]
    staging.write_csv(df.drop("label"), str(tmp_path / "csv"))
    assert load_jobs.load_csv(spark, str(tmp_path / "csv"), f"{database}.loaded") == 2
    assert sorted(map(tuple, spark.table(f"{database}.loaded").collect())) == rows


def test_empty_stages_keep_their_columns(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.READINGS)
    staging.stage_parquet(empty, str(tmp_path / "parquet"))
    staging.write_csv(empty, str(tmp_path / "csv"))
    for back in (staging.read_parquet_stage(spark, str(tmp_path / "parquet")), staging.read_csv(spark, str(tmp_path / "csv"))):
        assert back.columns == schemas.READING_COLUMNS and back.collect() == []


def test_a_failed_append_is_recorded_and_raised(spark, database):
    run = Run(spark, "failing")
    storage.ensure_table(spark, f"{database}.runs", schemas.LEDGER)
    batch = spark.createDataFrame([_reading(1, 0)], schemas.READINGS)
    with pytest.raises(Exception, match="absent_table"):
        load_jobs.record_run(spark, run, "job", f"{database}.absent_table", f"{database}.runs", batch)
    closing = spark.table(f"{database}.runs").where("status = 'FAILED'").first()
    assert "absent_table" in closing["error_message"] and closing["rows_inserted"] == 0


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"
    class Session:
        sparkContext = Context()
    monkeypatch.setattr(session, "_configured_checkpoint_dir", lambda spark: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
