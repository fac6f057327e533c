"""Fields and types found in landed results, against a plain walk through the same pages."""

from __future__ import annotations

import json
from collections import Counter

from airlake.operators import endpoint_types
from airlake.plans import endpoint_jobs
from airlake.sources import tables
from tests.builders import pages_df

# Made-up pages: repeated names, names that differ in case or hold dots, odd numbers, deep nesting.
ODD_BODIES = [
    '{"results":[{"a":1,"a":2.0,"A":"x","b":[1,null,{"c":1e3}],"a.b":true,"e":{}}]}',
    '{"results":[{"a":9223372036854775807,"b":null,"big":9223372036854775808}, null, 5]}',
    '{"results":[{"d":' + '{"d":[' * 9 + "1" + "]}" * 9 + "}]}",
    '{"results":[{"a":"text"}]}]', '{"results":{"a":"text"}}', "<html>", "", None, '{"results":[]}']


def walked(rows) -> set[tuple]:
    found: dict = {}

    def walk(endpoint, path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}.get(
            type(value)) or ("integer" if -2**63 <= value < 2**63 else "number")
        found.setdefault((endpoint, path), Counter())[kind] += 1
        for name, inner in value.items() if isinstance(value, dict) else ():
            walk(endpoint, f"{path}.{name}", inner)
        for inner in value if isinstance(value, list) else ():
            walk(endpoint, f"{path}[]", inner)

    for row in rows:
        try:
            page = json.loads(row["body"] or "")
        except ValueError:
            continue
        if row["status"] == 200 and isinstance(page, dict) and isinstance(page.get("results"), list):
            for result in page["results"]:
                walk(row["endpoint"], "results[]", result)
    out = set()
    for (endpoint, path), kinds in found.items():
        nulls = kinds.pop("null", 0)
        name = "null" if not kinds else next(iter(kinds)) if len(kinds) == 1 else (
            "number" if set(kinds) == {"integer", "number"} else "mixed")
        out.add((endpoint, path, name, sum(kinds.values()), nulls))
    return out


def test_odd_pages(spark, tmp_path):
    pages = pages_df(spark, [{"page": i, "body": body} for i, body in enumerate(ODD_BODIES, 1)])
    counts = endpoint_types.value_counts(pages, str(tmp_path))
    got = endpoint_types.endpoint_paths(counts).collect()
    assert {tuple(r) for r in got} == walked(pages.collect()) and len(got) > 25


def test_columns_have_the_types_found(spark, tmp_path):
    pages = pages_df(spark, [{"page": 1, "body": json.dumps({"results": [
        {"id": 1, "ID": "x", "v": 1, "at": {"lat": 1.5}, "mixed": [1]}, {"id": 2, "v": 0.5, "mixed": "m", "none": None}]})}])
    counts = endpoint_types.value_counts(pages, str(tmp_path))
    types = {tuple(r["steps"]): r["type"] for r in endpoint_types.typed(counts, "steps").collect()}
    rows = endpoint_types.typed_results(pages, types)
    assert dict(rows.dtypes) == {"ID": "string", "at": "struct<lat:double>", "id_2": "bigint", "mixed": "string",
                                 "none": "string", "v": "double"}
    assert [(r["id_2"], r["ID"], r["v"], r["mixed"]) for r in rows.collect()] == [(1, "x", 1.0, "[1]"), (2, None, 0.5, "m")]


def test_whole_folder(spark, sf_small):
    got = endpoint_jobs.endpoint_tables(spark, sf_small).collect()
    assert {tuple(r) for r in got} == walked(tables.landed_pages(spark, sf_small).collect())
    assert len(got) == len({(r["endpoint"], r["path"]) for r in got}) > 50


def test_few_large_pages_are_decoded_at_once(spark, sf_small):
    spark.conf.unset(tables.READ_AT_ONCE)
    tables.landed_pages(spark, sf_small)
    assert int(spark.conf.get(tables.READ_AT_ONCE)) == tables.PAGES_AT_ONCE <= 128
