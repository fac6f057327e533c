"""Parsing landed API responses.

A landed response is one row of ``landed_pages``: the request that was sent
(endpoint, sensor, page number, request parameters), the HTTP status and rate
limit headers, when it landed, and the body text. Bodies of status-200
responses are JSON envelopes ``{"meta": {...}, "results": [...]}``; others are
error texts, HTML or empty.

Parsing uses ``from_json`` with an explicit schema of only the fields the jobs
read. ``results`` is null for a body that is not valid JSON, not an object, or
an object without a ``results`` array, which is exactly the "unreadable page"
case of the pull rules. The parser would stop at the end of the first value and
let any text follow it, so the body is parsed as the first of two elements of an
array, whose second is a mark that must come out of it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas


def for_endpoint(pages: DataFrame, endpoint: str) -> DataFrame:
    """Landed rows of one endpoint (a filter the Parquet scan receives)."""
    return pages.where(F.col("endpoint") == F.lit(endpoint))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# The least that tells a page from other text: elements are skipped, not read.
ANY_RESULT = "struct<_:string>"


def _marked(body: Column, result_type: str) -> Column:
    """The body and its mark, parsed as one array; null when they aren't JSON."""
    whole = F.concat(F.lit("["), body, F.lit(',{"body_length":'), F.length(body), F.lit("}]"))
    return F.from_json(whole, f"array<struct<results:array<{result_type}>,body_length:bigint>>", STRICT_JSON)


def _results(marked: Column, body: Column) -> Column:
    last = F.get(marked, F.lit(1)).getField("body_length")
    return F.when((F.size(marked) == 2) & (last == F.length(body)), F.get(marked, F.lit(0)).getField("results"))


def with_results(pages: DataFrame, result_type: str = ANY_RESULT) -> DataFrame:
    """``pages`` with ``results`` in place of ``body``: null where no array is readable.

    Any array counts, whatever its elements. Elements that aren't objects are null, or
    hold nulls only. Bodies are parsed once; only those with such an element, or without
    readable results, are parsed again as plain text. Each step has a column of its own,
    since Spark repeats an expression for every use within one ``select``.
    """
    body = F.col("body")
    each = F.transform(_results(_marked(body, "string"), body),
                       lambda text: F.from_json(text, result_type, STRICT_JSON))
    return (pages.withColumn("_marked", _marked(body, result_type))
            .withColumn("results", F.coalesce(_results(F.col("_marked"), body), each))
            .drop("body", "_marked"))


def latest_landing(pages: DataFrame, keys: list[Column | str]) -> DataFrame:
    """The latest landing of each page: greatest ``fetched_at``, then ``response_id``.

    Catalog endpoints (countries, parameters, locations) land a few pages in
    all, so a window per page key is cheap here.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(),
                                              F.col("response_id").desc())
    return (pages.withColumn("_landing", F.row_number().over(order))
            .where(F.col("_landing") == 1)
            .drop("_landing"))
