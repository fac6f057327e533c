"""Paged pulls and their stop rules.

A *pull* is the set of landed rows of one endpoint and sensor with one
requested time window. Its pages are requested 1, 2, 3, ... and the client
stops at the first page that

- never landed (``missing_page``),
- has an HTTP status other than 200 (``http_error``),
- has a body that is not JSON with a ``results`` array (``bad_body``),
- has an empty ``results`` array (``exhausted``),

or after ``max_pages`` pages (``page_cap``). A page that landed more than
once counts once: the latest ``fetched_at`` wins, then the greater
``response_id``. One failing pull never affects another.

Plan shape. Both operators run the rules as window functions partitioned by
the pull key, so the whole computation is one exchange on that key:

- :func:`page_outcomes` works on page metadata only (one row per landed
  page; the body is reduced to a result count before the exchange). It
  feeds the pull report and the accepted-page list.
- :func:`pull_results` parses each body once into an array of compact typed
  readings, applies the same rules to those rows, and only then explodes the
  accepted pages, so bodies are never shuffled and no join back is needed.

A window partition has one row for each landing of a pull's pages. A busy sensor
has many pulls, so its data is spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import request_window, utc_instant
from airlake.sources.pages import for_endpoint, with_results

PULL_KEYS = ["endpoint", "sensor_id", "window_from", "window_to"]
MAX_PAGES = 100

HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
EXHAUSTED = "exhausted"
PAGE_CAP = "page_cap"
MISSING_PAGE = "missing_page"


def with_pull_window(pages: DataFrame) -> DataFrame:
    """Add ``window_from`` / ``window_to``: the requested window as written."""
    window_from, window_to = request_window(F.col("request"))
    return pages.withColumn("window_from", window_from).withColumn("window_to", window_to)


def _is_bad(status: Column, n_results: Column) -> Column:
    """A page that stops its pull: non-200, unreadable, or empty."""
    ok = (status == 200) & n_results.isNotNull() & (n_results > 0)
    return ~F.coalesce(ok, F.lit(False))


def page_meta(pages: DataFrame, endpoint: str = "hours") -> DataFrame:
    """Landed pages of an endpoint reduced to metadata: the body becomes a result count."""
    return (with_results(with_pull_window(for_endpoint(pages, endpoint)))
            .select(*PULL_KEYS, "page", "response_id", "status", "quota_remaining",
                    "fetched_at", F.array_size("results").alias("n_results")))


def outcomes_of(meta: DataFrame, max_pages: int = MAX_PAGES, keys: list[str] = PULL_KEYS) -> DataFrame:
    """Latest landing of each page of :func:`page_meta` rows, with its outcome.

    Adds ``accepted`` (the page is part of the accepted prefix) and ``stops``
    (the page that ended the pull). ``keys`` name a pull, or one of its states.
    """
    by_landing = Window.partitionBy(*keys).orderBy(
        F.col("page"), F.col("fetched_at").desc(), F.col("response_id").desc())
    latest = (meta.withColumn("_prev_page", F.lag("page").over(by_landing))
              .where(F.col("_prev_page").isNull() | (F.col("_prev_page") != F.col("page")))
              .drop("_prev_page"))

    by_page = Window.partitionBy(*keys).orderBy("page")
    upto_here = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_here = by_page.rowsBetween(Window.unboundedPreceding, -1)
    in_range = (F.col("page") >= 1) & (F.col("page") <= max_pages)
    bad = F.when(in_range, _is_bad(F.col("status"), F.col("n_results")).cast("int"))
    position = F.sum(in_range.cast("int")).over(upto_here)
    contiguous = in_range & (F.col("page") == position)
    bad_through = F.coalesce(F.max(bad).over(upto_here), F.lit(0))
    bad_before = F.coalesce(F.max(bad).over(before_here), F.lit(0))
    return (latest
            .withColumn("accepted", contiguous & (bad_through == 0))
            .withColumn("stops", contiguous & (bad == 1) & (bad_before == 0)))


def page_outcomes(pages: DataFrame, endpoint: str = "hours", max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per landed page of an endpoint (latest landing), with its outcome.

    Columns: the pull key, ``page``, ``response_id``, ``status``,
    ``quota_remaining``, ``fetched_at``, ``n_results``, ``accepted`` and ``stops``.
    """
    return outcomes_of(page_meta(pages, endpoint), max_pages)


def accepted_pages(pages: DataFrame, endpoint: str = "hours",
                   max_pages: int = MAX_PAGES) -> DataFrame:
    """The pages a pull accepts: ``response_id, sensor_id, page, n_results``."""
    return (page_outcomes(pages, endpoint, max_pages=max_pages)
            .where("accepted")
            .select("response_id", "sensor_id", "page", "n_results"))


def pull_report(pages: DataFrame, endpoint: str = "hours",
                max_pages: int = MAX_PAGES) -> DataFrame:
    """Per pull: pages and records accepted, why it stopped, last status and quota.

    ``last_status`` and ``quota_remaining`` are those of the page that stopped
    the pull, else of the last accepted page.
    """
    return report_of(page_outcomes(pages, endpoint, max_pages=max_pages), max_pages)


def report_of(outcomes: DataFrame, max_pages: int = MAX_PAGES, also: dict[str, Column] | None = None) -> DataFrame:
    """The pull report of :func:`outcomes_of` rows, one row per pull, with further aggregates ``also``."""
    also = also or {}
    stop = F.max(F.when(F.col("stops"), F.struct(
        F.col("status"), F.col("n_results"), F.col("quota_remaining"))))
    last = F.max(F.when(F.col("accepted"), F.struct(
        F.col("page"), F.col("status"), F.col("quota_remaining"))))
    report = outcomes.groupBy(*PULL_KEYS).agg(
        F.count_if(F.col("accepted")).cast("int").alias("pages_accepted"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("n_results"))), F.lit(0))
        .cast("bigint").alias("records"),
        stop.alias("_stop"), last.alias("_last"), *[value.alias(name) for name, value in also.items()])
    capped = F.col("pages_accepted") >= max_pages
    reason = (F.when(capped, F.lit(PAGE_CAP))
              .when(F.col("_stop").isNull(), F.lit(MISSING_PAGE))
              .when(F.col("_stop.status") != 200, F.lit(HTTP_ERROR))
              .when(F.col("_stop.n_results").isNull(), F.lit(BAD_BODY))
              .otherwise(F.lit(EXHAUSTED)))
    use_stop = ~capped & F.col("_stop").isNotNull()
    return report.select(
        "sensor_id", "window_from", "window_to", "pages_accepted", "records",
        reason.alias("stop_reason"),
        F.when(use_stop, F.col("_stop.status")).otherwise(F.col("_last.status"))
        .alias("last_status"),
        F.when(use_stop, F.col("_stop.quota_remaining"))
        .otherwise(F.col("_last.quota_remaining")).alias("quota_remaining"), *also)


def result_columns(result: Column) -> list[Column]:
    """The eight reading columns (all but ``sensor_id``) of one result object.

    The sensor comes from the request, not from the payload.
    """
    period = result.getField("period")
    start, end = period.getField("datetimeFrom"), period.getField("datetimeTo")
    parameter = result.getField("parameter")
    return [
        result.getField("value").alias("value"),
        parameter.getField("units").alias("units"),
        parameter.getField("name").alias("pollutant"),
        utc_instant(start.getField("utc")).alias("datetime_from_utc"),
        start.getField("local").alias("datetime_from_local"),
        utc_instant(end.getField("utc")).alias("datetime_to_utc"),
        end.getField("local").alias("datetime_to_local"),
        result.getField("coverage").getField("percentCoverage").alias("coverage_pct"),
    ]


def landed_readings(pages: DataFrame, endpoint: str = "hours") -> DataFrame:
    """:func:`page_meta` rows with ``readings``: each page's results as reading columns."""
    return (with_results(with_pull_window(for_endpoint(pages, endpoint)), schemas.MEASUREMENT_RESULT)
            .select(*PULL_KEYS, "page", "response_id", "status", "quota_remaining", "fetched_at",
                    F.array_size("results").alias("n_results"),
                    F.transform("results", lambda r: F.struct(*result_columns(r))).alias("readings")))


def pull_results(pages: DataFrame, endpoint: str = "hours",
                 max_pages: int = MAX_PAGES) -> DataFrame:
    """Every result of every accepted page of an endpoint, as reading rows.

    Columns: the pull key, ``page``, ``response_id``, ``fetched_at`` and the nine
    reading columns. Nothing is cleaned; an absent object gives nulls.
    """
    in_range = for_endpoint(pages, endpoint).where(F.col("page").between(1, max_pages))
    return accepted_readings(landed_readings(in_range, endpoint), max_pages)


def accepted_readings(parsed: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """:func:`pull_results` from the :func:`landed_readings` of whole pulls."""
    accepted = outcomes_of(parsed.drop("quota_remaining"), max_pages).where("accepted")
    rows = accepted.select(*PULL_KEYS, "page", "response_id", "fetched_at", F.explode("readings").alias("_r"))
    return rows.select(*PULL_KEYS, "page", "response_id", "fetched_at", "_r.*").select(
        *PULL_KEYS, "page", "response_id", "fetched_at", *schemas.READING_COLUMNS)


def refetched_pages(pages: DataFrame, endpoints: tuple[str, ...] = ("hours", "measurements")
                    ) -> DataFrame:
    """Pages that landed more than once, and which landing counts."""
    rows = with_pull_window(pages.where(F.col("endpoint").isin(*endpoints)))
    landing = F.struct(F.col("fetched_at"), F.col("response_id"), F.col("status"))
    grouped = rows.groupBy(*PULL_KEYS, "page").agg(
        F.count(F.lit(1)).alias("landings"), F.max(landing).alias("_final"))
    return grouped.where(F.col("landings") > 1).select(
        *PULL_KEYS, "page", "landings",
        F.col("_final.response_id").alias("final_response_id"),
        F.col("_final.status").alias("final_status"))
