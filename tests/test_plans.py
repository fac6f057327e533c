"""Plan shape: filters reach the scan, no Python in the hot path, bounded windows."""

from __future__ import annotations

from airlake.operators import catalog, coverage, pulls, readings
from airlake.plans import pull_jobs
from airlake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_endpoint_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(readings.flatten_hourly(tables.landed_pages(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(endpoint), IsNotNull(page), EqualTo(endpoint,hours)" in plan


def test_no_python_evaluation_in_flatten_or_coverage(spark, sf_small):
    pages = tables.landed_pages(spark, sf_small)
    for df in (readings.flatten_hourly(pages), pulls.pull_report(pages),
               coverage.sensor_coverage(readings.flatten_hourly(pages))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pull_rules_need_one_exchange(spark, sf_small):
    scan = tables.read_table(spark, sf_small, tables.LANDED_PAGES)
    plan = _plan(readings.flatten_hourly(scan))
    assert plan.count("Exchange hashpartitioning") == 1


def test_pages_are_chosen_before_readings_are_exploded(spark, sf_small):
    scan = tables.read_table(spark, sf_small, tables.LANDED_PAGES)
    plan = _plan(readings.flatten_hourly(scan))
    # The plan is printed from the last operator to the first.
    assert plan.index("Generate") < plan.index("Window") < plan.index("Exchange hashpartitioning")


def test_catalog_semi_join_is_broadcast_before_parsing(spark, sf_small):
    pages = tables.landed_pages(spark, sf_small)
    sensors = catalog.sensor_catalog(catalog.filter_bbox(catalog.locations(pages)))
    plan = _plan(readings.backfill(pages, sensors))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_first_measurements_are_cut_before_the_exchange(spark, sf_small):
    df = pull_jobs.first_measurements(spark, sf_small)
    df._jdf.queryExecution().optimizedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    pages = tables.landed_pages(spark, sf_small)
    one = readings.flatten_hourly(pages.repartition(1))
    many = readings.flatten_hourly(pages.repartition(7, "response_id"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
