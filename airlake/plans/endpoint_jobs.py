"""Loading API endpoints that no schema was written for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import endpoint_types
from airlake.plans.common import Run, pages
from airlake.sources.pages import for_endpoint


def endpoint_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store each endpoint's results as a table with typed columns; returns the fields found.

    The tables belong to the run: ``results_1``, ``results_2`` and so on, in the order of the
    endpoints' names, each with its endpoint as the table's comment.
    """
    run = Run(spark, "endpoint_tables")
    landed = pages(spark, root)
    counts = endpoint_types.value_counts(landed, run.path("counts"))
    found: dict[str, dict] = {}
    for row in endpoint_types.typed(counts, "endpoint", "steps").collect():     # one row for each field
        found.setdefault(row["endpoint"], {})[tuple(row["steps"])] = row["type"]
    for number, (endpoint, types) in enumerate(sorted(found.items()), start=1):
        rows = endpoint_types.typed_results(for_endpoint(landed, endpoint), types)
        table = run.copy_table(rows, f"results_{number}")
        comment = endpoint.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {table} IS '{comment}'")
    return endpoint_types.endpoint_paths(counts)
