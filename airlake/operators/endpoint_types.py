"""Fields and types of landed results, for endpoints that no schema was written for.

Bodies are read as ``VARIANT`` values. Every value in them is named by its path:
``results[]`` is an element of the results, ``results[].sensors[].id`` a field of the
objects in one of its arrays. Counts of paths are small, whatever the number of pages, so
the typed schema of an endpoint is made from them and the pages are then read with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.operators import storage
from airlake.sources.pages import with_results

LEVELS = 6          # levels of nesting looked at in one go; deeper results take another
LAST_VALUE_COUNTS = "spark.sql.variant.allowDuplicateKeys"
_TYPES = {"integer": "bigint", "number": "double", "boolean": "boolean"}


def _children(node: Column) -> Column:
    """The fields of an object or elements of an array, with the steps that lead to them."""
    child = lambda step, value: F.struct(F.array_append(node["steps"], step).alias("steps"), value.alias("value"))
    fields = F.transform(F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>")),
                         lambda e: child(F.concat(F.lit("."), e["key"]), e["value"]))
    elements = F.transform(F.try_variant_get(node["value"], "$", "array<variant>"), lambda e: child(F.lit("[]"), e))
    return F.coalesce(fields, elements, F.array().cast("array<struct<steps:array<string>,value:variant>>"))


def _kind(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = {"VOID": "null", "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
             "BIGINT": "integer"}
    return F.coalesce(F.create_map(*[F.lit(t) for pair in known.items() for t in pair])[name], F.lit("number"))


def _samples(results: Column) -> Column:
    """``value, n`` for each shape among a page's ``results``: which of them to look at, and for how many it stands.

    Results of one shape hold the same kinds at the same paths, so one of them stands for all.
    A shape doesn't tell how many elements an array has: results with arrays are looked at singly.
    Whole results stay within their page's row, so none are sorted or sent between tasks.
    """
    sample = lambda value, n: F.struct(value.alias("value"), F.lit(n).cast("bigint").alias("n"))

    def of_shape(shape: Column) -> Column:
        same = F.filter(results, lambda r: r["shape"].eqNullSafe(shape))
        return F.when(shape.contains("ARRAY<"), F.transform(same, lambda r: sample(r["value"], 1))).otherwise(
            F.transform(F.array(same), lambda all_: sample(F.get(all_, F.lit(0))["value"], F.size(all_))))

    return F.transform(F.array_distinct(results["shape"]), of_shape)


def _counts(pages: DataFrame, levels: int) -> DataFrame:
    """``endpoint, steps, kind, n, deeper``: values at each path, and whether some hold further levels."""
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',{"body_length":'), F.length("body"), F.lit("}]")))
    # A body that closes the array itself has no mark in second place.
    marked = lambda both: (F.size(both) == 2) & (
        F.try_variant_get(F.get(both, F.lit(1)), "$.body_length", "bigint") == F.length("body"))
    # The function names the parsed body, which Spark would else parse again for every use.
    results = F.transform(F.array(F.try_variant_get(whole, "$", "array<variant>")), lambda both: F.when(
        marked(both), F.try_variant_get(F.get(both, F.lit(0)), "$.results", "array<variant>")))
    looked_at = F.transform(F.array(F.transform(F.flatten(results), lambda value: F.struct(
        value.alias("value"), F.schema_of_variant(value).alias("shape")))), _samples)
    found = pages.where("status = 200").select("endpoint", F.explode(F.flatten(F.flatten(looked_at))).alias("found"))
    root = F.struct(F.array(F.lit("results"), F.lit("[]")).alias("steps"), F.col("found.value").alias("value"))
    rows = found.select("endpoint", "found.n", F.array(root).alias("level0"))
    for level in range(levels):
        rows = rows.withColumn(f"level{level + 1}", F.flatten(F.transform(f"level{level}", _children)))
    counted = lambda deeper: lambda n: F.struct(n["steps"].alias("steps"), n["value"].alias("value"), deeper(n).alias("deeper"))
    nodes = F.concat(*[F.transform(f"level{i}", counted(lambda n: F.lit(False))) for i in range(levels)],
                     F.transform(f"level{levels}", counted(lambda n: F.size(_children(n)) > 0)))
    return rows.select("endpoint", "n", F.explode(nodes).alias("node")).select("endpoint", "n", "node.*").groupBy(
        "endpoint", "steps", _kind(F.col("value")).alias("kind")).agg(F.sum("n").alias("n"), F.max("deeper").alias("deeper"))


def value_counts(pages: DataFrame, folder: str) -> DataFrame:
    """``endpoint, steps, kind, n``: values of each kind at each path of readable status-200 pages.

    ``steps`` leads from the page to the values: ``results``, ``[]``, ``.sensors``. An absent
    field counts as nothing; of a repeated name, the last value counts. The counts are written
    below ``folder``.
    """
    spark, levels = pages.sparkSession, LEVELS
    before = spark.conf.get(LAST_VALUE_COUNTS)
    spark.conf.set(LAST_VALUE_COUNTS, "true")
    try:
        counts = storage.materialize(_counts(pages, levels), f"{folder}/levels_{levels}")
        while counts.where("deeper").head(1):
            levels *= 2
            counts = storage.materialize(_counts(pages, levels), f"{folder}/levels_{levels}")
    finally:
        spark.conf.set(LAST_VALUE_COUNTS, before)
    return counts.drop("deeper")


def typed(counts: DataFrame, *place: Column | str) -> DataFrame:
    """``counts`` summed up for each ``place``: ``type, n_values, n_nulls``.

    ``type`` is object, array, string or boolean; integer where all numbers are written without
    fraction or exponent and fit 64 bits, number where not all are; mixed for values of several
    kinds; null where there are none.
    """
    is_null, kinds = F.col("kind") == "null", F.col("kinds")
    name = (F.when(F.size(kinds) == 0, "null").when(F.size(kinds) == 1, F.get(kinds, F.lit(0)))
            .when(kinds == F.array(F.lit("integer"), F.lit("number")), "number").otherwise("mixed"))
    return counts.groupBy(*place).agg(
        F.array_sort(F.collect_set(F.when(~is_null, F.col("kind")))).alias("kinds"),
        F.sum(F.when(is_null, 0).otherwise(F.col("n"))).alias("n_values"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_nulls")).withColumn("type", name).drop("kinds")


def endpoint_paths(counts: DataFrame) -> DataFrame:
    """``endpoint, path, type, n_values, n_nulls`` of :func:`value_counts`."""
    return typed(counts, "endpoint", F.array_join("steps", "").alias("path")).select(
        "endpoint", "path", "type", "n_values", "n_nulls")


def _unlike(names: list[str]) -> list[str]:
    """Column names that differ in more than case: later ones get a number."""
    taken, out = set(), []
    for name in names:
        new, number = name, 2
        while new.lower() in taken:
            new, number = f"{name}_{number}", number + 1
        taken.add(new.lower())
        out.append(new)
    return out


def result_type(types: dict[tuple[str, ...], str], steps: tuple[str, ...] = ("results", "[]")) -> tuple[str, str]:
    """The type of the values at ``steps``, with their own field names and with column names.

    Values of several kinds, nulls and objects without fields are kept as JSON text.
    """
    kind = types.get(steps, "null")
    if kind == "array":
        own, named = result_type(types, (*steps, "[]"))
        return f"array<{own}>", f"array<{named}>"
    inner = sorted(s for s in types if len(s) == len(steps) + 1 and s[:-1] == steps) if kind == "object" else []
    if not inner:
        name = _TYPES.get(kind, "string")
        return name, name
    names = [s[-1][1:] for s in inner]
    fields = [result_type(types, s) for s in inner]

    def struct(names: list[str], side: int) -> str:
        return "struct<" + ",".join(f"`{n.replace('`', '``')}`:{f[side]}" for n, f in zip(names, fields)) + ">"

    return struct(names, 0), struct(_unlike(names), 1)


def typed_results(pages: DataFrame, types: dict[tuple[str, ...], str]) -> DataFrame:
    """One row for each result of the readable status-200 ``pages`` of an endpoint, in typed columns.

    ``types`` has the endpoint's type for each ``steps``. Results that aren't all objects are one
    column, ``result``.
    """
    own, named = result_type(types)
    rows = with_results(pages.where("status = 200"), own).select(
        F.explode(F.col("results").cast(f"array<{named}>")).alias("result"))
    return rows.select("result.*") if named.startswith("struct") else rows
