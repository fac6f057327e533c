"""Intermediate tables of the operators, written below the session's shared folder.

An operator that reads a result more than once writes it as Parquet and reads it
back. That cuts the lineage: a lost executor costs its running tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.session import run_dir


class Workspace:
    """A folder of its own for one run of one operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = run_dir(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as a written table, read back with the same columns."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
