"""Session helpers: UTC time zone, adaptive execution, and a shared work folder.

All times in this library are UTC instants. Jobs call :func:`use_utc` so that
``date_trunc``, ``to_date`` and ``date_format`` work in UTC whatever the
cluster default is.

Jobs that write (staging files, tables, quarantine folders, streaming
checkpoints) write below one shared folder: the one the cluster names in
``spark.checkpoint.dir``. Only when no such setting exists (local runs and
tests) is a folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "airlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Evaluate all time expressions in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a folder is made once per
    session and registered as the checkpoint folder, so that ``checkpoint()``
    and the jobs agree on where durable data goes. On a cluster a local folder
    would be another one on each executor, so there the setting is required.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
    local = tempfile.mkdtemp(prefix="airlake-work-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of one job (not yet created)."""
    base = shared_dir(spark)
    return f"{base}/airlake/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A unique catalog identifier, e.g. for a run's database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
