"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import playlog


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Unix seconds and local clock times are converted explicitly with a zone, so
    the session zone only has to be fixed; UTC keeps timestamps printed and
    compared the same everywhere. Adaptive execution re-plans joins from the
    measured size of each shuffle and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Python functions of this package run inside tasks; ship them with the
    # task rather than requiring the package to be installed on every worker.
    cloudpickle.register_pickle_by_value(playlog)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def build_session(app_name: str = "playlog", master: str | None = None) -> SparkSession:
    """A session for command-line use; clusters normally pass their own."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    return prepare(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the session already names (spark.checkpoint.dir or one set
    on the context). Only a local-mode session with none gets a private
    temporary folder; on a cluster that would not be shared, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playlog-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/playlog-{name}-{uuid.uuid4().hex}"
