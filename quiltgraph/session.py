"""Spark session helpers: a tuned builder and the shared folders jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.quiltgraph.output.dir"


def build_session(master: str | None = None, app_name: str = "quiltgraph",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with settings suited to these jobs.

    Adaptive execution coalesces small shuffle partitions, splits skewed join partitions and
    turns joins into broadcasts only when the measured side is small. The session time zone is
    UTC so timestamps and hour windows agree everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Raises when it is unset: iterative jobs cut their lineage there, and a machine-local
    temporary folder would not survive the loss of an executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and re.match(r"local($|\[)", spark.sparkContext.master):
            # A single-machine session has no cluster to share with; its own disk is shared.
            found = tempfile.mkdtemp(prefix="quiltgraph-checkpoints-")
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return found


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is configured."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(found or fallback)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.quiltgraph.output.dir`` when set, else a ``quiltgraph-output`` folder beside the
    checkpoint data.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "quiltgraph-output")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one job run, so no earlier output is ever replaced."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
