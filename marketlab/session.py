"""Session construction and shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution with skew splitting (one
# movie or stock code can hold a large share of all rows), UTC timestamps and
# ANSI casts so that malformed values fail loudly unless a job uses try_cast.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "marketlab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context).  Jobs
    write intermediate tables, stream checkpoints and exports below it, so it
    must be storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/marketlab/{job}/{uuid.uuid4().hex}"
