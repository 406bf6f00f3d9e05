"""Session helpers: building a session for command-line use and locating shared storage."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Session setting naming the folder where jobs keep their stored tables.
STORAGE_SETTING = "strata.storage.dir"


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs are tuned for.

    Adaptive execution coalesces small shuffle outputs and splits skewed joins at
    run time; the session clock is UTC because sale dates and load times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors where jobs may keep tables.

    ``strata.storage.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``. A job never falls back to a machine-local folder.
    """
    for key in (STORAGE_SETTING, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or strata.storage.dir) on the session"
    )


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source folder, under the shared folder.

    Reruns over the same source replace the same tables, which is what makes a
    refresh idempotent; different jobs or sources never touch each other's tables.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/strata/{job}/{digest}"


def checkpointed(frame):
    """``frame`` computed once and saved under the cluster's checkpoint folder.

    For small intermediate results that several later branches read: each
    branch then reads the saved rows instead of recomputing them from the
    source, and the plan's lineage ends here. The checkpoint folder comes from
    the session (``spark.checkpoint.dir``); only when none is set does it fall
    back to a folder under :func:`shared_dir`.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(frame.sparkSession)}/checkpoints")
    return frame.checkpoint(eager=True)
