"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock timestamps in UTC, adaptive execution for runtime
# re-planning (partition coalescing, skew splitting, broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Feeds deliver files of a few lines each, in a folder a day: hundreds of files a task, and many folders per listing task.
MANY_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` applied (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for name, value in MANY_FILES_CONF.items():
        spark.conf.set(name, value)


@contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Hand at most ``most`` rows at once to Python in what runs inside: long texts take memory on both sides for every row of a batch."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when the session has none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary folder.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; it is never replaced here.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Cut ``df``'s lineage by writing it to the checkpoint folder (survives losing executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> list:
    """Run independent ``steps`` at the same time and return their results; small jobs leave most cores idle on their own.

    All steps end before this returns or raises the first error.
    """
    if not steps:
        return []
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes for itself, under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is. A local session
    without one (a test or a laptop run) gets a new temporary folder set as its checkpoint folder.
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/strata/{name}-{uuid.uuid4().hex[:12]}"
