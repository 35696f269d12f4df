"""Session construction and the shared folders jobs write to.

Jobs never create their own session; they receive one.  ``build_session`` is a convenience for
command-line runs and tests.  Lineage cuts (``DataFrame.checkpoint``) and streaming checkpoints go
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "courtside", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, where jobs keep checkpoints and staged
    tables; on a cluster it must be a folder that every executor shares.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_with(spark: SparkSession, values: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with the same settings except for ``values``.  A streaming read
    keeps to the settings of its session for as long as the query runs."""
    own = spark.newSession()
    for key, value in (spark.conf.getAll | values).items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run a block with other session settings, then put the session's own back."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The configured ``spark.checkpoint.dir``: the folder every executor can reach, for
    checkpoints and staged output.

    Spark reads that setting when the session starts, so a session without it gets an error that
    says how to set it rather than a folder that other machines cannot see.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "this job needs spark.checkpoint.dir, a folder shared by all executors: start the "
            "session with it, for example build_session(checkpoint_dir='/shared/checkpoints')")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return spark.sparkContext.getCheckpointDir()


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the same run got from ``new_run_folder`` and no longer needs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root, for one run of a job."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")
