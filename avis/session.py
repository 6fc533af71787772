"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Spark settings the jobs are written for: adaptive execution re-plans
# joins and shuffles at run time, splits skewed partitions and coalesces
# small ones; checkpoint files are removed once no DataFrame uses them; the
# session zone is pinned so timestamps print the same everywhere (the jobs
# themselves never depend on it).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Micro-batches store what changed in their state rather than all its files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "avis",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. Where the session has
    none and runs in local mode, a fresh local folder is made and registered
    as the checkpoint folder, so ``DataFrame.checkpoint()`` works as well; a
    cluster session without one is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="avis-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder.

    Jobs whose caller names no output write there, so the DataFrame they
    return (read back from it) cannot be changed by a later run.
    """
    return f"{shared_dir(spark)}/avis/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for a job's outputs, under the shared folder.

    Jobs that replace their outputs on every run write here, so a re-run
    overwrites the previous run's files instead of piling up new ones.
    """
    return f"{shared_dir(spark)}/avis/{name}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    return path if "://" not in path and os.path.isabs(path) else None
