"""Where jobs write snapshots, quarantines, stream sinks and checkpoints.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files. Only a local-mode
session with no such setting gets a fresh scratch folder of its own; on a
cluster the setting is required, because a machine-local folder would vanish
with the machine that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared output folder of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storewarden-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path that no earlier run used, for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back, which cuts its lineage."""
    path = f"{new_output_dir(df.sparkSession, job)}/part.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, jobs: list[Callable]) -> list:
    """The results of jobs that don't need each other, run side by side so that one's last tasks leave no executor idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
