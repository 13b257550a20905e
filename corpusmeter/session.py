"""Session-level helpers: where a job may write its intermediate tables.

Jobs that cut lineage or stage results write under the folder the cluster
names in ``spark.checkpoint.dir`` (shared storage on a real cluster).  Only
when that setting is missing does the library pick a folder of its own,
under the session's warehouse directory, and register it as the checkpoint
directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SCRATCH_FOLDER = "_corpusmeter"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/{SCRATCH_FOLDER}"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
