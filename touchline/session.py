"""Session settings and the shared scratch location.

Jobs that cut lineage or store intermediate tables write below the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on storage every
executor can reach.  Only a local-mode session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Settings a league job relies on; they are applied when a session is built here.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "touchline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the recommended settings (used by the command line and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local-mode session gets
    a new temporary folder (registered as its checkpoint folder); any other master
    must configure one, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder on shared storage for this cluster")
    root = tempfile.mkdtemp(prefix="touchline-")
    sc.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the scratch root for one run of one job."""
    return os.path.join(scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new shared folder that is deleted, with all it holds, when the block ends."""
    folder = new_scratch_dir(spark, purpose)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
