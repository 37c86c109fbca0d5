"""Where jobs keep what they write: tables, checkpoints and stream state.

A cluster names one shared folder in ``spark.checkpoint.dir``; every job writes
below it so that a lost executor or a restarted driver finds its files again.
Only a local session (tests, a laptop) may fall back to a private folder, and
then it records that folder as its checkpoint directory so that later
``checkpoint()`` calls land in the same place.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_NAMESPACE = "creditlake"


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session, set up locally if absent."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: a cluster job needs a shared folder "
                "that every executor and the driver can reach"
            )
        root = tempfile.mkdtemp(prefix="creditlake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared root for one job run."""
    return f"{shared_root(spark)}/{_NAMESPACE}/{purpose}-{uuid.uuid4().hex[:12]}"
