"""Where a run keeps the tables it writes.

Jobs write into a folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), which every executor can reach. When a local-mode
session has none, one is created in the machine's temporary area, as tests do;
a cluster session without a shared checkpoint directory is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set for local sessions if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # getCheckpointDir points at a per-application subfolder; use its parent.
        return root.rstrip("/").rsplit("/", 1)[0]
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        local = tempfile.mkdtemp(prefix="strata-checkpoints-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/strata-runs/{name}-{uuid.uuid4().hex[:12]}"
