"""Where jobs keep checkpoints and intermediate tables.

On a cluster this must be shared storage; it is read from the session's
``spark.checkpoint.dir``. Only a local-mode session without that setting
falls back to a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a SparkContext (Spark Connect)
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and work tables")
        root = tempfile.mkdtemp(prefix="orderlens-")
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work root for one run of ``name``."""
    return f"{work_root(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"
