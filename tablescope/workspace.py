"""Where jobs keep intermediate tables, stream progress and exports.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster). On a local master with no such
setting, a fresh temporary folder is taken instead; on a cluster the setting is
required, because a machine-local folder would not be visible to executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if local and unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tablescope-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    path = root.rstrip("/") + "/" + f"{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later plans start from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
