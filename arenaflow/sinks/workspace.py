"""Where jobs write: a run folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write tables and cut lineage there, so lost executors can be replaced and
    work resumed. Where the setting is missing, a session on one machine gets a
    temporary folder of its own; on a cluster that is an error, since executors
    would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="arenaflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name``; nothing in it exists yet."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/arenaflow/{name}/{stamp}-{uuid.uuid4().hex[:10]}"
