"""Where jobs keep their layers, topics and checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a job
survives the loss of any one machine.  Only a local session without that
setting gets a fresh temporary folder, which is then registered as the
session's checkpoint folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="podium-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/podium/{name}-{uuid.uuid4().hex[:12]}"


def arrow_location(path: str):
    """The pyarrow file system that holds a path given in Spark's form, and the path there.

    Spark names S3 ``s3a://`` or ``s3n://`` and Azure ``abfs(s)://``, and writes
    local files as ``file:/...``; pyarrow has its own names for some of these.
    """
    from pyarrow import fs

    path = re.sub(r"^s3[an]://", "s3://", path)
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the caller imported it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    if root not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, environment.get("PYTHONPATH")]))
