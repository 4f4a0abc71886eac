"""Where jobs write intermediate and output tables.

Jobs that write (the report suite, streaming checkpoints and sinks, staged
tables) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a new
temporary folder, which is then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a new temporary one only for unset local sessions."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cabwise-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path for one run of ``purpose`` under the shared folder."""
    return os.path.join(shared_dir(spark), "cabwise", purpose, uuid.uuid4().hex)
