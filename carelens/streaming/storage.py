"""Where streaming jobs keep their checkpoints and tables.

Checkpoints and sink tables go under the shared folder the cluster names in
``spark.checkpoint.dir``; a local session without that setting gets a
fresh folder of its own (development and tests only).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from carelens.session import checkpoint_dir


def shared_root(spark: SparkSession) -> str:
    base = checkpoint_dir(spark)
    if base:
        return base
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming jobs")
    base = tempfile.mkdtemp(prefix="carelens-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "carelens", job, uuid.uuid4().hex)
