"""Scratch folders for jobs that must stage intermediate data.

They live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
so that every executor sees them and they survive the loss of any one machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs on this machine only (a ``local`` master),
    a fresh temporary folder is made and set as the checkpoint folder. On a
    cluster an unset folder is an error: a machine-local folder would not be
    seen by the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="payaudit-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "spark.checkpoint.dir is not set: it must name a folder shared by all executors"
    )


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
