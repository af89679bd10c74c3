"""Where jobs keep their working data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Shuffled MB, compressed, that a task takes at most in :func:`small_tasks`; their rows take many times that in memory.
SMALL_TASK = "16MB"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write (stores, indexes, stream checkpoints) work below it, so
    every executor sees the same files and a lost executor loses nothing.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/diarylake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task read one small file and take little shuffled data, so that it sorts its rows in memory.

    Spark measures tasks by compressed size, and Parquet files of diaries hold very many rows for theirs.
    The session has its own settings again afterwards.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": spark.conf.get("spark.sql.files.openCostInBytes"),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK,
    }
    # What has its value already stays so, as another load in this session may have set it and will set it back.
    former = {name: spark.conf.get(name) for name, value in settings.items() if spark.conf.get(name) != value}
    try:
        for name in former:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in former.items():
            spark.conf.set(name, value)
