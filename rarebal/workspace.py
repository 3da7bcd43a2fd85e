"""Where jobs keep their intermediate and output tables.

Every job writes below the session's shared checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage, so that executors on any node can read what another wrote and a
lost executor never takes data with it. Only when the session has no such folder (a laptop or a test
run) do we create a private one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a private folder; on a cluster
    that is an error, since executors could not read each other's files there."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="rarebal-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job puts its outputs for one input folder; other inputs have folders of their own.

    ``spark.rarebal.output.dir`` chooses the place. By default it lies in the checkpoint folder, which
    may be new for each application.
    """
    base = spark.conf.get("spark.rarebal.output.dir", None) or f"{checkpoint_root(spark)}/rarebal"
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}/{source}"


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder name no earlier run has used, for staging and scratch tables."""
    return "/".join([checkpoint_root(spark), "rarebal", *parts]) + f"-{uuid.uuid4().hex[:12]}"


_SCRATCH: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def scratch_dir(spark: SparkSession, *parts: str) -> str:
    """:func:`fresh_dir` for an intermediate table, which goes at the end of the :func:`scratch` block, if any."""
    folder = fresh_dir(spark, *parts)
    made = _SCRATCH.get()
    if made is not None:
        made.append(folder)
    return folder


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that this block has stored once it ends.

    For jobs of several steps, which would otherwise keep the intermediate tables of every step on disk. What is
    read after the block must be stored elsewhere.
    """
    made: list[str] = []
    token = _SCRATCH.set(made)
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder (created locally if unset)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
