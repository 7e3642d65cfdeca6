"""Session-level helpers: the shared folder for checkpoints and versioned outputs."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, versioned tables and side outputs all go below it, so every executor can read
    what another one wrote.  Only a local-mode session without the setting gets a folder of its
    own (a single machine, as in tests); a cluster session must name one.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="markbook-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh folder name below the shared folder; names sort in the order they were made."""
    return f"{shared_dir(spark)}/{kind}/v{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used before a nondeterministic result (random salts) is read more than once, so every
    reader sees the same values even if tasks are retried.
    """
    shared_dir(df.sparkSession)
    # Cached while the checkpoint is written, so the data is computed once: writing a reliable
    # checkpoint runs a second job over the same plan.
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
