"""Where jobs keep the tables, models and checkpoints they write.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; it is read from the session and never replaced.
A local session (``local[...]`` master) that names none gets a fresh folder
of its own, since there every task shares the one machine's disk.  Each call
of :func:`new_location` returns a new sub-folder, so runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (set for local sessions that have none)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir for the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one output of one run."""
    return f"{shared_root(spark)}/answerable/{name}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh location and read it back.

    What follows reads only the columns it needs, starts from files that outlive
    any executor, and never repeats the work that made the table.
    """
    path = new_location(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
