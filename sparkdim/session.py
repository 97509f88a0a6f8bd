"""Where jobs store their tables.

Stored tables and lineage-cutting checkpoints live in the shared folder the
cluster names in ``spark.checkpoint.dir``.  A job never picks a machine-local
folder on a cluster: only a session that runs in one process (a laptop, a
test) gets a fresh folder from :func:`ensure_checkpoint_dir` when the setting
is missing; any other session gets an error that names the setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    return value or _context_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, giving it a fresh one only if unset.

    A folder named by ``spark.checkpoint.dir`` is used as it is.  Without
    one, the SparkContext gets a new local folder once (the setting itself
    cannot change on a running session); later calls find that folder.
    Executors on other machines would not see a local folder, so a session
    on a cluster must name one.
    """
    named = spark.conf.get(CHECKPOINT_CONF, None)
    if _context_checkpoint_dir(spark) is None:
        master = spark.sparkContext.master
        if not named and not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(named or tempfile.mkdtemp(prefix="sparkdim-ckpt-"))
    return named or _context_checkpoint_dir(spark)


def run_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unique folder for one run of a job's stored tables.

    ``root`` is the warehouse root; it defaults to ``<checkpoint dir>/warehouse``.
    """
    base = root or os.path.join(ensure_checkpoint_dir(spark), "warehouse")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts lineage: a lost executor costs a reread, not a recomputation.  Spark
    knows the size of what it rereads, so it broadcasts such a table in a join
    only when the files are below the broadcast threshold.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
