"""Session-level helpers.

The volume rules never depend on the session time zone or on ANSI mode:
days are taken from the UTC instant and every strict cast or division
raises explicitly.  The only session setting the library needs is a
shared folder for written tables and lineage cuts, which a cluster names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str | None:
    """Return the shared checkpoint folder named by the session, if any."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) only have the setting.
        return None


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unique sub-path of ``root`` for one run's written tables."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, prefix: str) -> str:
    """Unique folder under the shared checkpoint folder for one run.

    Written tables must land where every executor can read them.  A local
    session that names no shared folder gets a new temporary one; any other
    session raises.
    """
    root = shared_dir(spark)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; name a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fxtally-"))
        root = shared_dir(spark)
    return fresh_subdir(root, prefix)
