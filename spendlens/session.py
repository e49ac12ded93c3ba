"""Session helpers: where jobs keep their working tables, and a session for the command line.

Jobs that write (stores, snapshots, exports, checkpoints) place their files
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a fresh folder of its own, which suits
tests and a laptop; on a cluster the setting is required, since a folder local
to one machine is invisible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for local sessions if missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext rely on the setting alone
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = sc.getCheckpointDir() or configured
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="spendlens-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/spendlens/{purpose}-{uuid.uuid4().hex}"


def local_session(app_name: str = "spendlens", cores: str = "*") -> SparkSession:
    """A local session configured as the library expects (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
