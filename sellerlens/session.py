"""Session helpers: building a local session and locating the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name storage every executor can reach.
    Only a local-mode session without it gets a fresh temporary folder, since
    there the driver is the only machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if context.applicationId not in _local_roots:
        _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="sellerlens-checkpoints-")
    return _local_roots[context.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's RDD checkpoints (used by iterative MLlib fits) at the root."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def local_session(app: str = "sellerlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution and the UI off, for command-line runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
