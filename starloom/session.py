"""Session settings and the shared folder for checkpoints and intermediate tables.

Everything that cuts lineage or writes an intermediate table goes under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage (HDFS, object store) so that a lost executor never takes a
written table with it. Only a local-mode session without that setting gets a
private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC calendar arithmetic, adaptive
# execution (runtime broadcast of small sides, partition coalescing and
# skew-join splitting), and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Checkpoint folder already registered with each SparkContext.
_registered: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Calendar parts and epoch conversions here are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(master: str | None = None, app_name: str = "starloom", conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, registering it with the context.

    The cluster names it in ``spark.checkpoint.dir``. A local-mode session
    without it (tests, a laptop) gets a fresh private folder; a cluster
    session without it is an error, because a machine-local folder would be
    lost with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        path = tempfile.mkdtemp(prefix="starloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    context = spark.sparkContext
    if _registered.get(id(context)) != path:
        context.setCheckpointDir(path)
        _registered[id(context)] = path
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the checkpoint folder for one written table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/starloom/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Reliable checkpoint: materialise ``df`` in the shared folder and continue from it.

    Used where a plan must not be recomputed differently (sampled range
    bounds) or where a long lineage would be replayed after an executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
