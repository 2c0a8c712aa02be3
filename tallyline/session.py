"""Session settings and shared working folders.

Jobs that write stages, checkpoints or streaming state put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that a lost executor or a restarted
driver finds them again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects.  AQE re-plans joins and coalesces
# partitions from runtime sizes and splits skewed join partitions.  The
# RocksDB state store keeps large streaming state (one entry per trip in the
# trip-version stream) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tallyline", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext (set at start-up from ``spark.checkpoint.dir``
    or by ``setCheckpointDir``).  On a cluster an unset folder is an error,
    because a machine-local folder would not survive a lost executor.  Only
    a ``local[...]`` session, whose executors share the driver's disk, gets
    a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_root = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_root:
            sc.setCheckpointDir(conf_root)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-checkpoints-"))
        else:
            raise RuntimeError(
                "no checkpoint folder configured: set spark.checkpoint.dir to a shared path"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job run under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallyline-runs/{name}-{uuid.uuid4().hex[:12]}"
