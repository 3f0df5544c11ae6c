"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming progress write below the folder the
cluster names in ``spark.checkpoint.dir``.  The library only reads that
setting; whoever starts the session (a deployment, or a test) sets it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings every job of this library assumes: UTC for timestamps and date
# text, adaptive execution for shuffle sizing and skewed joins, and streaming
# state on disk, since the keys that streams must remember grow for ever.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "parcela", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist: jobs with durable state never fall
    back to a machine-local folder there, and this raises instead.  Only a
    single-machine ``local`` session without the setting gets a fresh local
    folder, set on the session so every later job of it agrees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs with durable state need a shared folder")
        root = tempfile.mkdtemp(prefix="parcela-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/parcela/{name}-{uuid.uuid4().hex[:12]}"
