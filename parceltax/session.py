"""Session construction and the shared scratch area.

Jobs never pick a machine-local folder on a cluster: anything they must write
(stream checkpoints, exports made by a job run, lineage cuts) goes under the
folder the session names in ``spark.checkpoint.dir``.  Only a ``local[...]``
session without that setting gets a private temporary folder, which is what
tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "parceltax",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for these jobs: AQE with skew-join splitting and
    partition coalescing, UTC timestamps, no web UI, RocksDB stream state."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    local session without one gets a fresh temporary folder, registered as the
    context's checkpoint dir so ``DataFrame.checkpoint`` works too.  A cluster
    session without one is a configuration error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # a session without a local SparkContext (Spark Connect) must name it
        root = spark.conf.get(CHECKPOINT_CONF, None)
        if not root:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder") from None
        return root
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs write checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parceltax-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run. Spark creates it."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}/{uuid.uuid4().hex}"


def stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of a DataFrame that several branches read.

    Writes a reliable checkpoint under the shared checkpoint folder, so a lost
    executor does not force the whole upstream plan to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
