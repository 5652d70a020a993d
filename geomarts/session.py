"""Session settings and the shared working folder for written intermediates."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (coalescing and skew splits),
# UTC session zone (all times are TIMESTAMP_NTZ anyway).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state on disk, since some streams keep a row per event.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # PySpark records a Python call site for every Column call by default;
    # plans here build thousands of expressions, so skip that bookkeeping.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Codec of tables that hold a row per event.
COMPRESSION = "zstd"


def build_session(master: str | None = None, app_name: str = "geomarts", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is read from the session.  When it is unset, a folder under the
    session's warehouse directory (shared storage on a cluster) is set as the
    checkpoint directory, so ``DataFrame.checkpoint`` and written
    intermediates always land on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        conf_dir = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(conf_dir)
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables, under the shared folder."""
    return f"{checkpoint_root(spark)}/geomarts-{name}-{uuid.uuid4().hex[:12]}"


def settled(table: DataFrame, name: str) -> DataFrame:
    """The rows of a table, written once under the shared folder and read from there.

    Unlike ``DataFrame.checkpoint``, the result has the size of its files.  A checkpoint keeps the size that was estimated for
    its plan, and each join multiplies estimates: after some rounds of a loop they have millions of digits, and planning
    takes longer than the work.
    """
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def lasting_dir(spark: SparkSession, name: str, *key: object) -> str:
    """A folder that outlasts the session, the same for every run with this name and key.

    It lies under ``spark.checkpoint.dir`` (or the folder above the session's own checkpoints), next to the written
    intermediates of single runs.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark).rpartition("/")[0]
    digest = hashlib.sha256(repr(key).encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/geomarts-{name}-{digest}"
