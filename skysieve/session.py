"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for: UTC rendering of timestamps, adaptive
#: execution (runtime broadcast decisions from measured sizes, partition
#: coalescing and skew-join splitting) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "skysieve",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep saved candidates, models, quarantine tables and stream
    progress here, so the folder must be visible to every executor (HDFS,
    object storage or a shared mount). Where the setting is missing, a session
    on a local master gets a new temporary folder; on a cluster that is an
    error, because a machine-local folder would lose data when an executor
    goes away.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that write tables")
        value = tempfile.mkdtemp(prefix="skysieve-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`work_dir`.

    Runs never share a folder, so a job never has to delete or overwrite
    what an earlier run wrote.
    """
    return f"{work_dir(spark)}/skysieve/{job}/{run_stamp()}"


def run_stamp() -> str:
    """A unique folder name that sorts by UTC creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle width, used where a job spreads generated rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
