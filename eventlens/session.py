"""Spark session and shared-folder helpers.

Jobs that write state (streaming checkpoints, published tables, lineage cuts)
need a folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session, never invented.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "eventlens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators assume (UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    A session without either is an error: a folder of this machine would not be
    visible to other executors.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` inside the shared work folder.

    Nothing is created here: Spark's writers and stream checkpoints create
    their folders on whatever file system the path names.
    """
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value rather than by name.

    Pandas UDFs and stateful functions defined in this package then run on
    executors that do not have the package installed. Deployments that install
    it on executors (or pass it with ``--py-files``) lose nothing by this.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def checkpointed(df):
    """``df`` materialised in the shared work folder, with its lineage cut.

    Used where a result is read more than once or built up over rounds, so a
    lost executor costs a re-read of the saved copy rather than a replay of
    the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
