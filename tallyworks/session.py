"""Session settings and the shared scratch location.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session with no setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a local session gets from build_local_session.  On a cluster the
# same keys are set by the deployment; shuffle partitions are sized there.
LOCAL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_local_session(master: str = "local[8]", shuffle_partitions: int = 8,
                        app_name: str = "tallyworks", settings: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for, and the caller's own ``settings``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in (LOCAL_SETTINGS | (settings or {})).items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Fallback folders of local sessions without a checkpoint setting, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one, else the
    SparkContext's checkpoint folder.  A local session with neither gets a new
    folder, reused for the rest of the application; the session's settings
    are never changed.  A cluster session with neither is an error: a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _LOCAL_ROOTS.get(app) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        root = _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tallyworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark).rstrip("/"),
                        f"{job}-{uuid.uuid4().hex[:12]}")


def ship_functions_by_value() -> None:
    """Send this library's Python functions to executors inside the task closures.

    Python callbacks (pandas UDFs, ``mapInPandas``, per-row side effects)
    defined in this package would otherwise be pickled by reference, which
    needs the package installed on every executor.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.rsplit(".", 1)[0]])
