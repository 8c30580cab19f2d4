"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins at run time (broadcast
# conversion from measured sizes, skew-join splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "logspark", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``logspark`` importable in the Python workers of this session.

    Python UDFs and ``applyInPandas`` functions are pickled by reference to
    their module, so every executor must be able to import the package.  The
    package folder is zipped once per SparkContext and added with
    ``addPyFile``, which ships it to every executor, including ones started
    later to replace lost ones.  The archive is code, not data: the driver
    serves it for the life of the application and executors fetch their own
    copies, so no executor depends on another machine's disk.  A cluster that
    installs the package on its executors loses nothing by this.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="logspark-pyfiles-")
    archive = shutil.make_archive(os.path.join(folder, "logspark"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, so jobs never fall
    back to a machine-local folder on a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="logspark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_subdir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the work folder."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
