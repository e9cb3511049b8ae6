"""Session helpers: the shared work folder and a local session for tests and tools."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Lineage cuts and job outputs go there, so every executor can read them.
    On a local master with no setting, a fresh folder is created and set; on a
    cluster the setting is required, because a machine-local folder would be
    invisible to other executors.
    """
    current = _configured_checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tallyframe-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/out/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make `tallyframe` importable in the Python workers of every executor.

    Functions that run inside tasks (mappers, reducers, per-partition code,
    streaming state functions) are pickled by reference to this package, so
    the workers must be able to import it. The package is zipped once per
    application and added with `addPyFile`, which Spark distributes to every
    executor, including ones started later.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(sc.applicationId)


def _ship(sc) -> None:
    # The archive is built on the Spark driver's machine; addPyFile serves it
    # from there to every executor, so it need not be on shared storage.
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tallyframe-pkg-")
    archive = os.path.join(folder, "tallyframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, names in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tallyframe") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
