"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Spark's default, which keeps all state in memory.
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and make the package importable
    by Python workers.

    Event times are epoch seconds rendered as UTC instants, so the session
    zone must be UTC for window ends and timestamps to print as expected.
    Python functions that run on executors (pandas UDFs, table functions,
    keyed-state folds, sink writers) are pickled by reference, so the
    executors need this package: it is zipped once per session and added
    with ``addPyFile``, as ``--py-files`` would do.
    """
    if spark.conf.get(STATE_STORE, None) in (None, DEFAULT_STORE):
        spark.conf.set(STATE_STORE, DEFAULT_STORE.replace("HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"))
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path (once)."""
    try:
        sc = spark.sparkContext
    except Exception:
        # a remote (Connect) session ships code with its own artifact API
        return
    if getattr(sc, "_rivulet_shipped", False):
        return
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rivulet-pyfiles-")
    archive = os.path.join(folder, "rivulet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    sc._rivulet_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stateful-runner tables and job outputs that have no
    caller-given path are placed below it, so they live on shared storage and
    survive the loss of an executor.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(e.g. sc.setCheckpointDir(...)) or pass explicit output paths"
            )
        # a single-machine session has no shared storage to name: use a
        # fresh local folder, as tests do
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"
