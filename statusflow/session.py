"""Session settings the operators rely on, and the shared work folder.

Two settings matter:

* ``spark.sql.variant.allowDuplicateKeys`` must be ``true``: a payload that
  repeats a field name keeps its last value instead of failing to parse.
* ``spark.checkpoint.dir`` names the shared folder where jobs cut lineage
  (``DataFrame.checkpoint``), keep streaming checkpoints and write their
  output tables.  On a cluster it must be set by whoever starts the session;
  only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


_SHIPPED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need and ship the package to the
    Python workers; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``statusflow`` importable on every Python worker (``addPyFile``).

    The pandas functions behind the stateful operators are pickled by
    reference to this package, so workers must be able to import it.  The
    archive is built in memory once per application and written to the shared
    checkpoint folder, from where Spark distributes it to the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{work_path(spark, 'pyfiles')}/statusflow.zip"
    _write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write bytes to ``path`` on any Hadoop-supported file system."""
    if "://" not in path and not path.startswith("file:"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, since a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="statusflow-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/statusflow/{name}-{uuid.uuid4().hex[:12]}"
