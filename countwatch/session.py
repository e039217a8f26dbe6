"""Session helpers: a local session for development, shipping the package to executors,
and scratch locations under the cluster's shared checkpoint folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "countwatch") -> SparkSession:
    """A local session with adaptive execution on and the web UI off (for tests and laptops)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def _package_zip() -> bytes:
    """The ``countwatch`` sources (``.py`` and ``.sql``) as a zip archive in memory."""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``countwatch`` importable on executors (grouped maps pickle functions by module).

    Zips the package once per session and registers it with ``addPyFile``.  In local mode
    the archive goes to a private temporary folder; on a cluster it is written under the
    shared checkpoint folder through Hadoop's file system API, so every node can fetch it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_countwatch_shipped", False):
        return
    data = _package_zip()
    if sc.master.startswith("local"):
        zip_path = os.path.join(tempfile.mkdtemp(prefix="countwatch-pkg-"), "countwatch.zip")
        with open(zip_path, "wb") as fh:
            fh.write(data)
    else:
        zip_path = f"{scratch_path(spark, 'pkg')}/countwatch.zip"
        jvm = sc._jvm
        target = jvm.org.apache.hadoop.fs.Path(zip_path)
        out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(zip_path)
    sc._countwatch_shipped = True


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; set a private one only in local mode when unset."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            # Named in the configuration only: register it so DataFrame.checkpoint() works.
            spark.sparkContext.setCheckpointDir(found)
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="countwatch-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/countwatch-{name}-{uuid.uuid4().hex[:12]}"


def fit_partitions(spark: SparkSession) -> int:
    """Partition count for per-series model fits: four per core, and never fewer than the
    configured shuffle partitions.  Fits cost CPU rather than bytes and a few long series
    cost far more than the rest, so several small tasks per core even out the load."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)
