"""Session settings and the shared work folder used to cut lineage and stage outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins at run time: a join side whose
# shuffle output is below the adaptive broadcast threshold becomes a broadcast, anything
# larger stays a sort-merge join, and skewed shuffle partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages travel to the parser in Arrow batches, bounded by rows and, for long pages, bytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16MB",
    # State of endless streams (every URL seen so far) lives on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoints of finished queries are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "dirlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file system path).
    Only a local-mode session without that setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dirlens-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's staged outputs."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``dirlens`` importable in Python workers by shipping it as a zip once per session.

    In local mode the zip goes to a private temporary folder. On a cluster it is written
    under the shared checkpoint folder, from where every executor fetches it.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    data = _package_zip()
    if sc.master.startswith("local"):
        out_dir = tempfile.mkdtemp(prefix="dirlens-pkg-")
        path = os.path.join(out_dir, "dirlens.zip")
        with open(path, "wb") as fh:
            fh.write(data)
    else:
        path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/pkg-{uuid.uuid4().hex[:12]}/dirlens.zip"
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path)
    _SHIPPED.add(key)


def partitions_for(df) -> int:
    """A partition count for CPU-heavy per-row work (HTML parsing) over ``df``.

    As many as the scan of ``df`` has, which Spark derives from the input's bytes and
    ``spark.sql.files.maxPartitionBytes``, and at least two for each core.
    """
    return max(df.rdd.getNumPartitions(), 2 * df.sparkSession.sparkContext.defaultParallelism)
