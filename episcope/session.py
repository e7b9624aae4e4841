"""Session construction and the shared folder where jobs persist their tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, AQE for runtime re-planning
# (partition coalescing, skew splitting, broadcast conversion from measured
# sizes) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on a large cluster.

    The initial shuffle width gives about ``target_partition_bytes`` per
    partition before AQE coalesces small ones; scans split files into pieces
    of the same size; skewed partitions above 4x the median are split; the
    streaming jobs keep their state in RocksDB instead of executor heaps.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    size = f"{target_partition_bytes // (1 << 20)}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "episcope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as it is. Only a
    local-mode session without one gets a fresh private folder, so that tests
    and single-machine runs work; a cluster session must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="episcope-ckpt-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Root under which persisted tables and stream checkpoints are written.

    It is the parent of the per-application folder Spark creates inside the
    configured checkpoint folder, so it is shared by every executor.
    """
    path = ensure_checkpoint_dir(spark).rstrip("/")
    return path.rsplit("/", 1)[0] if "/" in path else path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; every run writes somewhere new."""
    return f"{shared_root(spark)}/episcope-runs/{job}/{uuid.uuid4().hex}"


def _file_status(spark: SparkSession, path: str):
    """Status of a path in the session's Hadoop file system; None if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def table_root(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder where ``job`` keeps its tables and progress for these sources.

    The same sources always give the same folder, so a job that stopped goes on
    where it was and a repeated run finds its work done. A folder stays the same
    source while files land in it; a single file that was replaced is a new one.
    """
    identity = []
    for path in sources:
        status = _file_status(spark, path)
        identity.append(path if status is None or status.isDirectory()
                        else f"{path}:{status.getLen()}:{status.getModificationTime()}")
    key = hashlib.sha256("\n".join(identity).encode()).hexdigest()[:32]
    return f"{shared_root(spark)}/episcope-tables/{job}/{key}"


def is_directory(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()
