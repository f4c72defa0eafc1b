"""Session helpers: a configured local session and the shared work folder.

Jobs that must write intermediate or published tables (checkpoints, stream
state, the published zone of a run) put them under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors, so
a lost executor never takes written state with it.  Only on a local master,
where every task runs on this machine, is a fresh temporary folder created
when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


# Settings for large clusters.  Shuffle partitions are sized so a partition
# holds about 200 MB (for example 20,000 for 4 TB of shuffled data); adaptive
# execution then coalesces small ones and splits skewed ones.  Scans cut files
# into 256 MB splits.  Broadcasts the planner chooses on its own stay under
# 64 MB; explicit ones are of tables with a bounded number of rows.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_session(app_name: str = "promolens", overrides: dict[str, str] | None = None) -> SparkSession:
    """A session for a cluster with :data:`CLUSTER_SETTINGS` (plus overrides).

    ``spark.checkpoint.dir`` must point at shared storage (set it in the
    cluster configuration or pass it here).
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def local_session(app_name: str = "promolens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings this package is tuned for.

    Adaptive execution re-plans joins from measured sizes and splits skewed
    shuffle partitions; the UI stays off because nothing here serves pages.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def default_parallelism(spark: SparkSession, fallback: int = 200) -> int:
    """Cores available to the session (task slots across executors)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", str(fallback)))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context).  When neither exists and the master is local, a new
    temporary folder is made and registered; on a cluster this is an error,
    because a machine-local folder would not survive an executor loss.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = None
    if sc is not None:
        try:
            current = sc.getCheckpointDir()
        except Exception:
            current = None
    if current:
        return current.rstrip("/")
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return (sc.getCheckpointDir() or configured).rstrip("/")
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="promolens-ckpt-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    if sc is not None:
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
