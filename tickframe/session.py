"""Session settings and the shared storage folder for written tables.

Jobs that persist results (bars, scalers, windows, model store, stream state)
write below the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by all executors, so tables written there survive the loss
of any executor and can be read back to cut long lineages.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on: UTC session time, adaptive
# execution (runtime broadcast of small per-series tables, partition
# coalescing and skew splitting), and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove a job's lineage checkpoints once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tickframe",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests,
    a laptop), a fresh folder is created and registered. On a cluster the
    setting must be provided: a machine-local folder would not survive the
    loss of the machine.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tickframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def table_root(spark: SparkSession, data_dir: str, table: str) -> str:
    """Folder holding every copy of a table derived from ``data_dir``."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tickframe/{tag}/{table}"


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """A new folder for a copy of a table derived from the tables in ``data_dir``.

    Every call gives another folder, and later ones sort behind earlier ones. A
    job that runs again therefore never touches a table that results may still
    be read from.
    """
    return f"{table_root(spark, data_dir, table)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Folder of the newest complete copy of a table derived from ``data_dir``, if any."""
    copies = list_dirs(spark, table_root(spark, data_dir, table))
    return next((path for path in reversed(copies) if path_exists(spark, f"{path}/_SUCCESS")), None)


def write_table(df: DataFrame, data_dir: str, table: str, **options: str) -> DataFrame:
    """Write ``df`` as a new copy of a table derived from ``data_dir`` and read it back."""
    spark = df.sparkSession
    path = output_path(spark, data_dir, table)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (empty when it does not exist), sorted by name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one derived table feeds several branches of a job (a scaler
    fit and the rows it scales, metrics and price paths of the same
    forecasts): the branches then read the checkpointed copy in the shared
    folder instead of recomputing it, and a lost executor does not send the
    job back to the raw quote lines.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Like ``materialize`` this computes a step once and cuts its lineage; the
    Parquet copy is compressed and later readers prune its columns. The folder
    is new for each call, so no earlier result is touched. The step's shuffle
    files have no reader after that and are freed at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tickframe/steps/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
