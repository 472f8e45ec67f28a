"""Readers for the input tables.

Every table is one Parquet dataset named after the table inside a data folder.
Reads select only the columns a job needs so that Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTE_TABLES = ("quote_files", "quote_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_files").select(
        "file_id", "symbol", "header", "received_at")


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines").select("file_id", "line_no", "line")


def train_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_configs")


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def config_row(spark: SparkSession, data_dir: str, name: str) -> dict:
    """One training configuration as a plain dict.

    ``train_configs`` is a fixed table of a handful of settings, so reading a
    single row of it on the driver is metadata access, not data movement.
    """
    rows = train_configs(spark, data_dir).where(F.col("name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one training configuration named {name!r}")
    return rows[0].asDict(recursive=True)


def input_fingerprint(spark: SparkSession, data_dir: str, names) -> str:
    """A digest of the files behind the named tables (path, length, modification time).

    Lets a job tell whether a table derived earlier from these inputs is
    still current, using only the file system's listing.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append(f"{name}:missing")
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()
