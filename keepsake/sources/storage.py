"""File-system helpers that go through Spark's own Hadoop FileSystem.

Archive tables live on whatever file system Spark writes to (local disk in
tests, HDFS or an object store on a cluster). Listing batch directories and
checking commit markers must use the same file system client as the writers,
so these helpers call the Hadoop FileSystem of the session's JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session may
    leave it unset and gets a temporary folder; on a cluster that is an error,
    since each executor would write to a disk of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="keepsake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/keepsake/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for results that are used several times."""
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def glob_parent_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the parent directories of the files matching a glob pattern.

    One listing call finds every committed batch (``<table>/batch-*/_SUCCESS``)
    however many batches a table has.
    """
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName() for st in found)


def glob_dir_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the directories matching a glob pattern."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(st.getPath().getName() for st in found if st.isDirectory())


def glob_table_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the grandparent directories of the files matching a glob pattern."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted({st.getPath().getParent().getParent().getName() for st in found})
