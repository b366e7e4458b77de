"""Shared storage: where layers, logs and exports are written, and how lineage is cut.

Jobs write to a folder under the cluster's shared ``spark.checkpoint.dir``. A
machine-local scratch folder is used only for a local-mode session that has no
checkpoint folder configured (single-machine runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}

#: Stored tables consist of ids for the most part, which zstd halves and Spark's default codec leaves as they are.
COMPRESSION = "zstd"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode one is created when none is set."""
    found = checkpoint_dir(spark)
    if found:
        return found
    if not is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[app])
    return checkpoint_dir(spark) or _LOCAL_FALLBACK[app]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/orderlake-{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage so that later stages (and retries) see exactly the same rows and partitions.

    With a checkpoint folder the data is checkpointed reliably (computed once,
    then copied from the cache to the folder); a local session without one keeps
    it persisted instead. Partition order survives, which ranking relies on.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        if not eager:
            return df.checkpoint(eager=False)
        # Without a persist the checkpoint write would compute the whole plan a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    if not is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must be set to cut lineage on a cluster")
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        kept.count()
    return kept


def keep_as_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return the table read back.

    Unlike a checkpoint, later readers of the table get column pruning and
    filter pushdown into the scan.
    """
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def new_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; it is an error if it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.createNewFile(hpath):
        raise FileExistsError(path)


def path_state(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Bytes, files and time of change of a file or folder; empty if there is none."""
    if not path_exists(spark, path):
        return ()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.getContentSummary(hpath)
    return held.getLength(), held.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def join_files(spark: SparkSession, parts: str, path: str, first_line: str) -> None:
    """Write ``first_line`` and the part files in folder ``parts``, in order, to one file; bytes are streamed."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    out = fs.create(target, True)
    try:
        out.write(bytearray(f"{first_line}\n", "utf-8"))
        for name in sorted(status.getPath().toString() for status in fs.globStatus(hadoop.fs.Path(f"{parts}/part-*"))):
            part = fs.open(hadoop.fs.Path(name))
            try:
                hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            finally:
                part.close()
    finally:
        out.close()
