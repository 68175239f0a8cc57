"""Session-level helpers: shared scratch locations and path checks.

Intermediate and exported data go under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir). Only a local
    session without one gets a fresh temporary folder; a cluster session must configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="feedwright-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing location under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedwright/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` on its file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing file (not a folder)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def data_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the visible data files directly under a written folder."""
    fs, p = _hadoop_path(spark, path)
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            names.append(name)
    return sorted(names)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself has written in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any write when one of the destinations already exists."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output path already exists: {', '.join(taken)}")


# Bytes of input per shuffle partition when sizing a job: Parquet grows several-fold when
# decoded, so this keeps a reduce task's share of a full-size shuffle near 200 MB.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 64 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200

ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``, from the file system's content summary."""
    total = 0
    for path in paths:
        fs, p = _hadoop_path(spark, path)
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total


def size_for_input(spark: SparkSession, paths: list[str]) -> int:
    """Configure a job's session for the size of its input, keeping settings made explicitly.

    Adaptive execution coalesces small shuffle partitions and splits skewed ones; the shuffle
    partition count grows with the input so that a full-size shuffle still fits task memory.
    Returns the shuffle partition count in effect.
    """
    launched = spark.sparkContext.getConf()
    for key, value in ADAPTIVE_DEFAULTS.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
    if not launched.contains("spark.sql.shuffle.partitions"):
        wanted = -(-input_bytes(spark, paths) // INPUT_BYTES_PER_SHUFFLE_PARTITION)
        count = max(MIN_SHUFFLE_PARTITIONS, wanted)
        spark.conf.set("spark.sql.shuffle.partitions", str(count))
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
