"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all timestamps are without time
# zone), adaptive execution for runtime re-planning, skew splitting and
# partition coalescing, and ANSI arithmetic so overflows fail loudly.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Target bytes per task for scans and for shuffle partitions after adaptive
# coalescing: large enough to amortise task start-up, small enough to sort
# and aggregate in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes``.

    The initial shuffle partition count covers the input at the target size, in
    three waves of tasks at least; adaptive execution then coalesces small
    partitions and splits skewed ones at run time.
    """
    by_size = -(-input_bytes // TARGET_PARTITION_BYTES)
    parts = max(3 * total_cores, by_size)
    return {
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "cellarhouse",
                  extra: dict[str, str] | None = None, input_bytes: int | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults.

    On a cluster leave ``master`` unset so the launcher decides, and pass
    ``input_bytes`` and ``total_cores`` to size partitions for the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_settings(input_bytes, total_cores or 8) if input_bytes else {}
    for key, value in {**SESSION_DEFAULTS, **sized, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for durable state: stream checkpoints, change logs
    and versioned tables that must survive lost executors.

    It is the cluster's ``spark.checkpoint.dir``; jobs fail early when it is
    not set rather than fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, object store or a shared mount)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Within, a task that writes a partitioned table keeps the files of up to ``folders``
    partitions open instead of sorting its rows first, so its memory doesn't grow with them."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, folders)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def state_tag(*parts: str) -> str:
    """Short stable tag for durable state that belongs to given inputs and to
    this library version, so state written by another version is never
    mistaken for this one's."""
    from cellarhouse import __version__

    return hashlib.sha1("|".join((__version__,) + parts).encode()).hexdigest()[:12]


def on_file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and ``path`` as it takes it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), root


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lies."""
    fs, root = on_file_system(spark, path)
    return bool(fs.exists(root) and fs.getFileStatus(root).isDirectory())


def file_signature(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files at ``path``, so that work
    done for an export can tell when it was replaced."""
    fs, root = on_file_system(spark, path)
    found, files = [], fs.listFiles(root, True) if fs.exists(root) else None
    while files is not None and files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return ",".join(sorted(found))


def join_path(*parts: str) -> str:
    """Join path pieces with '/' for URIs and local paths alike."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of a raw export named ``name`` inside ``source_dir``: a Parquet or
    CSV file or folder, or a plain folder of Parquet files."""
    for suffix in (".parquet", ".csv", ""):
        candidate = join_path(source_dir, name + suffix)
        fs, root = on_file_system(spark, candidate)
        if fs.exists(root):
            return candidate
    return join_path(source_dir, name + ".parquet")
