"""Spark session settings, the shared scratch folder and concurrent job submission."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Spark sizes tasks by compressed bytes. A stock row takes 4 bytes on disk, 25 in a shuffle and 250 in memory, so these
# limits keep each task at about a million rows, which it can sort or group without spilling.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 4 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 128 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}
# Keeping one file open per date partition lets a task skip the sort before writing.
MAX_OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Recommended settings. Apart from the time zone used to display timestamps, they only affect performance.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A daily run compiles several hundred classes, and a backfill reuses them for every day.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce a small cached batch into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM never JIT-compiles larger methods, so very wide rows are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With isolation enabled, every stream start gets a new class loader and recompiles all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Additional settings for small inputs in local mode. They would hurt performance on a cluster.
LOCAL_SETTINGS = {
    # A stock row compresses to about four bytes, so even a fraction of a megabyte justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    # Even a small shuffle benefits from parallelism when it writes one file per date.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a date partition on local disk is faster than launching a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and partitions are left to the deployment."""
    return SparkSession.builder.appName("tillhouse").config(map=SETTINGS)


def local_session_builder(cores: int, memory: str) -> SparkSession.Builder:
    """Return a local-mode builder with shuffle partitions and memory pages sized for a single machine."""
    settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": cores,
        "spark.buffer.pageSize": "4m",
        # Hadoop's default local file system writes a checksum file per data file, which Parquet does not need.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config(map=LOCAL_SETTINGS | settings)
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session with its current config and apply ``settings`` as overrides. The original is unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def with_bounded_tasks(spark: SparkSession, table_bytes: int = 0) -> SparkSession:
    """Return a session based on ``spark`` that caps task size, so larger tables produce more tasks, not larger ones.

    Spark coalesces small aggregation partitions but never splits large ones, so shuffles start with one partition
    per input split of a ``table_bytes``-sized table. Caller settings are preserved for sizes below
    ``TASK_SIZE_SETTINGS``, an explicit open file limit and a higher partition count.
    """
    settings = {
        name: str(limit)
        for name, limit in TASK_SIZE_SETTINGS.items()
        if _parse_byte_size(spark.conf.get(name)) > limit
    }
    if int(spark.conf.get(_OPEN_FILES_SETTING)) <= 0:
        settings[_OPEN_FILES_SETTING] = str(MAX_OPEN_FILES)
    num_splits = ceil(
        table_bytes / TASK_SIZE_SETTINGS["spark.sql.files.maxPartitionBytes"]
    )
    if num_splits > int(
        spark.conf.get(_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings[_PARTITIONS_SETTING] = str(num_splits)
    return clone_session(spark, settings) if settings else spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder, where they survive executor loss, and truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def submit_and_wait(
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[Future[T]]:
    """Submit independent steps to Spark concurrently and wait for each to succeed or fail."""
    with ThreadPoolExecutor() as pool:
        return [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently and return their results. All finish before the first error is raised."""
    return [future.result() for future in submit_and_wait(spark, steps)]


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
