"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

import loadledger
from loadledger.sources.folders import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS = 1_000_000
# Compressed data expands to 20-50 times its file size when parsed or sorted.
FILE_BYTES_PER_TASK = 2 << 20
# Above this limit, shuffle overhead outweighs the benefit of smaller tasks.
_MAX_TASKS = 50_000
_UNKNOWN_SIZE = 2**63 - 1

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ONE_MACHINE_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Let small inputs use all cores without allocating a large memory page per task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.buffer.pageSize": "2m",
    # Listing a local directory on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Let streaming queries reuse code generated for batch queries.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "loadledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session that takes its master and resources from ``spark-submit`` unless overridden in ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session tuned for small inputs."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return build_session(
        settings={**_ONE_MACHINE_SETTINGS, **parallelism_settings, **(settings or {})}
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="loadledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory. It is deleted when the application exits."""
    parent = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, parent).create_temporary(parent)
    return f"{parent}/{label}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpointed_with(rows: DataFrame, figure: Column) -> tuple[DataFrame, object]:
    """Like :func:`checkpointed`, but also return the aggregate metric ``figure``, observed without an extra scan.

    Retried tasks may be observed twice, so a maximum or a set is exact, but a count is only an upper bound.
    """
    observation = Observation()
    return (
        checkpointed(rows.observe(observation, figure.alias("figure"))),
        observation.get["figure"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across multiple writes, and unpersist on exit.

    Lineage is preserved, so blocks from a lost executor are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint and count a narrow join input, then hint a broadcast join if it is small, else a sort-merge join."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def get_default_task_count(spark: SparkSession) -> int:
    """Return the task count to use when input size does not predict processing cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate from source file sizes how many tasks are needed for each partition of ``rows`` to fit in memory.

    No data is read. If any source is not file-based, the result is at least :func:`get_default_task_count`.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    sizes = [
        source.computeStats().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    sizes = [size for size in sizes if size < _UNKNOWN_SIZE]
    min_tasks = (
        spark.sparkContext.defaultParallelism
        if len(sizes) == len(sources)
        else get_default_task_count(spark)
    )
    return max(min_tasks, min(math.ceil(sum(sizes) / FILE_BYTES_PER_TASK), _MAX_TASKS))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are already parallel and are not shuffled.

    Use this for operations that process rows batch by batch, whose memory use does not grow with partition size.
    """
    return (
        scan_df.repartition(scan_df.sparkSession.sparkContext.defaultParallelism)
        if _is_underpartitioned(scan_df)
        else scan_df
    )


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a document scan across all cores, scaling the partition count with file size.

    Spark splits scans by compressed size, so a single task could end up with gigabytes of parsed text. Repartitioning
    shuffles the whole table on every pass; use :func:`repartition_small_scan` if parsed data is not held in memory.
    """
    num_tasks = estimate_task_count(scan_df)
    return (
        scan_df.repartition(num_tasks)
        if _is_underpartitioned(scan_df) or scan_df.rdd.getNumPartitions() < num_tasks
        else scan_df
    )


def _is_underpartitioned(scan_df: DataFrame) -> bool:
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.rdd.getNumPartitions() < 2 * cores and len(scan_df.inputFiles()) < cores
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator[Future]:
    """Run a Spark action in a background thread and yield its future, so the caller can do other work meanwhile."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))


def register_pickle_by_value() -> None:
    """Serialize this package's task functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(loadledger)
