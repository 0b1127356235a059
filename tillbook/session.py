"""Spark session configuration, checkpointing, staging and concurrent execution of actions."""

import inspect
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.folders import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop forks `chmod` for each local file and directory it creates.
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)
_MAX_CONCURRENT_ACTIONS = 16
_MIN_LISTING_TASKS = 16
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
    # Scaled down proportionally so that each task still reads the same number of small files.
    "spark.sql.files.openCostInBytes": "256k",
}

_owned_staging_paths: ContextVar[list[str]] = ContextVar("own_stages")


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from `settings` or spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        # The same few hundred stages recur across tables and increments, so reuse generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Favor throughput over short GC pauses. Only applies if this session launches the JVM.
        "spark.driver.defaultJavaOptions": " ".join(_JVM_OPTIONS),
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return apply_default_conf(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults that jobs rely on, without overriding existing settings."""
    listing_parallelism = max(
        2 * spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS
    )
    defaults = {
        # Optimize skewed joins even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Even a 1 MB table can span a thousand store partitions, too many for a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # By default, partition discovery launches one listing task per store on every table read.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    if _is_local(spark):
        # In local mode, listing partitions on the driver is faster than scheduling a job.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input size per task, without overriding existing settings.

    Spark sizes partitions by compressed bytes, which makes them too large when a task explodes
    rows or parses them into wide records before sorting or aggregating.
    """
    unset_keys = [key for key in _SMALL_TASK_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_TASK_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillbook/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, *partition_by: str, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize `rows` to a Parquet staging table and read it back with `spark`.

    Unlike a checkpoint, this supports column and partition pruning and gives the optimizer
    accurate size statistics. Useful when the result is reused in several joins or in a loop.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    _owned_staging_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete only the staging tables that `stage` created within this context.

    With `keep_last`, the last table is kept as the result and the enclosing context takes ownership.
    """
    staging_paths = []
    token = _owned_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _owned_staging_paths.reset(token)
        if keep_last and staging_paths:
            _owned_staging_paths.get([]).append(staging_paths.pop())
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, path) for path in staging_paths
        ):
            fs.delete(hadoop_path, True)


def removes_its_stages(job: Callable[..., None]) -> Callable[..., None]:
    """Decorate a job to delete its staging tables on exit. It must take an `output` argument."""
    signature = inspect.signature(job)

    @wraps(job)
    def wrapper(*args, **kwargs) -> None:
        with temporary_stages(
            signature.bind(*args, **kwargs).arguments["output"].spark
        ):
            job(*args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap each action separately, since each thread needs its own copy of the local properties.
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
