"""Staging of intermediate results to survive executor loss, and size estimates for DataFrame sources."""

import math
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citescope.errors import SettingsError
from citescope.sources.storage import Location, OwnFolder

_MIN_REPARTITION_BYTES = 512 * 1024
_MIN_REPARTITION_TASK_BYTES = 64 * 1024
_REPARTITION_CHUNK_ROWS = 32
_STEPS_BETWEEN_STAGES = 4

# The broadcast threshold applies to compressed bytes. Small sources may be this many times the threshold once decoded.
_DECODED_SIZE_FACTOR = 8

_scratch_roots: dict[str, OwnFolder] = {}
_scratch_lock = Lock()
_staged_in_block: ContextVar[list[OwnFolder]] = ContextVar("staged_in_block")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise SettingsError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = Location(spark, _get_checkpoint_dir(spark)).new_folder("citescope-")
            root.remove_on_exit()
            _scratch_roots[app_id] = root
    return Location(spark, _scratch_roots[app_id]).new_folder()


def stage(
    df: DataFrame,
    read_session: SparkSession | None = None,
    lasting: bool = False,
    **options: str,
) -> DataFrame:
    """Materialize `df` in the shared scratch folder and read it back, using `read_session` if given.

    Unlike caching, this survives executor loss, truncates the lineage, allows downstream column pruning,
    and gives the planner the true size. A `lasting` result is not removed by an enclosing `temporary_stages`.
    `options` are passed to the Parquet writer.
    """
    spark = read_session or df.sparkSession
    folder = create_scratch_folder(spark)
    if not lasting:
        _staged_in_block.get([]).append(folder)
    df.write.options(**options).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def stage_compact(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Stage `df` in a small number of files. Use for shuffled data where row order doesn't matter."""
    return stage(repartition_for_write(df), lasting=lasting)


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition to suit the source size if the fixed shuffle partition count would produce too many small files.

    Each partition writes a file, however few rows it has, and files are expensive: on a mounted folder, Hadoop without
    its native library spawns three processes per file. Upstream computation keeps its full parallelism.
    """
    if (num_partitions := get_fixed_partition_count(df)) and (
        num_writers := estimate_task_count(df)
    ) <= num_partitions / 2:
        return df.repartition(num_writers)
    return df


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data staged within the block on exit, so a multi-batch run needs scratch space for only one batch."""
    folders: list[OwnFolder] = []
    token = _staged_in_block.set(folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in folders:
            folder.remove()


def observe_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach metrics to be computed by the first action, and return the DataFrame with a function to fetch them.

    Each row is counted once if no shuffle follows. The metrics are empty if Spark infers that `df` has no rows.
    """
    observation = Observation()
    df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return df, lambda: observation.get if observation._jo.getRow().size() else {}


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's sources, or a very large value if any source's size is unknown.

    Catalyst's output size estimate is no more reliable: it shrinks with each projection and ignores `explode`.
    """
    return sum(size for _, size in _get_plan_sources(df))


def _get_plan_sources(df: DataFrame) -> list[tuple]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        (leaf, int(leaf.stats().sizeInBytes()))
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def _decoded_bytes(spark: SparkSession, source, source_bytes: int) -> int:
    if (
        source.nodeName() != "LogicalRelation"
        or (relation := source.relation()).toString() != "parquet"
    ):
        return source_bytes
    return sum(
        _decoded_file_bytes(spark, file, source_bytes) for file in relation.inputFiles()
    )


@lru_cache(maxsize=4096)
def _decoded_file_bytes(spark: SparkSession, file: str, table_size: int) -> int:
    """Return a Parquet file's decoded size. `table_size` is in the cache key so that replaced files are re-read."""
    return Location(spark, unquote(file)).decoded_parquet_bytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def get_fixed_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, or 0 if AQE partition coalescing is enabled."""
    conf = _get_sql_conf(df)
    coalescing_enabled = (
        conf.adaptiveExecutionEnabled() and conf.coalesceShufflePartitionsEnabled()
    )
    return 0 if coalescing_enabled else conf.numShufflePartitions()


def is_small(df: DataFrame) -> bool:
    """Whether all that the frame reads fits under `spark.sql.autoBroadcastJoinThreshold`, and isn't huge decoded."""
    threshold = _get_sql_conf(df).autoBroadcastJoinThreshold()
    sources = _get_plan_sources(df)
    if sum(size for _, size in sources) > threshold:
        return False
    return (
        sum(_decoded_bytes(df.sparkSession, *source) for source in sources)
        <= _DECODED_SIZE_FACTOR * threshold
    )


def shared(df: DataFrame) -> DataFrame:
    """Stage a DataFrame for reuse by several steps, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else stage(df)


def reuse_shuffle(repartitioned: DataFrame) -> DataFrame:
    """Return a DataFrame with the same rows and partitions that reuses its shuffle files across actions.

    Each DataFrame action reruns the shuffle, while RDD actions share it. This is `createDataFrame(df.rdd)`
    without the row conversion. Unlike caching, it stores no second copy. Lost shuffle files are recomputed as usual.
    """
    spark = repartitioned.sparkSession
    jdf = repartitioned._jdf
    rdd_backed_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(rdd_backed_jdf, spark)


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply `step` repeatedly, staging periodically to limit plan size and recovery time."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _STEPS_BETWEEN_STAGES == 0 or iteration == iterations:
            state = stage(state)
    return state


def estimate_task_count(
    df: DataFrame, growth_factor: float = 1, share: int | None = None
) -> int:
    """Estimate the tasks needed for `growth_factor` times the source size, with at least one per core.

    `share` is the target bytes per task, and defaults to one file split.
    """
    conf = _get_sql_conf(df)
    source_bytes = estimate_source_bytes(df)
    if source_bytes >= conf.defaultSizeInBytes():
        return conf.numShufflePartitions()
    num_splits = math.ceil(
        source_bytes * growth_factor / (share or conf.filesMaxPartitionBytes())
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, num_splits)


def estimate_tasks_for_rows(df: DataFrame, row_count: int, row_bytes: int) -> int:
    """Estimate the task count for similarly sized rows using `estimate_tasks_for_bytes`."""
    return estimate_tasks_for_bytes(df, row_count * row_bytes)


def estimate_tasks_for_bytes(df: DataFrame, total_bytes: int) -> int:
    """Estimate the task count for an in-memory data size: about one file split per task, and at least one task per core."""
    num_splits = math.ceil(total_bytes / _get_sql_conf(df).filesMaxPartitionBytes())
    return max(df.sparkSession.sparkContext.defaultParallelism, num_splits)


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan of very few Parquet files across all cores. Tables that Spark can split are left unchanged.

    Each row group is read by a single task, which would otherwise do all the text processing for its rows.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    source_bytes = estimate_source_bytes(scan)
    has_few_splits = (
        source_bytes < _get_sql_conf(scan).filesMaxPartitionBytes() * num_cores / 4
    )
    if (
        source_bytes < _MIN_REPARTITION_BYTES
        or not has_few_splits
        or len(scan.inputFiles()) > num_cores / 4
    ):
        return scan
    # Unlike round-robin partitioning, this is deterministic without a sort and keeps adjacent rows together.
    chunk_id = F.expr(f"_metadata.row_index DIV {_REPARTITION_CHUNK_ROWS}")
    return scan.repartition(
        min(num_cores, source_bytes // _MIN_REPARTITION_TASK_BYTES), chunk_id
    )


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add or replace a column, preventing Catalyst from inlining its expression into downstream filters.

    Pushing a filter below a projection duplicates the projected expression at every reference. Generator
    output can't be inlined that way, while filters on other columns are still pushed down.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
