"""Read a folder of file drops as a stream and write each micro-batch idempotently.

The provider delivers rows days late and revises old metrics, so no event-time watermark would be safe. State
that grows with the data is therefore kept in the output tables, not in Spark's state store.

Each file is read only once, so rows for the run date are deferred until that day is complete.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.periods import Period
from citescope.plans.concurrency import run_concurrently
from citescope.plans.staging import stage, temporary_stages
from citescope.session import session_settings
from citescope.sources.datasets import SLICE, Dataset

# By default a file stream silently skips new files that are over 7 days older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500000d"}


def read_drops(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from `path`, using one of the declared `schemas`."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        **UNLIMITED_FILE_AGE_OPTIONS,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def process_available_batches(
    stream: DataFrame,
    table: Dataset,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass each new micro-batch and its name to `write_batch`, blocking until all available files are processed.

    The checkpoint is stored inside the table's folder, so the two are retained or deleted together. On
    restart, an unfinished batch is replayed with the same rows and the same name.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            write_batch(batch_df, f"batch-{batch_id}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(table.location / "checkpoint"))
        .trigger(availableNow=True)
    )
    # A stream commits one state store per shuffle partition, and captures that setting at startup.
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with session_settings(stream.sparkSession, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_complete_days(
    stream: DataFrame,
    period: Period,
    table: Dataset,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Like `process_available_batches`, but stage each batch and defer rows whose `date` is after the period.

    Once a later call's period covers their date, deferred rows are passed to `write_batch` as a separate batch.
    """
    deferred = get_deferred_dataset(table)
    is_due = F.isnull("date") | (F.col("date") <= F.lit(period.last))

    def defer_rows(df: DataFrame, name: str) -> None:
        batch_slices = {
            slice_name
            for slice_name in deferred.version().slices
            if slice_name.endswith(f"_{name}")
        }
        deferred.prepare(
            df.withColumn(
                SLICE, F.format_string(f"%s_{name}", F.col("date").cast("string"))
            ),
            lambda _: batch_slices,
        ).commit()

    def route_batch(batch_df: DataFrame, name: str) -> None:
        batch_df = stage(batch_df, stream.sparkSession)
        tasks = [
            partial(write_batch, batch_df.filter(is_due), name),
            partial(defer_rows, batch_df.filter(~is_due), name),
        ]
        run_concurrently(stream.sparkSession, tasks)

    process_available_batches(stream, table, route_batch)

    def get_due_slices() -> list[str]:
        version = deferred.version()
        return version.notes.get("releasing") or sorted(
            name for name in version.slices if name[:10] <= str(period.last)
        )

    # Record the slices before releasing them, so a restart replays the same rows under the same batch name.
    while due_slices := get_due_slices():
        deferred.drop_slices([], notes={"releasing": due_slices})
        with temporary_stages():
            write_batch(deferred.read(due_slices), f"released-{due_slices[0]}")
        deferred.drop_slices(due_slices, notes={})


def get_deferred_dataset(table: Dataset) -> Dataset:
    """Return the dataset that buffers a table's incoming rows until their day is complete."""
    return Dataset(table.location / "held_back")


def append_batch(table: Dataset, rows: DataFrame, name: str) -> None:
    """Append the batch as its own slice, so a replay overwrites the rows instead of duplicating them."""
    table.replace_slices(rows.withColumn(SLICE, F.lit(name)))


def upsert_batch(
    table: Dataset, rows: DataFrame, reduce_by_key: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert staged, dated rows into a table sliced by market and date, rewriting only the affected slices.

    `reduce_by_key` must return one row per key and be insensitive to row order and duplicates.
    """
    slice_name = F.concat_ws("_", F.col("date").cast("string"), F.url_encode("market"))
    if table.exists():
        rows = rows.unionByName(
            table.read({row[0] for row in rows.select(slice_name).distinct().collect()})
        )
    table.replace_slices(
        reduce_by_key(rows).withColumn(SLICE, slice_name).hint("rebalance", SLICE)
    )
