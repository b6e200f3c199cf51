"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.plans.joins import broadcast_if_small
from citescope.plans.staging import stage
from citescope.session import session_settings

Value = TypeVar("Value")

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs_df.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def find_duplicate_ids(docs_df: DataFrame) -> DataFrame:
    """Return the `doc_id` values that occur more than once, including null. No other column is read."""
    return stage(
        docs_df.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select("doc_id")
    )


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, for operators that need a unique key to relate documents to each other.

    Rows with a null id can't be referenced and are dropped. For each duplicate id, the row whose text sorts last is
    kept, with the other columns as tiebreakers. Only rows with duplicate ids are shuffled.
    """
    docs_df = docs_df.filter(F.col("doc_id").isNotNull())
    duplicate_ids_df = find_duplicate_ids(docs_df)
    if duplicate_ids_df.isEmpty():
        return docs_df
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df)
    row_struct = F.struct("text", *(name for name in docs_df.columns if name != "text"))
    deduplicated_df = (
        docs_df.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(row_struct).alias("cells"))
    )
    return docs_df.join(duplicate_ids_df, "doc_id", "left_anti").unionByName(
        deduplicated_df.select("cells.*")
    )


def sample_by_id(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` rows by `doc_id` hash and add a broadcast hint. Rows should be narrow."""
    return F.broadcast(stage(df.orderBy(F.xxhash64("doc_id")).limit(sample_size)))


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array_repeat(F.lit(0), 0)
    )


def broadcast_to_workers(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a fixed-size object and return a getter. Each Python worker deserializes one copy for all its tasks."""
    broadcast_var = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        if "value" not in broadcast_var.value:
            broadcast_var.value["value"] = cloudpickle.loads(
                broadcast_var.value.pop("packed")
            )
        return broadcast_var.value["value"]

    return get_value


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit. Each batch is copied off-heap twice.

    The setting isn't restored, because lazy results are evaluated only after the operator returns.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8000000")


def early_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action deletes its shuffle files on completion. Use for steps that stage results."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
