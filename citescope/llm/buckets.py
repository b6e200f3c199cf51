"""Choose bucket counts and bucket documents by id, so that joins don't shuffle their text."""

from pyspark.sql import DataFrame, SparkSession

from citescope.plans.buckets import write_buckets
from citescope.plans.staging import (
    get_fixed_partition_count,
    create_scratch_folder,
    estimate_task_count,
)

_SOURCE_BYTES_PER_BUCKET = 32 << 20


def default_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_bucket_count(docs_df: DataFrame) -> int:
    """Estimate the bucket count from the input size, rounded up to a multiple of the core count.

    Each bucket costs one task and one file per step. A session with a fixed partition count gets one bucket per
    partition, so that a partition's rows aren't spread across many files.
    """
    cores = docs_df.sparkSession.sparkContext.defaultParallelism
    return (
        get_fixed_partition_count(docs_df)
        or -(-estimate_task_count(docs_df, share=_SOURCE_BYTES_PER_BUCKET) // cores)
        * cores
    )


def bucket_by_id(docs_df: DataFrame) -> DataFrame:
    """Bucket documents with unique ids in a scratch folder, so that repeated joins on `doc_id` shuffle them only once."""
    num_buckets = estimate_bucket_count(docs_df)
    return write_buckets(
        docs_df.repartition(num_buckets, "doc_id"),
        "doc_id",
        num_buckets,
        create_scratch_folder(docs_df.sparkSession),
    )
