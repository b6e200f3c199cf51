"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.plans.staging import is_small, stage, stage_compact, estimate_task_count

# Salt buckets hash to arbitrary partitions, so they must be much smaller than a partition to balance the load.
_PIECES_PER_PARTITION = 8

# The Bloom filter uses one 64-bit word per few keys, capped at a size that is always safe to broadcast.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 19


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small. Use for unskewed keys, where a large side can be shuffled as usual."""
    return F.broadcast(df) if is_small(df) else df


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup that has one row per key; `how` is `left`, `inner`, `left_semi` or `left_anti`.

    The lookup is broadcast if its sources are small, or if it is small once staged. Otherwise both sides are
    shuffled, and hot keys are salted to spread their rows across several tasks.
    """
    keys = list(keys)
    lookup = lookup if is_small(lookup) else stage_compact(lookup)
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    hot_keys = _find_hot_keys(rows, keys)
    return (
        _salt_hot_keys(rows, hot_keys, keys)
        .join(_replicate_hot_keys(lookup, hot_keys, keys), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `join_lookup` against a large lookup that most rows don't match. Key types must be identical.

    Only rows that pass a Bloom filter of the lookup's keys are shuffled. A saturated filter gives more false
    positives, but never false negatives. Both DataFrames are read several times, so stage them first.
    """
    num_words = min(_MAX_WORDS, lookup.count() // _KEYS_PER_WORD + 1)
    word_index = F.pmod(F.shiftright("_hash", 18), F.lit(num_words))
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright(_hash, {offset}) & 63 AS INT))"
            for offset in (0, 6, 12)
        )
    )

    def add_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*keys)).withColumn("_word", word_index)

    bloom_filter = stage(
        add_hash_columns(lookup).groupBy("_word").agg(F.bit_or(bit_mask).alias("_set"))
    )
    probed = add_hash_columns(rows).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = bit_mask.bitwiseAND(F.col("_set")).eqNullSafe(bit_mask)
    joined = join_lookup(probed.filter(may_match).select(rows.columns), lookup, keys)
    return joined.unionByName(
        probed.filter(~may_match).select(rows.columns), allowMissingColumns=True
    )


@contextmanager
def repeated_join(
    rows: DataFrame, first_lookup: DataFrame, keys: Sequence[str], groups: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner `join_lookup` function for iteratively joining staged rows to lookups of the same size.

    Within the context, the rows are cached and partitioned to save one shuffle per iteration: by the join key or,
    if the lookup is broadcast, by the downstream `groups`. Lost partitions are recomputed from the staged files.
    """
    keys = list(keys)
    hot_keys = None if is_small(first_lookup) else _find_hot_keys(rows, keys)
    rows, partition_cols = (
        (rows, groups)
        if hot_keys is None
        else (_salt_hot_keys(rows, hot_keys, keys), [*keys, "_salt"])
    )
    cached = (
        rows.repartition(estimate_task_count(rows), *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .persist()
    )

    def join(lookup: DataFrame) -> DataFrame:
        if hot_keys is None:
            return cached.join(F.broadcast(lookup), keys)
        return cached.join(
            _replicate_hot_keys(lookup, hot_keys, keys), partition_cols
        ).drop("_salt")

    try:
        cached.count()
        yield join
    finally:
        cached.unpersist()


def _salt_hot_keys(rows: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    # Salting by input partition splits even identical rows, and doesn't depend on row order.
    # Rows with a null join key never match, so they can take any salt.
    partition_id = F.spark_partition_id()
    has_null_key = reduce(or_, map(F.isnull, keys))
    salt = F.when(has_null_key, partition_id).otherwise(
        partition_id % F.coalesce("_ways", F.lit(1))
    )
    return (
        rows.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("_salt", salt)
        .drop("_ways")
    )


def _replicate_hot_keys(
    lookup: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce("_ways", F.lit(1)) - 1)
    return (
        lookup.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("_salt", F.explode(salts))
        .drop("_ways")
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more rows than fit in one salt bucket, and the number of buckets each needs.

    There are fewer hot keys than buckets, so the result is always safe to broadcast.
    """
    num_buckets = _PIECES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = stage_compact(rows.groupBy(*keys).agg(F.count("*").alias("_rows")))
    rows_per_bucket = max(
        1.0, (key_counts.agg(F.sum("_rows")).first()[0] or 0) / num_buckets
    )
    num_salts = F.ceil(F.col("_rows") / rows_per_bucket).cast("int")
    # Parquet statistics let this filter skip nearly all of the counts.
    return key_counts.filter(F.col("_rows") > int(rows_per_bucket)).select(
        *keys, num_salts.alias("_ways")
    )
