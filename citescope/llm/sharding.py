"""Split a corpus into size-bounded shards using extendible hashing.

A shard contains all rows whose hashes share a `depth`-bit prefix. Starting from a single bucket, only buckets over
the size limit are split on the next bit. A directory maps hash prefixes to shards, with low-depth shards occupying
multiple slots. As the corpus grows, shards that remain within the limit keep their rows and ids.

Bucket sizes are computed with several bits of lookahead, so one pass is usually enough. Buckets that are still too
large get an additional directory level, which avoids doubling the entire directory.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.errors import UsageError
from citescope.llm.documents import find_duplicate_ids
from citescope.plans.joins import broadcast_if_small, join_lookup
from citescope.plans.staging import stage

# A shard id is a leading 1 bit followed by the hash prefix, and must fit in a bigint.
_HASH_BITS = 62
_LOOKAHEAD_BITS = 2


@dataclass(frozen=True)
class ShardAssignment:
    """Row-to-shard assignments and per-shard statistics.

    `rows` contains the `shard_id` and the input row as the struct `row`.
    `shards` contains each shard's `shard_id`, `depth`, `n_rows`, `n_bytes` and `oversized` flag.
    """

    rows: DataFrame
    shards: DataFrame


def assign_shards(
    docs: DataFrame, max_bytes: int = 64 << 20, seed: int = 0
) -> ShardAssignment:
    """Assign each row to exactly one shard of at most `max_bytes` bytes.

    A row's size is its UTF-8 text length plus one byte, so null and empty texts also count. A row that exceeds the
    limit on its own gets a dedicated `oversized` shard; texts are never split. Rows are hashed by id. Duplicate ids,
    including nulls, are salted with a row number so that any number of identical rows can be spread across shards.
    No shard is empty.
    """
    if max_bytes < 1:
        raise UsageError("A shard must hold at least one byte")
    rows = _with_row_hash(docs, seed)
    pending = stage(
        rows.select(
            "hash",
            (F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1).alias("n_bytes"),
        )
    )
    rows = rows.withColumn("shard_id", F.lit(None).cast("bigint"))

    levels, depth = [], -1
    largest_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 1
    while largest_bytes:
        min_depth = depth + 1
        depth = min(
            _HASH_BITS,
            min_depth
            + max(0, math.ceil(math.log2(largest_bytes / max_bytes)))
            + _LOOKAHEAD_BITS,
        )
        buckets = stage(_split_buckets(pending, min_depth, depth, max_bytes))
        levels.append(buckets.filter("fits"))

        directory = broadcast_if_small(stage(_build_shard_directory(levels[-1], depth)))
        rows = rows.join(directory, _bucket_id(depth) == F.col("slot"), "left")
        rows = rows.withColumn("shard_id", F.coalesce("shard_id", "bucket")).drop(
            "slot", "bucket"
        )

        too_large = buckets.filter("NOT fits")
        if largest_bytes := too_large.agg(F.max("n_bytes")).first()[0]:
            too_large = broadcast_if_small(too_large.select("bucket"))
            pending = stage(
                pending.join(
                    too_large, _bucket_id(depth) == F.col("bucket"), "left_semi"
                )
            )

    shards = reduce(DataFrame.union, levels).select(
        F.col("bucket").alias("shard_id"),
        "depth",
        "n_rows",
        "n_bytes",
        (F.col("n_bytes") > max_bytes).alias("oversized"),
    )
    return ShardAssignment(rows.select("shard_id", "hash", "row"), shards)


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = 64 << 20, seed: int = 0
) -> DataFrame:
    """Write one Parquet file per shard under `folder/shards/shard_id=N`, then write and return `folder/manifest`.

    Input columns are preserved, except for an existing `shard_id`. Rows are sorted by hash, which randomizes their
    order for training. The output folders must not already exist.
    """
    assignment = assign_shards(docs, max_bytes, seed)
    columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard_id"
    )
    rows = assignment.rows.repartition(
        max(1, assignment.shards.count()), "shard_id"
    ).sortWithinPartitions("shard_id", "hash")
    rows.select(*columns, "shard_id").write.partitionBy("shard_id").parquet(
        f"{folder}/shards", compression="zstd"
    )
    assignment.shards.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(assignment.shards.schema).parquet(
        f"{folder}/manifest"
    )


def _with_row_hash(docs: DataFrame, seed: int) -> DataFrame:
    id_hash = F.xxhash64("doc_id", F.lit(seed)).alias("hash")
    rows = docs.select(id_hash, F.struct("*").alias("row"))
    duplicate_hashes = find_duplicate_ids(docs).select(id_hash)
    if duplicate_hashes.isEmpty():
        return rows
    # Row numbers can change when a task is retried, so materialize them by staging.
    salted_hash = F.xxhash64("hash", F.monotonically_increasing_id())
    salted_rows = stage(
        join_lookup(rows, duplicate_hashes, ["hash"], "left_semi").withColumn(
            "hash", salted_hash
        )
    )
    return join_lookup(rows, duplicate_hashes, ["hash"], "left_anti").unionByName(
        salted_rows
    )


def _bucket_id(depth: int) -> Column:
    """Return a 1 bit followed by the first `depth` bits of the hash. Halving a bucket id gives its parent's id."""
    bits = F.shiftrightunsigned("hash", 64 - _HASH_BITS).bitwiseOR(
        F.lit(1 << _HASH_BITS)
    )
    return F.shiftright(bits, _HASH_BITS - depth)


def _split_buckets(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets from `min_depth` to `max_depth`, including any still too large at `max_depth`."""

    def fits_in_shard(n_rows: Column, n_bytes: Column) -> Column:
        return (n_bytes <= max_bytes) | (n_rows == 1)

    size_aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    deepest_buckets = (
        rows.withColumn("n_rows", F.lit(1))
        .groupBy(_bucket_id(max_depth).alias("finest"))
        .agg(*size_aggs)
    )
    buckets = (
        deepest_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            "depth", F.expr(f"shiftright(finest, {max_depth} - depth)").alias("bucket")
        )
        .agg(*size_aggs)
    )
    siblings = Window.partitionBy(F.shiftright("bucket", 1))
    parent_fits = (F.col("depth") > 0) & fits_in_shard(
        F.sum("n_rows").over(siblings), F.sum("n_bytes").over(siblings)
    )
    return (
        buckets.withColumn(
            "fits",
            fits_in_shard(F.col("n_rows"), F.col("n_bytes"))
            | (F.col("depth") == _HASH_BITS),
        )
        .withColumn("parent_fits", parent_fits)
        .filter(~F.col("parent_fits") & (F.col("fits") | (F.col("depth") == max_depth)))
    )


def _build_shard_directory(shards: DataFrame, depth: int) -> DataFrame:
    """Map each `depth`-bit hash prefix covered by `shards` to its shard."""
    start_slot, stop_slot = (
        f"shiftleft({bucket_expr}, {depth} - depth)"
        for bucket_expr in ("bucket", "bucket + 1")
    )
    return shards.select(
        "bucket",
        F.explode(F.expr(f"sequence({start_slot}, {stop_slot} - 1)")).alias("slot"),
    )
