"""Tests that the shared plan helpers match their plain Spark equivalents and split hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citescope.plans import joins
from citescope.plans.components import with_components
from citescope.plans.concurrency import run_concurrently
from citescope.plans.joins import join_lookup
from citescope.plans.ordering import add_row_number, rank_descending, add_running_total
from citescope.plans.staging import is_small, stage, stage_compact, temporary_stages
from citescope.session import session_settings
from citescope.sources.storage import Location
from tests.comparison import assert_same_rows
from tests.rows import make_df, values


@pytest.fixture
def skewed(spark):
    """A third of the rows are identical, and a sixth have no key."""
    remainder = F.col("id") % 6
    key = F.when(remainder < 2, 0).when(remainder > 2, F.col("id") % 500)
    return spark.range(0, 6000, numPartitions=12).select(
        key.alias("key"), (key * F.col("id") % 7).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, skewed, how):
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "id * 10 AS found")
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_large_lookup_join_avoids_broadcast_and_splits_hot_keys(
    spark, cluster_plans, skewed, capsys
):
    joined_df = join_lookup(
        skewed, spark.range(500).selectExpr("id AS key", "id AS found"), ["key"]
    )
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    rows = joined_df.select(
        "key", "found", F.spark_partition_id().alias("task")
    ).collect()
    for key, count in ((0, 2000), (None, 1000)):
        assert (
            max(Counter(row.task for row in rows if row.key == key).values())
            < 0.7 * count
        )


@pytest.mark.parametrize(("entries", "most_words"), [(0, 100), (500, 100), (500, 1)])
def test_sparse_lookup_join_keeps_all_matches_at_any_filter_saturation(
    spark, cluster_plans, skewed, monkeypatch, entries, most_words
):
    monkeypatch.setattr(joins, "_MAX_WORDS", most_words)
    lookup_df = spark.range(0, entries, 7).selectExpr("id AS key", "id * 10 AS found")
    joined_df = joins.join_sparse_lookup(skewed, lookup_df, ["key"])
    assert_same_rows(
        joined_df.collect(), skewed.join(lookup_df, "key", "left").collect()
    )


def test_running_totals_accumulate_across_range_partitions(spark, either_plan):
    group = F.when(F.col("id") % 3 > 0, F.col("id") % 2)
    df = spark.range(0, 900, numPartitions=4).select(
        "id", group.alias("group"), (F.col("id") % 5).alias("weight")
    )
    expected_df = df.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("group").orderBy(F.desc("id")))
    )
    assert_same_rows(
        add_running_total(df, ["group"], [F.desc("id")], "weight", "total").collect(),
        expected_df.collect(),
    )


def test_duplicate_rows_get_distinct_row_numbers(either_plan, skewed):
    numbered_df = add_row_number(skewed, ["key"], ["value"], "number")
    assert sorted(values(numbered_df.filter("key IS NULL"), "number")) == list(
        range(1, 1001)
    )
    assert sorted(
        values(add_row_number(skewed, [], ["value"], "number"), "number")
    ) == list(range(1, 6001))


def test_ties_share_a_rank(either_plan, skewed):
    df = skewed.dropna().withColumn("key", F.col("key") % 3)
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_same_rows(
        rank_descending(df, ["key"], "value", "rank").collect(), expected_df.collect()
    )


def test_finds_connected_components_in_long_chains_and_stars(spark):
    chain = list(range(120))
    star = list(range(200, 260))
    edges = [
        *zip(chain, chain[1:]),
        *((230, leaf) for leaf in star),
        (300, 301),
        (301, 300),
    ]
    random.Random(1).shuffle(edges)
    nodes_df = make_df(
        spark, [(node,) for node in [*chain, *star, 300, 301, 400]], "id bigint"
    )
    components_df = with_components(
        nodes_df, make_df(spark, edges, "a bigint, b bigint")
    )
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    assert sorted(values(grouped_df, "ids")) == [chain, star, [300, 301], [400]]


def test_is_small_uses_decoded_size_for_repetitive_text(spark):
    def stage_prompts(num_rows: int):
        return stage(
            spark.range(num_rows).selectExpr(
                "id", "repeat('Which pump? ', 400) AS prompt"
            )
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert is_small(stage_prompts(100)) and not is_small(stage_prompts(10_000))


def test_staging_uses_shared_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir", "") in path for path in files
    )


def test_temporary_stages_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3))
    with temporary_stages():
        temp_files = stage(outer_df).inputFiles()
    assert temp_files and not any(Location(spark, path).exists() for path in temp_files)
    assert outer_df.count() == 3


def test_concurrent_actions_complete_even_if_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_stage_compact_preserves_parallelism_but_writes_one_file_per_core(
    spark, cluster_plans
):
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(4 * cores)}):
        shuffled_df = (
            spark.range(1000 * cores)
            .repartition("id")
            .withColumn("partition", F.spark_partition_id())
        )
        staged_df = stage_compact(shuffled_df)
    assert sorted(values(staged_df, "id")) == list(range(1000 * cores))
    assert (
        len(set(values(staged_df, "partition"))) == 4 * cores
        and len(staged_df.inputFiles()) == cores
    )


def test_session_settings_unsets_new_keys_on_exit(spark):
    with session_settings(spark, {"citescope.example": "on"}):
        assert spark.conf.get("citescope.example") == "on"
    assert spark.conf.get("citescope.example", None) is None
