"""Recommend sites that a topic doesn't cite yet, based on what other topics cite.

A topic's *peers* are the topics with the same most distinctive site. A site's score is the share of peers that
cite it, shrunk towards its share among all topics. No topic-site cross join is needed: for a topic that cites
n sites, the top k new sites are always within the top n + k of either its peer ranking or the global ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.plans.joins import join_lookup
from citescope.plans.ordering import add_row_number, top_n_per_group
from citescope.plans.staging import shared, stage

# Smoothing strength: the global share carries the same weight as this many peers.
_PRIOR_PEER_COUNT = 20

_POSITIONS_PER_BLOCK = 1000


def recommend(topic_sites: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each topic's `top_k` new sites by `rank`, given distinct `topic, site` pairs with their `citations`."""
    topic_count = max(1, topic_sites.select("topic").distinct().count())
    global_shares = topic_sites.groupBy("site").agg(
        (F.count("*") / topic_count).alias("share")
    )
    global_shares = shared(
        add_row_number(global_shares, [], [F.desc("share"), "site"], "place")
    )

    cited_df = shared(
        join_lookup(topic_sites, global_shares.drop("place"), ["site"], "inner")
    )
    # Pick each topic's most distinctive site by TF-IDF, preferring sites cited by more than one topic.
    is_multi_topic = F.col("share") > 1.5 / topic_count
    sort_key = F.struct(is_multi_topic, F.log1p("citations") * -F.log("share"), "site")
    topics = stage(
        cited_df.groupBy("topic").agg(
            F.max(sort_key)["site"].alias("group"), F.count("*").alias("known")
        )
    )

    prior = _PRIOR_PEER_COUNT * F.col("share")
    peer_scores = (
        join_lookup(cited_df, topics, ["topic"], "inner")
        .groupBy("group", "site", "share")
        .agg((F.count("*") + prior).alias("score"))
    )
    peer_scores = add_row_number(
        peer_scores, ["group"], [F.desc("score"), "site"], "place"
    )

    positions = _explode_positions(topics, F.col("known") + top_k)
    peer_candidates = join_lookup(positions, peer_scores, ["group", "place"], "inner")
    global_candidates = join_lookup(
        positions, global_shares.withColumn("score", prior), ["place"], "inner"
    )
    candidates = (
        peer_candidates.unionByName(global_candidates)
        .groupBy("topic", "site")
        .agg(F.max("score").alias("score"))
        .join(topic_sites, ["topic", "site"], "left_anti")
    )
    return top_n_per_group(
        candidates, ["topic"], [F.desc("score"), "site"], top_k
    ).drop("score")


def _explode_positions(topics: DataFrame, max_position: Column) -> DataFrame:
    """Return one row per topic and `place` from 1 to `max_position`. Long ranges are split across tasks to avoid skew."""
    blocks = topics.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_BLOCK))),
    )
    positions = F.sequence(
        "first", F.least(max_position, F.col("first") + _POSITIONS_PER_BLOCK - 1)
    )
    return blocks.repartition("topic", "first").withColumn(
        "place", F.explode(positions)
    )
