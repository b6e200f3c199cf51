"""Reports on cited sites, built from dated `answers.filter_visibility_answers` rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.text import folded, trimmed
from citescope.operators.answers import (
    mentioned_brands,
    explode_competitors,
    explode_sites,
    cited_sites,
    clean_name_columns,
    with_ownership,
)
from citescope.plans.joins import join_lookup
from citescope.plans.staging import shared, stage
from citescope.settings import Markets


def gap_sites(
    answers: DataFrame, markets: Markets, min_gap_answers: int = 3
) -> DataFrame:
    """Per topic, find sites cited more often in competitor-only answers than in answers that mention the client."""
    answer_sites = with_ownership(
        clean_name_columns(answers, trimmed, "topic"), markets
    ).withColumn("site", F.explode(cited_sites()))
    counts_as_answer = F.col("counts_answer")
    gap_answers = F.col("gap_answers")
    return (
        explode_competitors(answer_sites)
        .groupBy("market", "topic", "site")
        .agg(
            F.count_if(counts_as_answer).alias("answers"),
            F.count_if(counts_as_answer & F.col("owned")).alias("owned_answers"),
            F.count_if(counts_as_answer & F.isnotnull("rival")).alias("gap_answers"),
            F.count_distinct("rival").alias("rivals"),
        )
        .filter(
            (gap_answers >= min_gap_answers) & (gap_answers > F.col("owned_answers"))
        )
    )


def brand_lift(answers: DataFrame, min_cooccurrences: int = 5) -> DataFrame:
    """Compute lift: a brand's mention rate when a site is cited, divided by its overall rate in the market."""
    answer_sets = stage(
        answers.select(
            "market", cited_sites().alias("sites"), mentioned_brands().alias("brands")
        )
    )
    answer_sites = answer_sets.withColumn("site", F.explode("sites"))

    def count_frequent(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
        return (
            df.groupBy("market", *keys)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) >= min_cooccurrences)
        )

    pairs = count_frequent(
        answer_sites.withColumn("brand", F.explode("brands")),
        ["site", "brand"],
        "together",
    )
    for df, keys, count_col in (
        (answer_sites, ["site"], "site_answers"),
        (
            answer_sets.withColumn("brand", F.explode("brands")),
            ["brand"],
            "brand_answers",
        ),
        (answer_sets, [], "all_answers"),
    ):
        pairs = join_lookup(
            shared(pairs),
            count_frequent(df, keys, count_col),
            ["market", *keys],
            "inner",
        )

    lift = (
        F.col("together")
        / F.col("site_answers")
        * F.col("all_answers")
        / F.col("brand_answers")
    )
    return pairs.select(
        "market",
        "site",
        "brand",
        "together",
        "site_answers",
        "brand_answers",
        lift.alias("lift"),
    )


def platform_overlap(answers: DataFrame) -> DataFrame:
    """Per topic and platform pair, count the sites cited by each and by both, and compute Jaccard similarity.

    Sites are first aggregated by the set of platforms that cite them, so pairs are only generated over a few platforms.
    """
    platform_sets = shared(
        explode_sites(clean_name_columns(answers, folded, "topic", "platform"))
        .groupBy("topic", "site")
        .agg(F.sort_array(F.collect_set("platform")).alias("platforms"))
        .groupBy("topic", "platforms")
        .agg(F.count("*").alias("sites"))
    ).withColumn("platform_a", F.explode("platforms"))

    site_counts = platform_sets.groupBy("topic", "platform_a").agg(
        F.sum("sites").alias("sites")
    )
    pairs = (
        site_counts.groupBy("topic")
        .agg(F.collect_list(F.struct("platform_a", "sites")).alias("sets"))
        .select("*", F.inline("sets").alias("platform_a", "sites_a"))
        .select("*", F.inline("sets").alias("platform_b", "sites_b"))
        .drop("sets")
    )
    overlaps = platform_sets.select(
        "topic", "platform_a", F.explode("platforms").alias("platform_b"), "sites"
    )
    return (
        pairs.unionByName(overlaps, allowMissingColumns=True)
        .filter(F.col("platform_a") < F.col("platform_b"))
        .groupBy("topic", "platform_a", "platform_b")
        .agg(
            F.max("sites_a").alias("sites_a"),
            F.max("sites_b").alias("sites_b"),
            F.coalesce(F.sum("sites"), F.lit(0)).alias("shared"),
        )
        .withColumn(
            "jaccard",
            F.col("shared") / (F.col("sites_a") + F.col("sites_b") - F.col("shared")),
        )
    )


def site_concentration(answers: DataFrame) -> DataFrame:
    """Per topic, compute the top site's share, the Herfindahl index and how many sites cover 80% of citations."""
    topic_keys = ["market", "topic"]
    citations_per_site = F.col("each")
    site_count = F.col("equals")
    # Bucket sites by citation count. N citations yield fewer than sqrt(2N) buckets, so window partitions stay small.
    histogram = (
        explode_sites(clean_name_columns(answers, trimmed, "topic"))
        .groupBy(*topic_keys, "site")
        .agg(F.count("*").alias("each"))
        .groupBy(*topic_keys, "each")
        .agg(F.count("*").alias("equals"))
    )
    topic_window = Window.partitionBy(*topic_keys)
    total = F.sum(citations_per_site * site_count).over(topic_window)
    preceding_total = (
        F.sum(citations_per_site * site_count).over(
            topic_window.orderBy(citations_per_site.desc())
        )
        - citations_per_site * site_count
    )
    histogram = histogram.withColumns(
        {"total": total, "fifths_short": 4 * total - 5 * preceding_total}
    )

    sites_needed = F.call_function(
        "div",
        F.col("fifths_short") + 5 * citations_per_site - 1,
        5 * citations_per_site,
    )
    share = citations_per_site / F.col("total")
    return histogram.groupBy(*topic_keys).agg(
        F.max("total").alias("citations"),
        F.sum(site_count).alias("sites"),
        F.max(share).alias("top_share"),
        F.sum(site_count * share * share).alias("concentration"),
        F.sum(F.least(site_count, F.greatest(sites_needed, F.lit(0)))).alias(
            "sites_for_80"
        ),
    )
