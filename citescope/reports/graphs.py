"""Graph-based ranking and clustering of sites, prompts and brands linked through answers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.text import trimmed
from citescope.operators.answers import (
    explode_urls,
    get_distinct_prompts,
    cited_sites,
    with_prompt_id,
)
from citescope.plans.components import with_components
from citescope.plans.joins import join_lookup, repeated_join
from citescope.plans.ordering import top_n_per_group
from citescope.plans.staging import with_pushdown_barrier, iterate, shared, stage
from citescope.reports.mentions import count_brand_lists, count_brand_pairs


def site_authority(
    answers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for sites, where an edge's weight is the number of answers citing both sites.

    The iteration never materializes the edges. A site's incoming contribution from an answer is the sum over all
    the answer's sites minus its own contribution, so each iteration is linear in the number of citations.
    """
    multi_site_answers = with_pushdown_barrier(
        answers, "sites", F.sort_array(cited_sites())
    ).filter(F.size("sites") > 1)
    # Collapse answers that cite the same sites into one weighted group, so duplicates add no work.
    site_groups = stage(
        multi_site_answers.groupBy("sites").agg(
            F.min("seq").alias("group"), F.count("*").alias("answers")
        )
    )
    members = site_groups.withColumn("site", F.explode("sites"))
    nodes = stage(
        members.withColumn("other", F.explode(F.array_remove("sites", F.col("site"))))
        .groupBy("site")
        .agg(
            F.sum("answers").alias("weight"),
            F.count_distinct("other").alias("neighbours"),
        )
    )
    num_nodes = max(nodes.count(), 1)

    def update_scores(scores: DataFrame) -> DataFrame:
        contribution = F.col("score") / F.col("weight")
        incoming = join_scores(scores).withColumn(
            "received",
            F.sum(contribution).over(Window.partitionBy("group")) - contribution,
        )
        score = (1 - damping) / num_nodes + damping * F.sum(
            F.col("answers") * F.col("received")
        )
        return incoming.groupBy("site", "weight", "neighbours").agg(
            score.alias("score")
        )

    with repeated_join(
        members.drop("sites"), nodes, ["site"], groups=["group"]
    ) as join_scores:
        return iterate(
            nodes.withColumn("score", F.lit(1 / num_nodes)), update_scores, iterations
        ).drop("weight")


def brand_strengths(answers: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute Bradley-Terry ratings per market, where the brand mentioned earlier in an answer wins the comparison.

    As regularization, every brand gets one win and one loss against an opponent of strength 1 to keep ratings finite.
    """
    brand_key = ["market", "brand"]
    pair_key = ["market", "brand_a", "brand_b"]
    a_wins = F.col("a_first")
    pair_count = F.col("together")
    outcomes = F.array(
        F.struct(F.col("brand_a").alias("brand"), a_wins.alias("won")),
        F.struct(F.col("brand_b").alias("brand"), (pair_count - a_wins).alias("won")),
    )
    pair_results = stage(
        count_brand_pairs(count_brand_lists(answers)).select(
            *pair_key, "together", F.inline(outcomes)
        )
    )
    brand_totals = stage(
        pair_results.groupBy(*brand_key).agg(
            F.sum(pair_count).alias("contests"), F.sum("won").alias("wins")
        )
    )

    def update_ratings(ratings: DataFrame) -> DataFrame:
        pair_strength = F.sum("strength").over(Window.partitionBy(*pair_key))
        rated_pairs = join_strengths(ratings.select(*brand_key, "strength")).withColumn(
            "both", pair_strength
        )
        denominator = 2 / (F.max("strength") + 1) + F.sum(pair_count / F.col("both"))
        return rated_pairs.groupBy(*brand_key).agg(
            F.sum(pair_count).alias("contests"),
            F.sum("won").alias("wins"),
            ((F.sum("won") + 1) / denominator).alias("strength"),
        )

    with repeated_join(
        pair_results, brand_totals, brand_key, groups=pair_key
    ) as join_strengths:
        return iterate(
            brand_totals.withColumn("strength", F.lit(1.0)), update_ratings, iterations
        )


def prompt_clusters(answers: DataFrame, pages_per_prompt: int = 3) -> DataFrame:
    """Cluster prompts into connected components, linking prompts that share one of their most cited pages."""
    prompt_answers = with_prompt_id(answers)
    with_distinct_urls = prompt_answers.withColumn(
        "urls", F.array_distinct(F.transform("urls", trimmed))
    )
    url_counts = (
        explode_urls(with_distinct_urls)
        .groupBy("prompt_id", "url")
        .agg(F.count("*").alias("answers"))
    )
    top_pages = top_n_per_group(
        url_counts, ["prompt_id"], [F.desc("answers"), "url"], pages_per_prompt
    )
    prompts = stage(
        top_pages.groupBy("prompt_id")
        .agg(F.collect_list("url").alias("pages"))
        .join(get_distinct_prompts(prompt_answers), "prompt_id")
        .select(F.monotonically_increasing_id().alias("id"), "prompt", "pages")
    )

    # Linking each page's prompts to the one with the lowest ID gives the same components as linking every pair.
    prompt_urls = prompts.select(
        F.col("id").alias("a"), F.explode("pages").alias("url")
    )
    edges = join_lookup(
        prompt_urls,
        prompt_urls.groupBy("url").agg(F.min("a").alias("b")),
        ["url"],
        "inner",
    )

    members = shared(with_components(prompts.drop("pages"), edges))
    clusters = members.groupBy("component").agg(
        F.min("prompt").alias("cluster"), F.count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["component"], "inner").select(
        "prompt", "cluster", "cluster_size"
    )
