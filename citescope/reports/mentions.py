"""Brand mention reports built from dated `answers.filter_visibility_answers` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.cells import week
from citescope.functions.text import (
    folded,
    normalize_names,
    split_pipe_tokens,
    trimmed,
    trim_or_null,
)
from citescope.operators.answers import (
    mentioned_brands,
    citation_count,
    explode_competitors,
    clean_name_columns,
    with_ownership,
)
from citescope.operators.records import SLICE_KEY
from citescope.plans.joins import join_lookup
from citescope.plans.staging import with_pushdown_barrier, shared
from citescope.settings import Markets


def daily_metrics(answers: DataFrame) -> DataFrame:
    """Compute visibility, share of voice and average position per brand and `SLICE_KEY`, using only mentions."""
    cleaned = clean_name_columns(answers, trimmed, "country", "topic", "platform")
    mention_lists = shared(
        with_pushdown_barrier(cleaned, "names", normalize_names("mentions")).select(
            *SLICE_KEY, "names"
        )
    )
    slice_totals = mention_lists.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("all_answers"), F.sum(F.size("names")).alias("all_mentions")
    )

    position = F.col("index") + 1
    first_position = F.when(
        F.array_position("names", F.col("brand")) == position, position
    )
    per_brand = (
        mention_lists.select("*", F.posexplode("names").alias("index", "brand"))
        .groupBy(*SLICE_KEY, "brand")
        .agg(
            F.count(first_position).alias("answers"),
            F.count("*").alias("mentions"),
            F.avg(first_position).alias("place"),
        )
    )
    return join_lookup(per_brand, slice_totals, SLICE_KEY, "inner").select(
        *SLICE_KEY,
        "brand",
        "answers",
        (F.col("answers") / F.col("all_answers")).alias("visibility"),
        (F.col("mentions") / F.col("all_mentions")).alias("share_of_voice"),
        F.col("place").alias("average_position"),
    )


def count_brand_lists(answers: DataFrame) -> DataFrame:
    """Count answers per market and distinct ordered list of mentioned `brands`."""
    with_brands = with_pushdown_barrier(answers, "brands", mentioned_brands())
    return with_brands.groupBy("market", "brands").agg(F.count("*").alias("answers"))


def count_brand_pairs(brand_lists: DataFrame) -> DataFrame:
    """Count the answers that mention each brand pair (`together`) and those with `brand_a` first (`a_first`).

    Pairs are generated within each `count_brand_lists` row, so fan-out is bounded per answer and no join is needed.
    """
    later_brands = F.slice("brands", F.col("index") + 2, F.size("brands"))
    pairs = brand_lists.select(
        "*", F.posexplode("brands").alias("index", "earlier")
    ).withColumn("later", F.explode(later_brands))
    a_first = F.when(F.col("earlier") < F.col("later"), F.col("answers")).otherwise(0)
    return pairs.groupBy(
        "market",
        F.least("earlier", "later").alias("brand_a"),
        F.greatest("earlier", "later").alias("brand_b"),
    ).agg(F.sum("answers").alias("together"), F.sum(a_first).alias("a_first"))


def co_mentions(answers: DataFrame, min_cooccurrences: int = 2) -> DataFrame:
    """Return co-mentioned brand pairs with the Jaccard similarity of their answer sets."""
    brand_lists = shared(count_brand_lists(answers))
    brand_counts = (
        brand_lists.withColumn("brand", F.explode("brands"))
        .groupBy("market", "brand")
        .agg(F.sum("answers"))
    )
    pairs = count_brand_pairs(brand_lists).filter(
        F.col("together") >= min_cooccurrences
    )
    for side in ("a", "b"):
        side_counts = brand_counts.toDF("market", f"brand_{side}", f"answers_{side}")
        pairs = join_lookup(
            shared(pairs), side_counts, ["market", f"brand_{side}"], "inner"
        )
    union_size = F.col("answers_a") + F.col("answers_b") - F.col("together")
    jaccard = (F.col("together") / union_size).alias("jaccard")
    return pairs.select("market", "brand_a", "brand_b", "together", "a_first", jaccard)


def mention_gaps(answers: DataFrame, markets: Markets) -> DataFrame:
    """Per prompt and platform, count answers that mention competitors but not the client, and find the top competitor."""
    group_keys = ["market", "prompt", "platform"]
    exploded = explode_competitors(
        with_ownership(
            clean_name_columns(answers, trimmed, "prompt", "platform"), markets
        )
    )
    counts_as_answer = F.col("counts_answer")
    per_competitor = exploded.groupBy(*group_keys, "rival").agg(
        F.count_if(counts_as_answer).alias("answers"),
        F.count_if(counts_as_answer & F.col("owned")).alias("owned_answers"),
        F.count_if(counts_as_answer & F.isnotnull("rival")).alias("gap_answers"),
        F.count("rival").alias("named"),
    )
    return per_competitor.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("answers", "owned_answers", "gap_answers")
        ),
        F.min(F.struct(-F.col("named"), "rival"))["rival"].alias("top_rival"),
    )


def tag_performance(answers: DataFrame, markets: Markets) -> DataFrame:
    """Aggregate answers, prompts, citations and client mention rate by week and tag (null if untagged)."""
    enriched = with_ownership(answers, markets).withColumns(
        {
            "prompt": trim_or_null("prompt"),
            "cited": citation_count(),
            "week": week("date"),
        }
    )
    return (
        enriched.withColumn(
            "tag", F.explode_outer(F.array_distinct(normalize_names("tags")))
        )
        .groupBy("market", "tag", "week")
        .agg(
            F.count("*").alias("answers"),
            F.count_distinct("prompt").alias("prompts"),
            F.sum("cited").alias("citations"),
            (F.count_if("owned") / F.count("*")).alias("owned_rate"),
        )
    )


def run_coverage(answers: DataFrame, prompts: DataFrame, markets: Markets) -> DataFrame:
    """Reconcile the runs planned in the published `prompts` with the answers, per prompt, country and platform."""
    group_keys = ["market", "prompt", "country", "platform"]
    planned = (
        clean_name_columns(prompts, folded, "prompt")
        .withColumn("country", F.explode(split_pipe_tokens("regions")))
        .withColumn("platform", F.explode(split_pipe_tokens("platforms")))
    )
    observed = clean_name_columns(
        answers.filter(markets.includes_row()), folded, "prompt", "country", "platform"
    )
    runs = observed.select(*group_keys, "date").unionByName(
        planned.select(*group_keys), allowMissingColumns=True
    )

    answer_count = F.count("date")
    is_planned = F.bool_or(F.isnull("date"))
    return runs.groupBy(*group_keys).agg(
        F.when(answer_count == 0, "missing")
        .when(is_planned, "covered")
        .otherwise("unplanned")
        .alias("status"),
        answer_count.alias("answers"),
        F.count_distinct("date").alias("days"),
        F.max("date").alias("last_day"),
    )
