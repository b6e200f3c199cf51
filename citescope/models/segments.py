"""Cluster prompts with k-means, based on the brands that their answers mention."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.text import folded
from citescope.operators.answers import mentioned_brands, clean_name_columns
from citescope.plans.staging import with_pushdown_barrier, stage


def get_top_brands(answers: DataFrame, top_k: int = 20) -> list[str]:
    brand_counts = (
        answers.select(F.explode(mentioned_brands()).alias("brand"))
        .groupBy("brand")
        .count()
    )
    return [
        row.brand for row in brand_counts.orderBy(F.desc("count"), "brand").take(top_k)
    ]


def build_prompt_profiles(
    answers: DataFrame, top_brands: list[str], min_answers: int = 5
) -> DataFrame:
    """Return the mention rate of each top brand for every case-folded prompt with at least `min_answers` answers."""
    mentions_df = with_pushdown_barrier(
        clean_name_columns(answers, folded, "prompt"), "brands", mentioned_brands()
    )
    mention_rates = (
        F.count_if(F.array_contains("brands", F.lit(brand))) / F.count("*")
        for brand in top_brands
    )
    return (
        mentions_df.groupBy("prompt")
        .agg(
            F.count("*").alias("answers"),
            F.array(*mention_rates).cast("array<double>").alias("profile"),
        )
        .filter(F.col("answers") >= min_answers)
    )


def segment(prompts: DataFrame, num_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Add a `segment` from 0 to `num_clusters` - 1 by assigning each profile to its nearest centroid."""
    prompts = stage(prompts)
    # Deduplicate identical profiles into one weighted point so that duplicates add no training cost.
    weighted_profiles = stage(
        prompts.groupBy("profile").agg(F.count("*").alias("weight"))
    )
    num_clusters = weighted_profiles.limit(num_clusters).count()
    if num_clusters < 2:
        return prompts.withColumn("segment", F.lit(0))
    features = {"features": array_to_vector(F.col("profile"))}
    kmeans = KMeans(
        predictionCol="segment",
        weightCol="weight",
        k=num_clusters,
        maxIter=100,
        seed=seed,
    )
    return (
        kmeans.fit(weighted_profiles.withColumns(features))
        .transform(prompts.withColumns(features))
        .drop("features")
    )
