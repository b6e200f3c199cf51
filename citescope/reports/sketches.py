"""Approximate aggregations using fixed-size sketches."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.cells import week
from citescope.functions.text import folded
from citescope.operators.answers import explode_urls, clean_name_columns

# 2^13 registers give a standard error of about 1.2%, in at most 4 KB per sketch.
_SKETCH_BITS = 13

# Bounds the relative rank error of each group's quantiles to 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# This many counters per candidate keep a URL's count error below a third of the heavy-hitter threshold.
_TRACKED_PER_CANDIDATE = 4
_MERGE_TASKS = 512


def build_daily_url_sketches(answers: DataFrame) -> DataFrame:
    """Count citations and build a HyperLogLog sketch of their URLs per market, platform and day."""
    return (
        explode_urls(clean_name_columns(answers, folded, "platform"))
        .groupBy("market", "platform", "date")
        .agg(
            F.count("*").alias("citations"),
            F.hll_sketch_agg("url", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_urls(sketches: DataFrame, start: date) -> DataFrame:
    """Merge daily sketches into citation counts and distinct URL estimates per day, per week and since `start`."""
    period_starts = F.create_map(
        F.lit("day"), "date", F.lit("week"), week("date"), F.lit("all"), F.lit(start)
    )
    return (
        sketches.select("*", F.explode(period_starts).alias("period", "period_start"))
        .groupBy("market", "platform", "period", "period_start")
        .agg(
            F.sum("citations").alias("citations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("urls"),
        )
    )


def find_heavy_hitter_urls(answers: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for URLs with at least `min_share` of all citations, without shuffling every URL.

    A frequent-items sketch yields a small candidate set that includes every heavy hitter. A second scan counts them.
    """
    cited_urls = explode_urls(answers).select("url")
    max_candidates = math.ceil(2 / min_share)
    # Each scan task sketches its own partition. Merging in two levels limits the number of sketches per task.
    sketches = cited_urls.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(
            f"approx_top_k_accumulate(url, {_TRACKED_PER_CANDIDATE * max_candidates})"
        ).alias("sketch")
    )
    # Spark fails when merging zero sketches. With a constant grouping key, an empty task emits no row instead.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_combine(sketch, {_TRACKED_PER_CANDIDATE * max_candidates})"
        ).alias("sketch")
    )
    # `max_candidates` bounds the size of both the broadcast and the aggregation below.
    candidates = merged.select(
        F.explode(
            F.expr(f"approx_top_k_estimate(sketch, {max_candidates}).item")
        ).alias("candidate")
    )
    joined = cited_urls.join(
        F.broadcast(candidates), F.col("url") == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias("url")).agg(
        F.count("*").alias("citations")
    )
    return (
        counts.agg(
            F.sum("citations").alias("total"),
            F.collect_list(F.struct("url", "citations")).alias("counts"),
        )
        .select("total", F.inline("counts"))
        .filter(F.isnotnull("url") & (F.col("citations") / F.col("total") >= min_share))
        .drop("total")
    )


def estimate_visibility_quantiles(visibility: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of visibility per brand, market and platform."""
    quantiles = F.percentile_approx("visibility", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        visibility.filter(F.isnotnull("visibility"))
        .groupBy(
            "market",
            folded("platform").alias("platform"),
            folded("asset").alias("brand"),
        )
        .agg(
            F.count("*").alias("records"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )
