"""Brand trends and competitor comparisons, computed from `records.get_latest_visibility` rows.

A *brand* is a case-folded asset name. Its visibility in a slice is the maximum across its spellings, or 0 if it
has no row. Means account for those zeros by dividing by the slice count, so the zeros are never materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.cells import utc_to_reporting_time, week
from citescope.functions.text import folded
from citescope.operators.records import SCORE_KEY, SERIES_KEY, SLICE_KEY
from citescope.operators.selection import round_for_ranking
from citescope.plans.joins import join_lookup
from citescope.plans.ordering import rank_descending
from citescope.plans.staging import stage
from citescope.settings import Markets

_TOPIC_KEY = ["market", "topic"]


def _aggregate_brand_visibility(visibility: DataFrame, brand: Column) -> DataFrame:
    max_visibility = F.max(F.coalesce("visibility", F.lit(0.0)))
    return stage(
        visibility.groupBy(*SLICE_KEY, brand.alias("brand")).agg(
            max_visibility.alias("figure")
        )
    )


def _slice_count() -> Column:
    return F.count_distinct("date", "country", "platform").alias("slices")


def _map_by_date(value_col: str) -> Column:
    """Collect a group's values into a map keyed by date, with at most one entry per day of the scan period."""
    return F.map_from_entries(F.collect_list(F.struct("date", value_col))).alias(
        value_col
    )


def _trailing_sum(map_col: str, days: int) -> Column:
    return sum(
        F.coalesce(F.try_element_at(map_col, F.date_sub("date", offset)), F.lit(0))
        for offset in range(days)
    )


def visibility_trend(visibility: DataFrame) -> DataFrame:
    """Compute each brand's daily and trailing 7-day mean visibility per topic and observed date."""
    brand_visibility = _aggregate_brand_visibility(visibility, folded("asset"))
    slice_counts = (
        brand_visibility.groupBy(*_TOPIC_KEY, "date")
        .agg(_slice_count())
        .groupBy(*_TOPIC_KEY)
        .agg(_map_by_date("slices"))
    )
    brand_totals = (
        brand_visibility.groupBy(*_TOPIC_KEY, "brand", "date")
        .agg(F.sum("figure").alias("totals"))
        .groupBy(*_TOPIC_KEY, "brand")
        .agg(_map_by_date("totals"))
    )
    daily = join_lookup(brand_totals, slice_counts, _TOPIC_KEY, "inner").withColumn(
        "date", F.explode(F.map_keys("slices"))
    )
    return daily.select(
        *_TOPIC_KEY,
        "brand",
        "date",
        (_trailing_sum("totals", 1) / _trailing_sum("slices", 1)).alias("visibility"),
        (_trailing_sum("totals", 7) / _trailing_sum("slices", 7)).alias(
            "visibility_7d"
        ),
        _trailing_sum("slices", 7).alias("slices_7d"),
    )


def rank_movers(visibility: DataFrame) -> DataFrame:
    """Rank brands per topic and week, with the rank change since the previous calendar week."""
    group_cols = [*_TOPIC_KEY, "week"]
    brand_visibility = _aggregate_brand_visibility(
        visibility, folded("asset")
    ).withColumn("week", week("date"))
    totals = brand_visibility.groupBy(*group_cols, "brand").agg(
        F.sum("figure").alias("total")
    )
    means = join_lookup(
        totals,
        brand_visibility.groupBy(*group_cols).agg(_slice_count()),
        group_cols,
        "inner",
    ).select(
        *group_cols, "brand", (F.col("total") / F.col("slices")).alias("visibility")
    )
    ranked = rank_descending(
        means.withColumn("score", round_for_ranking("visibility")),
        group_cols,
        "score",
        "rank",
    )

    window = Window.partitionBy(*_TOPIC_KEY, "brand").orderBy("week")
    previous_rank = F.when(
        F.lag("week").over(window) == F.date_sub("week", 7), F.lag("rank").over(window)
    )
    return ranked.select(
        *group_cols, "brand", "visibility", "rank", previous_rank.alias("previous_rank")
    ).withColumn("places_gained", F.col("previous_rank") - F.col("rank"))


def gap_to_leader(visibility: DataFrame, markets: Markets) -> DataFrame:
    """Compare the mean visibility of the client's brands, treated as one brand, with that of the top competitor."""
    group_cols = ["market", "country", "topic", "platform"]
    competitor = F.when(~markets.owns_brand("asset"), folded("asset"))
    brand_visibility = _aggregate_brand_visibility(
        visibility.filter(markets.includes_row()), competitor
    )
    totals = brand_visibility.groupBy(*group_cols, "brand").agg(
        F.sum("figure").alias("total")
    )
    means = join_lookup(
        totals,
        brand_visibility.groupBy(*group_cols).agg(_slice_count()),
        group_cols,
        "inner",
    ).withColumn("mean", F.col("total") / F.col("slices"))
    top_competitor = F.min(
        F.when(
            F.isnotnull("brand"), F.struct(-round_for_ranking("mean"), "brand", "mean")
        )
    )
    return means.groupBy(*group_cols, "slices").agg(
        F.coalesce(F.max(F.when(F.isnull("brand"), F.col("mean"))), F.lit(0.0)).alias(
            "owned_visibility"
        ),
        top_competitor["brand"].alias("rival"),
        top_competitor["mean"].alias("rival_visibility"),
    )


def detect_anomalies(
    visibility: DataFrame,
    history_days: int = 28,
    min_history: int = 7,
    threshold: float = 3,
) -> DataFrame:
    """Return visibility values at least `threshold` standard deviations from their series' trailing mean."""
    # A series has one row per day, so this window stays small regardless of table size.
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day_number")
        .rangeBetween(-history_days, -1)
    )
    observations = visibility.filter(F.isnotnull("visibility")).withColumn(
        "day_number", F.unix_date("date")
    )
    with_stats = observations.withColumns(
        {
            "history": F.count("*").over(window),
            "baseline": F.avg("visibility").over(window),
            "deviation": F.stddev_samp("visibility").over(window),
        }
    )
    z_score = F.try_divide(F.col("visibility") - F.col("baseline"), "deviation")
    return (
        with_stats.filter(
            (F.col("history") >= min_history) & (F.col("deviation") > 1e-9)
        )
        .select(*SERIES_KEY, "date", "visibility", "baseline", z_score.alias("z"))
        .filter(F.round(F.abs("z"), 6) >= threshold)
    )


def weekly_sentiment(sentiment: DataFrame, visibility: DataFrame) -> DataFrame:
    """Compute each brand's mean sentiment per topic and week, both unweighted and weighted by daily visibility."""
    joined = sentiment.join(
        visibility.select(*SCORE_KEY, "visibility", F.lit(True).alias("hit")),
        SCORE_KEY,
        "left",
    )
    weight = F.when(F.col("visibility") > 0, F.col("visibility"))
    return joined.groupBy(
        *_TOPIC_KEY, folded("asset").alias("brand"), week("date").alias("week")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("hit")).alias("unmatched"),
        F.avg("share").alias("mean_share"),
        (F.sum(weight * F.col("share")) / F.sum(weight)).alias("weighted_share"),
    )


def summarize_revisions(versions: DataFrame) -> DataFrame:
    """Summarize revisions in `records.get_visibility_versions` rows by market and the final version's lag in days."""
    per_key = versions.groupBy(*SCORE_KEY).agg(
        F.count("*").alias("records"),
        F.min_by("visibility", "seq").alias("first"),
        F.max_by("visibility", "seq").alias("final"),
        F.max_by("pulled_at", "seq").alias("pulled_at"),
    )
    first_value = F.col("first")
    final_value = F.col("final")
    lag_days = F.datediff(utc_to_reporting_time("pulled_at").cast("date"), "date")
    return per_key.groupBy("market", lag_days.alias("lag_days")).agg(
        F.count("*").alias("score_keys"),
        F.count_if(F.col("records") > 1).alias("repeated_keys"),
        F.count_if(~first_value.eqNullSafe(final_value)).alias("changed_keys"),
        F.max(
            F.when(first_value != final_value, F.abs(final_value - first_value))
        ).alias("largest_change"),
    )
