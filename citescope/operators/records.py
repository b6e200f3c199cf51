"""Flatten and deduplicate the provider's daily visibility and sentiment reports, which include revised records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.cells import finite_or_null
from citescope.functions.text import folded, is_not_blank, is_true
from citescope.operators.days import dated_in
from citescope.periods import Period
from citescope.plans.staging import estimate_tasks_for_rows

# A slice is one market, date, country, topic and platform; a score is one brand's metrics in a slice.
SLICE_KEY = ["market", "date", "country", "topic", "platform"]
SCORE_KEY = [*SLICE_KEY, "asset"]
SERIES_KEY = [name for name in SCORE_KEY if name != "date"]
METRIC_COLUMNS = ["visibility", "share_of_voice", "average_position"]

# Estimated memory per row during a merge, when several sorts and a hash table hold the row at once.
_MERGED_ROW_BYTES = 768


def slice_hash() -> Column:
    return F.xxhash64(
        "market", "date", folded("country"), folded("topic"), folded("platform")
    )


def repartition_by_slice(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by the hash of the normalized slice key, and add that hash as `_slice`.

    Hashes don't compress, so the hash is recomputed after the shuffle instead of being shuffled with the rows.
    """
    return df.repartition(num_partitions, slice_hash()).withColumn(
        "_slice", slice_hash()
    )


def estimate_slice_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to merge the rows in memory after `repartition_by_slice`."""
    return estimate_tasks_for_rows(df, df.count(), _MERGED_ROW_BYTES)


def _filter_complete_keys(df: DataFrame, period: Period) -> DataFrame:
    has_complete_key = (
        is_not_blank("country")
        & is_not_blank("topic")
        & is_not_blank("platform")
        & is_not_blank("asset")
    )
    return dated_in(df, period).filter(has_complete_key)


def get_visibility_versions(records: DataFrame, period: Period) -> DataFrame:
    """Return all visibility records in the period that have a complete key, including superseded versions."""
    flattened_df = records.select(
        "market",
        "date",
        F.col("region.name").alias("country"),
        F.col("topic.name").alias("topic"),
        F.col("model.name").alias("platform"),
        F.col("asset.name").alias("asset"),
        is_true("asset.owned").alias("is_owned"),
        "seq",
        finite_or_null("visibility_score").alias("visibility"),
        finite_or_null("share_of_voice").alias("share_of_voice"),
        finite_or_null("average_position").alias("average_position"),
        "pulled_at",
    )
    return _filter_complete_keys(flattened_df, period)


def get_latest_visibility(
    records: DataFrame, period: Period, num_partitions: int | None = None
) -> DataFrame:
    """Return the latest metrics for each key. `is_owned` is true if it is true in any of the key's records.

    If `num_partitions` is given, the same shuffle also partitions the result by slice (see `repartition_by_slice`).
    """
    versions = get_visibility_versions(records, period)
    grouped = (
        repartition_by_slice(versions, num_partitions).groupBy("_slice", *SCORE_KEY)
        if num_partitions
        else versions.groupBy(*SCORE_KEY)
    )
    return grouped.agg(
        F.bool_or("is_owned").alias("is_owned"),
        *(F.max_by(name, "seq").alias(name) for name in METRIC_COLUMNS)
    )


def get_sentiment_versions(records: DataFrame, period: Period) -> DataFrame:
    """Return all valid sentiment records in the period as a `share`. Values above 1 are treated as percentages."""
    sentiment = F.col("positive_sentiment")
    flattened_df = records.filter(finite_or_null(sentiment) >= 0).select(
        "market",
        "date",
        F.col("region.name").alias("country"),
        "topic",
        F.col("model.name").alias("platform"),
        "asset",
        "seq",
        F.when(sentiment > 1, sentiment / 100).otherwise(sentiment).alias("share"),
    )
    return _filter_complete_keys(flattened_df, period)


def get_latest_sentiment(records: DataFrame, period: Period) -> DataFrame:
    """Return the latest valid share for each key, so an invalid revision never overwrites a valid value."""
    return (
        get_sentiment_versions(records, period)
        .groupBy(*SCORE_KEY)
        .agg(F.max_by("share", "seq").alias("share"))
    )
