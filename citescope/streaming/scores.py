"""Incrementally update the score tables from streams of records and answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.text import folded
from citescope.operators.answers import (
    filter_visibility_answers,
    clean_name_columns,
    with_ownership,
)
from citescope.operators.records import (
    METRIC_COLUMNS,
    SCORE_KEY,
    get_sentiment_versions,
    get_visibility_versions,
)
from citescope.periods import Period
from citescope.settings import Markets
from citescope.sources.datasets import Dataset
from citescope.streaming.drops import (
    process_available_batches,
    process_complete_days,
    upsert_batch,
)

_WINDOW_DAYS = 7
_WINDOW_STATE_PARTITIONS = 4


def upsert_visibility(records: DataFrame, period: Period, table: Dataset) -> None:
    """Upsert the metrics with the highest `seq` for each score key, regardless of arrival order."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_metrics = (F.max_by(name, "seq").alias(name) for name in METRIC_COLUMNS)
        return df.groupBy(*SCORE_KEY).agg(F.max("seq").alias("seq"), *latest_metrics)

    versions = get_visibility_versions(records, period.onward()).select(
        *SCORE_KEY, "seq", *METRIC_COLUMNS
    )
    process_complete_days(
        versions,
        period,
        table,
        lambda batch_df, _: upsert_batch(table, batch_df, get_latest_records),
    )


def attach_sentiment(
    visibility: DataFrame, sentiment: DataFrame, period: Period, table: Dataset
) -> None:
    """Upsert the latest visibility and the latest sentiment into one row per score key.

    A stream-stream join cannot retract a row when either side is revised, so each stream updates its own columns
    of one table. Sentiment that arrives first is stored, but `read_scores_with_sentiment` filters it out.
    """
    seq_columns = {
        "visibility": "visibility_seq",
        "positive_sentiment": "sentiment_seq",
    }

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_metrics = (
            F.max_by(metric, seq).alias(metric) for metric, seq in seq_columns.items()
        )
        return df.groupBy(*SCORE_KEY).agg(
            *latest_metrics, *(F.max(seq).alias(seq) for seq in seq_columns.values())
        )

    seq = F.col("seq")
    open_ended_period = period.onward()
    visibility_updates = get_visibility_versions(visibility, open_ended_period).select(
        *SCORE_KEY, "visibility", seq.alias("visibility_seq")
    )
    sentiment_updates = get_sentiment_versions(sentiment, open_ended_period).select(
        *SCORE_KEY,
        F.col("share").alias("positive_sentiment"),
        seq.alias("sentiment_seq")
    )
    updates = visibility_updates.unionByName(
        sentiment_updates, allowMissingColumns=True
    )
    process_complete_days(
        updates,
        period,
        table,
        lambda batch_df, _: upsert_batch(table, batch_df, get_latest_records),
    )


def read_scores_with_sentiment(table: Dataset) -> DataFrame:
    """Return the scores that have a visibility record, with null sentiment where it is missing."""
    return (
        table.read()
        .filter(F.isnotnull("visibility_seq"))
        .select(*SCORE_KEY, "visibility", "positive_sentiment")
    )


def track_owned_mentions(
    answers: DataFrame, markets: Markets, period: Period, table: Dataset
) -> None:
    """Maintain the client's mention rate per market and platform over sliding seven-day windows.

    The state is two counts per market, platform and day regardless of answer volume, so it is never evicted.
    Days after the period are counted too, but are excluded from the windows until they are complete.
    """
    ownership_df = with_ownership(
        clean_name_columns(
            filter_visibility_answers(answers, period.onward()), folded, "platform"
        ),
        markets,
    )
    daily_counts = ownership_df.groupBy("market", "platform", "date").agg(
        F.count("*").alias("answers"), F.count_if("owned").alias("owned_answers")
    )
    daily_table = Dataset(table.location / "days")
    coverage_notes = {"through": str(period.last)}

    def write_batch(batch_df: DataFrame, _: str) -> None:
        daily_table.replace(batch_df)
        table.replace(
            _window_rates(daily_table.read().filter(period.contains())), coverage_notes
        )

    process_available_batches(
        daily_counts, table, write_batch, "complete", _WINDOW_STATE_PARTITIONS
    )
    if daily_table.exists() and table.version().notes != coverage_notes:
        table.replace(
            _window_rates(daily_table.read().filter(period.contains())), coverage_notes
        )


def _window_rates(daily_counts: DataFrame) -> DataFrame:
    # Build the windows from dates, because `window()` would shift them with the session's time zone.
    window_starts = F.sequence(F.date_sub("date", _WINDOW_DAYS - 1), "date")
    return (
        daily_counts.withColumn("window_start", F.explode(window_starts))
        .groupBy("market", "platform", "window_start")
        .agg(*(F.sum(name).alias(name) for name in ("answers", "owned_answers")))
        .withColumn("owned_rate", F.col("owned_answers") / F.col("answers"))
    )
