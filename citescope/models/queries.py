"""Named queries for the models. Predictive models train on earlier dates and log metrics on later, held-out dates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions.text import folded, is_true
from citescope.models import categories, forecast, mentions, recommendations, segments
from citescope.operators.answers import (
    explode_sites,
    flatten,
    filter_visibility_answers,
    clean_name_columns,
)
from citescope.operators.records import get_latest_visibility
from citescope.periods import SNAPSHOT, Calendar
from citescope.plans.staging import create_scratch_folder, stage
from citescope.sources.datasets import Dataset
from citescope.sources.inputs import Folder, Inputs
from citescope.sources.storage import Location

log = logging.getLogger(__name__)


def citation_category_model(
    spark: SparkSession,
    folder: Folder,
    calendar: Calendar = SNAPSHOT,
    save_to: str | None = None,
) -> DataFrame:
    """Predict a category from the URL of each citation in the last 30 days. The model is saved to `save_to`."""
    citations = flatten(
        filter_visibility_answers(Inputs.of(spark, folder).answers, calendar.scan)
    )
    examples = stage(categories.build_examples(citations))
    is_holdout = calendar.lookback.contains()
    model = Dataset(Location(spark, save_to or create_scratch_folder(spark)))
    model.replace(categories.train(examples.filter(~is_holdout)))

    predictions = categories.predict(model.read(), examples.filter(is_holdout))
    predictions = stage(
        predictions.select("seq", "place", "label", "predicted", "confidence")
    )
    log.info(
        "Category accuracy on the held-out days: %s",
        categories.compute_accuracy(predictions),
    )
    return predictions


def owned_mention_model(
    spark: SparkSession,
    folder: Folder,
    calendar: Calendar = SNAPSHOT,
    save_to: str | None = None,
) -> DataFrame:
    """Predict the probability that each answer in the last 30 days mentions the client.

    The model is saved to `save_to`, which must not already exist.
    """
    inputs = Inputs.of(spark, folder)
    is_holdout = calendar.lookback.contains()
    examples = stage(
        mentions.examples(
            filter_visibility_answers(inputs.answers, calendar.scan), inputs.markets
        )
    )
    model = mentions.train(examples.filter(~is_holdout))
    model.save(str(save_to or create_scratch_folder(spark)))

    predictions = mentions.predict(model, examples.filter(is_holdout))
    log.info(
        "Area under the ROC curve on the held-out days: %.3f",
        mentions.area_under_roc(predictions),
    )
    return predictions


def visibility_forecast(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return each brand's out-of-sample daily visibility forecast and actuals for the last complete week."""
    series = stage(
        forecast.build_series(
            get_latest_visibility(
                Inputs.of(spark, folder).visibility_records, calendar.scan
            )
        )
    )
    cutoff = calendar.yesterday - forecast.HORIZON
    forecasts = forecast.forecast(
        series, cutoff, forecast.choose_half_life(series, cutoff)
    )
    log.info(
        "Mean absolute error: %s, against %s for repeating the last figure",
        *forecast.compute_mean_absolute_errors(forecasts)
    )
    return forecasts.drop("last")


def prompt_competitor_segments(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Cluster prompts into eight competitor segments based on the top brands that their answers mention."""
    answers = filter_visibility_answers(Inputs.of(spark, folder).answers, calendar.scan)
    return segments.segment(
        segments.build_prompt_profiles(answers, segments.get_top_brands(answers))
    ).drop("profile")


def topic_source_recommendations(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Recommend ten uncited sites per topic as of 30 days ago, and flag those that the topic has cited since."""
    answers = filter_visibility_answers(Inputs.of(spark, folder).answers, calendar.scan)
    is_holdout = calendar.lookback.contains()
    topic_sites = stage(
        explode_sites(clean_name_columns(answers, folded, "topic"))
        .groupBy("topic", "site")
        .agg(
            F.count_if(~is_holdout).alias("citations"),
            F.bool_or(is_holdout).alias("cited_later"),
        )
    )
    recommended_df = recommendations.recommend(
        topic_sites.filter(F.col("citations") > 0).drop("cited_later")
    )
    eval_df = recommended_df.join(topic_sites, ["topic", "site"], "left")
    eval_df = stage(
        eval_df.select(
            "topic", "site", "rank", is_true("cited_later").alias("cited_later")
        )
    )
    log.info(
        "Hit rate on the held-out days: %s",
        eval_df.agg(F.avg(F.col("cited_later").cast("int"))).first()[0],
    )
    return eval_df
