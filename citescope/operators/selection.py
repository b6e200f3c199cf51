"""Rank and select the brands that each market reports on."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.literals import create_literal_df
from citescope.functions.text import folded, is_true
from citescope.operators.catalogs import get_topics_in_use, tracked_assets
from citescope.operators.records import (
    METRIC_COLUMNS,
    get_latest_sentiment,
    get_latest_visibility,
    estimate_slice_tasks,
)
from citescope.periods import Period
from citescope.plans.buckets import write_buckets
from citescope.plans.concurrency import run_concurrently
from citescope.plans.joins import broadcast_if_small
from citescope.plans.ordering import add_row_number, top_n_per_group
from citescope.plans.staging import is_small, create_scratch_folder
from citescope.settings import Markets
from citescope.sources.inputs import Inputs

TOP_BRANDS = 20

# Reasons for selecting a brand, in priority order.
_REASONS = ["metric", "sentiment", "primary", "alias"]


def round_for_ranking(column: str) -> Column:
    """Round a mean so that floating-point summation order can't affect a ranking."""
    return F.round(column, 9)


def top_by_metric(
    visibility: DataFrame, topics: DataFrame, period: Period, top_n: int = TOP_BRANDS
) -> DataFrame:
    """Return each topic's top brands by the mean of each metric. For average position, lower is better."""
    means = (
        visibility.filter(period.contains())
        .groupBy("market", "topic", "asset")
        .agg(*(F.avg(name).alias(name) for name in METRIC_COLUMNS))
        .unpivot(["market", "topic", "asset"], METRIC_COLUMNS, "metric", "value")
        .filter(F.isnotnull("value"))
    )
    direction = F.when(F.col("metric") == "average_position", 1).otherwise(-1)
    top_brands = top_n_per_group(
        means,
        ["market", "topic", "metric"],
        [round_for_ranking("value") * direction, "asset"],
        top_n,
    )
    # After the top-N limit, topics have similar row counts, so no topic can skew this join.
    filtered_df = top_brands.join(topics, ["market", "topic"], "left_semi")
    return filtered_df.select("market", "topic", "metric", "rank", "asset", "value")


def filter_tracked_sentiment(
    sentiment: DataFrame, topics: DataFrame, tracked_brands: DataFrame
) -> DataFrame:
    """Filter sentiment to tracked brands and topics in use, and add each brand's `catalog_order`.

    Adaptive query execution handles skewed topics and brands; detecting them up front would recompute the sentiment.
    """
    filtered_df = sentiment.join(
        broadcast_if_small(topics.select("market", "topic")),
        ["market", "topic"],
        "left_semi",
    )
    return filtered_df.join(
        broadcast_if_small(tracked_brands.select("market", "asset", "catalog_order")),
        ["market", "asset"],
    )


def top_by_sentiment(
    sentiment: DataFrame, period: Period, top_n: int = TOP_BRANDS
) -> DataFrame:
    """Return each topic's top brands by mean share from `filter_tracked_sentiment`, breaking ties by catalog order."""
    means = (
        sentiment.filter(period.contains())
        .groupBy("market", "topic", "asset", "catalog_order")
        .agg(F.avg("share").alias("share"))
    )
    top_brands = top_n_per_group(
        means,
        ["market", "topic"],
        [round_for_ranking("share").desc(), "catalog_order"],
        top_n,
    )
    return top_brands.select("market", "topic", "rank", "asset", "share")


@dataclass(frozen=True)
class BrandEvidence:
    """Inputs to brand selection: latest visibility, tracked brands' sentiment, topics in use and tracked assets.

    If `buckets` is set, `visibility` is bucketed by slice into that many buckets.
    """

    visibility: DataFrame
    sentiment: DataFrame
    topics: DataFrame
    tracked: DataFrame
    buckets: int | None = None

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        markets: Markets,
        period: Period,
        fallback_scores: DataFrame | None = None,
        materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
        bucket_by_slice: bool = False,
    ) -> "BrandEvidence":
        """Build the evidence, using `fallback_scores` (by default the stored scores) if a brand catalog is empty.

        Pass `stage` as `materialize` if the evidence is read more than once. With `bucket_by_slice`, a large
        visibility report is bucketed by slice, so that merging its metrics avoids a second shuffle.
        """
        scores = (
            inputs.scan("stored_scores") if fallback_scores is None else fallback_scores
        )
        records = inputs.visibility_records.filter(markets.includes_row())
        num_buckets = (
            estimate_slice_tasks(records)
            if bucket_by_slice and not is_small(records)
            else None
        )

        def load_visibility() -> DataFrame:
            latest_df = get_latest_visibility(records, period, num_buckets)
            return (
                write_buckets(
                    latest_df,
                    "_slice",
                    num_buckets,
                    create_scratch_folder(inputs.spark),
                )
                if num_buckets
                else materialize(latest_df)
            )

        def load_sentiment_and_catalogs() -> tuple[DataFrame, ...]:
            catalog_loaders = [
                lambda: materialize(get_topics_in_use(inputs.topic_catalog)),
                lambda: materialize(tracked_assets(markets, scores)),
            ]
            topics, tracked_brands = run_concurrently(inputs.spark, catalog_loaders)
            sentiment = get_latest_sentiment(
                inputs.sentiment_records.filter(markets.includes_row()), period
            )
            return (
                materialize(
                    filter_tracked_sentiment(sentiment, topics, tracked_brands)
                ),
                topics,
                tracked_brands,
            )

        visibility, sentiment_and_catalogs = run_concurrently(
            inputs.spark, [load_visibility, load_sentiment_and_catalogs]
        )
        return cls(visibility, *sentiment_and_catalogs, num_buckets)


def select_brands(
    evidence: BrandEvidence, markets: Markets, period: Period, top_n: int = TOP_BRANDS
) -> DataFrame:
    """Select the union of the period's top-N lists, then the owned brand and its aliases with positive visibility.

    Returns one row per market and exact name, numbered by `pick_order`. An owned name is added only if none of
    its spelling variants is ranked, and uses the catalog's spelling if there is one.
    """
    brands = _aggregate_brand_evidence(evidence, markets, period, top_n)

    brand_window = Window.partitionBy("market", folded("asset"))
    candidates = brands.withColumns(
        {
            "brand_ranked": F.count("ranked").over(brand_window) > 0,
            "brand_seen": F.bool_or("seen").over(brand_window),
            "brand_pick": F.min("configured").over(brand_window),
            "preferred": F.coalesce(
                F.max_by("asset", "catalog_order").over(brand_window),
                F.min_by("asset", "configured").over(brand_window),
            ),
        }
    )
    is_primary = F.col("brand_pick.reason") == _REASONS.index("primary")
    should_add = (
        ~F.col("brand_ranked")
        & (F.col("asset") == F.col("preferred"))
        & (is_primary | F.col("brand_seen"))
    )
    selected_brands = candidates.select(
        "market",
        "asset",
        F.coalesce("ranked", F.when(should_add, F.col("brand_pick"))).alias("pick"),
        (is_true("is_owned") | markets.owns_brand("asset")).alias("is_owned"),
    ).filter(F.isnotnull("pick"))

    return add_row_number(selected_brands, ["market"], ["pick"], "pick_order").select(
        "market",
        "asset",
        F.col("pick_order").cast("int"),
        F.get(F.lit(_REASONS), F.col("pick.reason")).alias("reason"),
        "is_owned",
    )


def _selection_sort_key(
    reason: Column, rank_column: str, topic: Column, metric: Column
) -> Column:
    """Build a struct that sorts selected brands by reason, topic, metric and rank."""
    return F.struct(
        (F.array_position(F.lit(_REASONS), reason) - 1).cast("int").alias("reason"),
        topic.alias("topic"),
        F.array_position(F.lit(METRIC_COLUMNS), metric).alias("metric"),
        F.col(rank_column).alias("rank"),
    )


def _aggregate_brand_evidence(
    evidence: BrandEvidence, markets: Markets, period: Period, top_n: int
) -> DataFrame:
    """Aggregate all selection signals into one row per market and exact brand name."""
    topic, empty_string = F.col("topic"), F.lit("")
    metric_ranks = top_by_metric(evidence.visibility, evidence.topics, period, top_n)
    sentiment_ranks = top_by_sentiment(evidence.sentiment, period, top_n)
    owned_names = create_literal_df(
        evidence.topics.sparkSession,
        (
            {
                "market": market.slug,
                "asset": name,
                "place": i,
                "reason": "primary" if name == market.owned_asset else "alias",
            }
            for market in markets
            for i, name in enumerate(market.owned_names.values())
        ),
        "market string, asset string, place int, reason string",
    )

    signals = evidence.visibility.groupBy("market", "asset").agg(
        F.bool_or("is_owned").alias("is_owned"),
        F.bool_or(F.col("visibility") > 0).alias("seen"),
    )
    for source_df in (
        evidence.tracked.select("market", "asset", "is_owned", "catalog_order"),
        metric_ranks.select(
            "market",
            "asset",
            _selection_sort_key(F.lit("metric"), "rank", topic, F.col("metric")).alias(
                "ranked"
            ),
        ),
        sentiment_ranks.select(
            "market",
            "asset",
            _selection_sort_key(F.lit("sentiment"), "rank", topic, empty_string).alias(
                "ranked"
            ),
        ),
        owned_names.select(
            "market",
            "asset",
            _selection_sort_key(
                F.col("reason"), "place", empty_string, empty_string
            ).alias("configured"),
        ),
    ):
        signals = signals.unionByName(source_df, allowMissingColumns=True)
    return (
        signals.filter(markets.includes_row())
        .groupBy("market", "asset")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("ranked", "configured", "catalog_order")
            ),
            *(F.bool_or(name).alias(name) for name in ("is_owned", "seen")),
        )
    )
