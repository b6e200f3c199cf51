"""The provider's catalogs: the topics, prompts and brands that each market tracks."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.cells import reads_true
from citescope.functions.literals import create_literal_df
from citescope.functions.text import folded, is_not_blank, join_with_pipes, trimmed
from citescope.plans.joins import join_lookup
from citescope.plans.ordering import add_row_number
from citescope.settings import Markets
from citescope.sources.tables import SCORES

log = logging.getLogger(__name__)


def filter_in_use(entries: DataFrame) -> DataFrame:
    """Return each market's active entries, or its disabled ones if none are active. A null status means active."""
    valid_df = entries.fillna({"status": "active"}).filter(
        F.col("status").isin("active", "disabled")
    )
    status = F.when(F.bool_or(F.col("status") == "active"), "active").otherwise(
        "disabled"
    )
    market_statuses = valid_df.groupBy("market").agg(status.alias("status"))
    return join_lookup(valid_df, market_statuses, ["market", "status"], "left_semi")


def report_missing_markets(
    df: DataFrame, markets: Markets, description: str
) -> list[str]:
    """Return the markets that have no rows in `df`, logging a warning for each."""
    present_slugs = {
        row.market
        for row in df.filter(markets.includes_row())
        .select("market")
        .distinct()
        .collect()
    }
    missing_slugs = [slug for slug in markets.slugs if slug not in present_slugs]
    for slug in missing_slugs:
        log.warning("Market %s has no %s", slug, description)
    return missing_slugs


def get_topics_in_use(topic_catalog: DataFrame) -> DataFrame:
    named_topics = topic_catalog.filter(is_not_blank("name"))
    return (
        filter_in_use(named_topics)
        .select("market", F.col("name").alias("topic"), "status")
        .distinct()
    )


def _concat_names(entries: str) -> Column:
    return join_with_pipes(F.array_remove(f"{entries}.name", "")).alias(entries)


def flatten_prompts(prompt_catalog: DataFrame) -> DataFrame:
    delimited_columns = map(_concat_names, ("tags", "regions", "platforms"))
    return prompt_catalog.select(
        "market", "prompt", F.col("topic.name").alias("topic"), *delimited_columns
    )


def get_prompts_in_use(prompt_catalog: DataFrame, markets: Markets) -> DataFrame:
    """Return each market's snapshot of visibility prompts. Duplicate catalog rows are preserved."""
    visibility_prompts = prompt_catalog.filter(
        markets.includes_row() & (F.col("analysis_type") == "visibility")
    )
    return flatten_prompts(filter_in_use(visibility_prompts))


def tracked_assets(markets: Markets, previous_scores: DataFrame) -> DataFrame:
    """Return the brands tracked for sentiment in each market, numbered by `catalog_order`.

    The provider sometimes returns an empty catalog. Those markets fall back to the brands in `previous_scores`.
    """
    entries = (
        {
            "market": market.slug,
            "asset": name,
            "is_owned": is_owned,
            "catalog_order": order,
        }
        for market in markets
        for order, (name, is_owned) in enumerate(market.catalog, start=1)
    )
    schema = "market string, asset string, is_owned boolean, catalog_order int"
    catalog_assets = create_literal_df(
        previous_scores.sparkSession, entries, schema
    ).withColumns(
        {
            "is_owned": F.col("is_owned") | markets.owns_brand("asset"),
            "source": F.lit("catalog"),
        }
    )
    markets_without_catalog = Markets(
        market for market in markets if not market.catalog
    )
    if not markets_without_catalog.slugs:
        return catalog_assets
    return catalog_assets.unionByName(
        _assets_from_scores(markets_without_catalog, previous_scores)
    )


def _assets_from_scores(markets: Markets, scores: DataFrame) -> DataFrame:
    """Return brands that are owned or have sentiment, in source row order, appending the primary brand if missing."""
    row_order = F.col("seq") if "seq" in scores.columns else F.struct(*SCORES.order)
    has_sentiment = is_not_blank(F.col("positive_sentiment").cast("string")).alias(
        "has_sentiment"
    )
    scored_assets = (
        scores.groupBy("asset", "is_owned", has_sentiment)
        .agg(F.min(row_order).alias("line"))
        .filter(is_not_blank("asset"))
        .withColumn("market", F.explode(F.lit(markets.slugs)))
        .withColumn(
            "is_owned",
            reads_true(F.col("is_owned").cast("string")) | markets.owns_brand("asset"),
        )
        .filter(F.col("is_owned") | F.col("has_sentiment"))
        .select("market", trimmed("asset").alias("asset"), "is_owned", "line")
    )
    primary_assets = create_literal_df(
        scores.sparkSession,
        (
            {"market": m.slug, "asset": m.owned_asset, "is_owned": True}
            for m in markets
            if m.owned_asset
        ),
        "market string, asset string, is_owned boolean",
    )
    deduplicated_df = (
        scored_assets.unionByName(primary_assets, allowMissingColumns=True)
        .groupBy("market", folded("asset").alias("brand"))
        .agg(
            F.min(
                F.struct(
                    F.isnull("line").alias("appended"), "line", "asset", "is_owned"
                )
            ).alias("first")
        )
    )
    return add_row_number(
        deduplicated_df, ["market"], ["first"], "catalog_order"
    ).select(
        "market",
        "first.asset",
        "first.is_owned",
        F.col("catalog_order").cast("int"),
        F.lit("scores").alias("source"),
    )
