"""Resolve the country, region and market of stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.text import is_not_blank, trim_or_null
from citescope.operators.days import with_day
from citescope.plans.staging import with_pushdown_barrier
from citescope.settings import Markets, Regions


def with_geography(df: DataFrame, regions: Regions) -> DataFrame:
    """Resolve `country` and `region` for rows in either the current or the legacy schema.

    Legacy rows store their country in the `region` column. A row with both values keeps its region, even if it
    conflicts with the country-to-region mapping. Countries are trimmed but otherwise unchanged.
    """
    if "country" not in df.columns:
        df = df.withColumn("country", F.lit(None).cast("string"))
    region_label = F.col("_label")
    labelled_df = df.withColumns(
        {"_label": regions.label("region"), "_states_country": is_not_blank("country")}
    )
    country = F.coalesce(
        trim_or_null("country"), F.when(region_label.isNull(), trim_or_null("region"))
    )
    region = F.coalesce(
        F.when(F.col("_states_country"), region_label), regions.of_country("country")
    )
    resolved_df = with_pushdown_barrier(
        with_pushdown_barrier(labelled_df, "country", country), "region", region
    )
    return resolved_df.drop("_label", "_states_country")


def is_unmapped() -> Column:
    """Return whether a resolved row has a country but no region."""
    return F.isnotnull("country") & F.isnull("region")


def filter_mapped_rows(df: DataFrame, regions: Regions) -> DataFrame:
    return with_geography(df, regions).filter(~is_unmapped())


def join_markets(df: DataFrame, markets: Markets, regions: Regions) -> DataFrame:
    """Return stored rows whose country maps to a market, with that `market`, a parsed date and resolved geography."""
    with_market_df = with_geography(df, regions).withColumn(
        "market", markets.of_country("country")
    )
    return with_day(with_market_df.filter(F.isnotnull("market")))
