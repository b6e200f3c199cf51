"""Filters that decide which stored rows to retain when merging a new export of some markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.text import split_pipe_tokens, trim_or_null
from citescope.operators.authors import citation_join_key
from citescope.plans.joins import join_lookup
from citescope.plans.ordering import add_row_number


def exclude_replaced_countries(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Drop existing fact rows whose country matches a trimmed incoming country. Rows without a country are kept."""
    incoming_countries = (
        incoming_df.select("country")
        .distinct()
        .select(trim_or_null("country").alias("country"))
    )
    return join_lookup(
        existing_df, incoming_countries, ["country"], "left_anti"
    ).select(existing_df.columns)


def exclude_overlapping_prompts(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Drop existing prompts that share a country with any incoming prompt. Prompts without a country are kept."""
    token = F.explode(split_pipe_tokens("regions")).alias("token")
    incoming_countries = incoming_df.select(token).distinct()
    # Many prompts have the same country list, so deduplicate the lists before the join.
    country_lists = existing_df.select("regions").distinct().select("regions", token)
    overlapping_lists = (
        join_lookup(country_lists, incoming_countries, ["token"], "left_semi")
        .select("regions")
        .distinct()
    )
    return join_lookup(existing_df, overlapping_lists, ["regions"], "left_anti").select(
        existing_df.columns
    )


def except_all_by_key(
    existing_df: DataFrame, incoming_df: DataFrame, key: Column
) -> DataFrame:
    """Apply EXCEPT ALL by key: each incoming row removes at most one existing row with the same key."""
    incoming_counts = incoming_df.groupBy(key.alias("_identity")).agg(
        F.count("*").alias("_again")
    )
    numbered_df = add_row_number(
        existing_df.withColumn("_identity", key),
        ["_identity"],
        existing_df.columns,
        "_turn",
    )
    joined_df = join_lookup(numbered_df, incoming_counts, ["_identity"])
    return joined_df.filter(F.col("_turn") > F.coalesce("_again", F.lit(0))).select(
        existing_df.columns
    )


def exclude_refetched_citations(
    existing_df: DataFrame, incoming_df: DataFrame, condition: Column
) -> DataFrame:
    """Drop existing citations that were fetched again, comparing only rows that match `condition` (e.g. undated rows)."""
    return existing_df.filter(~condition).union(
        except_all_by_key(
            existing_df.filter(condition),
            incoming_df.filter(condition),
            F.struct(*citation_join_key()),
        )
    )
