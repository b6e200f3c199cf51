"""Audits for missing or stale data in the fact tables and manually maintained lists, to decide which job to run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.cells import number
from citescope.functions.labels import category_label
from citescope.functions.text import is_not_blank, null_if_empty
from citescope.functions.urls import normalize_host
from citescope.operators import authors
from citescope.operators.citations import CitationRules
from citescope.operators.conform import case_insensitive_key
from citescope.periods import Period
from citescope.plans.joins import join_lookup
from citescope.plans.staging import shared
from citescope.settings import Regions
from citescope.sources.tables import SCORES

_DERIVED_COLUMNS = ["domain", "category", "author"]

# Differences below this tolerance come from export rounding and are ignored.
_ROUNDING_TOLERANCE = 1e-9


def find_date_gaps(stored_days: DataFrame, period: Period) -> DataFrame:
    """Find each market's missing date ranges before its last stored date, given its `watermarks.stored_days`.

    A citation refresh starts at the last stored date, so it never backfills these. A score export covers all dates.
    """
    day_before_period = F.date_sub(F.lit(period.first), 1)
    previous_date = F.coalesce(
        F.lag("date").over(Window.partitionBy("market").orderBy("date")),
        day_before_period,
    )
    return (
        stored_days.filter(period.contains())
        .select(
            "market",
            F.date_add(previous_date, 1).alias("gap_from"),
            F.date_sub("date", 1).alias("gap_through"),
        )
        .withColumn("days", F.datediff("gap_through", "gap_from") + 1)
        .filter(F.col("days") > 0)
    )


def reconcile_citations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count one-to-one citation matches, and unmatched citations on each side, per date and country."""

    def tag_source(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.filter(F.isnotnull("country")).select(
            *authors.citation_join_key(), F.lit(is_stored).alias("old")
        )

    stored_count = F.col("stored")
    incoming_count = F.col("fresh")
    return (
        tag_source(stored, True)
        .unionByName(tag_source(incoming, False))
        .groupBy(*authors.CITATION_KEY)
        .agg(
            F.count_if("old").alias("stored"), F.count_if(~F.col("old")).alias("fresh")
        )
        .groupBy(F.col("date").cast("date"), "country")
        .agg(
            F.sum(F.least(stored_count, incoming_count)).alias("matched"),
            F.sum(stored_count - F.least(stored_count, incoming_count)).alias(
                "only_stored"
            ),
            F.sum(incoming_count - F.least(stored_count, incoming_count)).alias(
                "only_fresh"
            ),
        )
    )


def reconcile_scores(
    stored: DataFrame, latest: DataFrame, selection: DataFrame, regions: Regions
) -> DataFrame:
    """Compare stored scores with the provider's latest visibility, per date and case-folded country.

    Keys are case-insensitive, as in the table. Blank values and keys the provider doesn't report count as a
    visibility of 0. A stored key is `revised` if its value differs, or `unreadable` if it has no numeric value. An
    unstored key is `new` if an export would publish it: its brand is in `selection` and its country has a region.
    """
    stored_visibility = F.when(
        is_not_blank("visibility"), number("visibility")
    ).otherwise(0.0)
    stored_scores = stored.select(
        *case_insensitive_key(SCORES),
        stored_visibility.alias("old"),
        F.lit(True).alias("is_stored"),
    )
    with_selection = join_lookup(
        latest, selection.select("market", "asset", "pick_order"), ["market", "asset"]
    )
    is_published = (
        F.isnotnull("pick_order") & regions.of_country("country").isNotNull()
    ).alias("is_published")
    latest_scores = with_selection.select(
        *case_insensitive_key(SCORES),
        F.coalesce("visibility", F.lit(0.0)).alias("new"),
        is_published,
    )
    abs_diff = F.abs(F.coalesce("new", F.lit(0.0)) - F.col("old"))
    is_missing = F.isnull("is_stored")
    return (
        stored_scores.unionByName(latest_scores, allowMissingColumns=True)
        .groupBy(*SCORES.key)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("old", "new", "is_stored", "is_published")
            )
        )
        .groupBy("date", "country")
        .agg(
            F.count("is_stored").alias("stored_keys"),
            F.count_if(abs_diff > _ROUNDING_TOLERANCE).alias("revised_keys"),
            (F.count("is_stored") - F.count("old")).alias("unreadable_keys"),
            F.count_if(is_missing & F.col("is_published")).alias("new_keys"),
            F.count_if(is_missing & ~F.col("is_published")).alias("unpublished_keys"),
            F.max(F.when(abs_diff > _ROUNDING_TOLERANCE, abs_diff)).alias(
                "largest_change"
            ),
        )
    )


def count_enrichment_changes(
    stored: DataFrame, rules: CitationRules, resolved_authors: DataFrame
) -> DataFrame:
    """Count values in `geography.join_markets` rows that enrichment would fill or change, per market and derived column."""
    stored_cols = {f"stored_{name}": null_if_empty(name) for name in _DERIVED_COLUMNS}
    derived = rules.from_stored(stored.withColumns(stored_cols), *stored_cols)
    value_counts = shared(
        derived.groupBy(
            "market", *authors.LOOKUP_KEY, *_DERIVED_COLUMNS, *stored_cols
        ).count()
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(stored_name).alias("old"),
            F.col(name).alias("new"),
        )
        for name, stored_name in zip(_DERIVED_COLUMNS, stored_cols)
    )
    old_value = F.col("old")
    new_value = F.col("new")
    row_count = F.col("count")
    return (
        authors.join_authors(value_counts, resolved_authors)
        .select("market", row_count, F.inline(F.array(*comparisons)))
        .groupBy("market", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(
                F.when(old_value.isNull() & new_value.isNotNull(), row_count).otherwise(
                    0
                )
            ).alias("filled"),
            F.sum(
                F.when(
                    old_value.isNotNull() & ~old_value.eqNullSafe(new_value), row_count
                ).otherwise(0)
            ).alias("changed"),
        )
    )


def domain_list_usage(labels: DataFrame, citations: DataFrame) -> DataFrame:
    """Count each labelled domain's citations, and those where its label overrides the provider's category."""
    citation_counts = citations.groupBy(
        "market", normalize_host("domain").alias("domain"), "source_category"
    ).agg(F.count("*").alias("rows"), F.max("date").alias("last_day"))
    is_overridden = category_label("source_category") != F.col("label")
    return (
        labels.filter(F.isnotnull("label"))
        .join(citation_counts, ["market", "domain"], "left")
        .groupBy("market", "domain", "label")
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("citations"),
            F.sum(F.when(is_overridden, F.col("rows")).otherwise(0)).alias(
                "overridden"
            ),
            F.max("last_day").alias("last_day"),
        )
    )
