"""Citation counts and trends by domain, page and author."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions import urls
from citescope.functions.cells import week
from citescope.functions.labels import OWNED
from citescope.functions.social import SocialSites
from citescope.functions.text import (
    ColumnOrName,
    folded,
    normalize_or_null,
    is_not_blank,
    trimmed,
)
from citescope.operators import authors
from citescope.operators.answers import explode_urls, clean_name_columns
from citescope.operators.categories import categorise_citations
from citescope.plans.ordering import top_n_per_group
from citescope.plans.staging import with_pushdown_barrier, shared, stage
from citescope.sources.inputs import Inputs

TOP_COUNT = 20


def rollup(citations: DataFrame) -> DataFrame:
    """Count citations by region, country and platform (`level` 3), with subtotals and a grand total (`level` 0)."""
    rollup_cols = ["region", "country", "platform"]
    per_url = citations.groupBy(
        "region",
        *(normalize_or_null(name).alias(name) for name in ("country", "platform")),
        "url"
    ).agg(
        F.count("*").alias("citations"),
        F.count_if(is_not_blank("author")).alias("with_author"),
    )
    totals = per_url.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("citations").alias("citations"),
        F.count_distinct(F.when(is_not_blank("url"), F.col("url"))).alias("urls"),
        F.sum("with_author").alias("with_author"),
    )
    return totals.select("level", *rollup_cols, "citations", "urls", "with_author")


def top_domains(citations: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the most cited domains per market and topic, with their share of its citations that have a domain."""
    topic_key = ["market", "topic"]
    domain_counts = stage(
        clean_name_columns(citations.filter(F.isnotnull("domain")), trimmed, "topic")
        .groupBy(*topic_key, "domain")
        .agg(F.count("*").alias("citations"), F.count_distinct("seq").alias("answers"))
    )
    totals = domain_counts.groupBy(*topic_key).agg(F.sum("citations").alias("total"))
    ranked = top_n_per_group(
        domain_counts, topic_key, [F.desc("citations"), "domain"], limit
    ).join(totals, topic_key)
    share = (F.col("citations") / F.col("total")).alias("share")
    return ranked.select(*topic_key, "rank", "domain", "citations", "answers", share)


def owned_pages(citations: DataFrame, inputs: Inputs) -> DataFrame:
    """Aggregate citations per client-owned page, ignoring URL scheme, query, fragment and extra slashes."""
    owned = categorise_citations(citations, inputs).filter(
        (F.col("category") == OWNED) & is_not_blank("url")
    )
    pages = with_pushdown_barrier(owned, "site", urls.site("hostname", "url")).filter(
        F.isnotnull("site")
    )
    page_path = F.concat(
        F.lit("/"), F.array_join(urls.extract_path_segments("url"), "/")
    )
    return pages.groupBy("market", "site", page_path.alias("page_path")).agg(
        F.count("*").alias("citations"),
        F.count_distinct("seq").alias("answers"),
        F.count_distinct(normalize_or_null("prompt")).alias("prompts"),
        F.count_distinct(normalize_or_null("platform")).alias("platforms"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def _count_categorised_citations(
    citations: DataFrame, inputs: Inputs, *group_cols: ColumnOrName
) -> DataFrame:
    """Pre-aggregate citation counts into `rows`, so each host and category key is categorised and joined only once."""
    counts = citations.groupBy(
        "market", "hostname", "source_category", *group_cols
    ).agg(F.count("*").alias("rows"))
    return categorise_citations(counts, inputs)


def category_mix(citations: DataFrame, inputs: Inputs) -> DataFrame:
    """Count weekly citations per platform and category, and how many were categorised by the client's rules."""
    override_count = F.when(F.col("decided_by") != "provider", F.col("rows")).otherwise(
        0
    )
    per_category = (
        _count_categorised_citations(
            citations, inputs, week("date").alias("week"), "platform"
        )
        .groupBy(
            "market",
            "week",
            normalize_or_null("platform").alias("platform"),
            "category",
        )
        .agg(
            F.sum("rows").alias("citations"), F.sum(override_count).alias("overridden")
        )
    )
    window = Window.partitionBy("market", "week", "platform")
    return per_category.withColumn(
        "share", F.col("citations") / F.sum("citations").over(window)
    )


def unlisted_domains(citations: DataFrame, inputs: Inputs) -> DataFrame:
    """Return domains categorised by the provider, with their most frequent category and its agreement rate."""
    per_category = (
        _count_categorised_citations(citations, inputs)
        .filter((F.col("decided_by") == "provider") & F.isnotnull("domain"))
        .groupBy("market", "domain", "category")
        .agg(F.sum("rows").alias("rows"))
    )
    labelled_count = F.when(F.isnotnull("category"), F.col("rows")).otherwise(0)
    return per_category.groupBy("market", "domain").agg(
        F.sum("rows").alias("citations"),
        F.sum(F.col("rows") - labelled_count).alias("uncategorized"),
        F.count("category").alias("categories"),
        F.min(F.struct(-labelled_count, "category"))["category"].alias(
            "usual_category"
        ),
        F.try_divide(F.max(labelled_count), F.sum(labelled_count)).alias("agreement"),
    )


def top_authors(
    citations: DataFrame,
    resolved_authors: DataFrame,
    sites: SocialSites,
    limit: int = TOP_COUNT,
) -> DataFrame:
    """Return the most cited authors per market and site family, using the lookup results in `resolved_authors`."""
    per_url = citations.groupBy("market", "url", "hostname").agg(
        F.count("*").alias("rows")
    )
    social_pages = authors.with_known_author(per_url, sites).filter(
        F.isnotnull("author") | F.isnotnull("lookup_key")
    )
    author_counts = (
        authors.join_authors(shared(social_pages), resolved_authors)
        .filter(F.isnotnull("author"))
        .groupBy(
            "market", F.col("kind").alias("family"), folded("author").alias("author")
        )
        .agg(F.sum("rows").alias("citations"), F.count_distinct("url").alias("urls"))
    )
    ranked = top_n_per_group(
        author_counts, ["market", "family"], [F.desc("citations"), "author"], limit
    )
    return ranked.select("market", "family", "rank", "author", "citations", "urls")


def weekly_churn(answers: DataFrame, last_day: date) -> DataFrame:
    """Count new, retained, returning and churned URLs per topic and week, through the week of `last_day`."""
    topic_key = ["market", "topic"]
    current_week = F.col("week")
    grouped_by_url = explode_urls(
        clean_name_columns(answers, trimmed, "topic")
    ).groupBy(*topic_key, "url")
    # The array size is bounded by the scan period. A URL counts in each week it is cited and in the following week.
    url_weeks = grouped_by_url.agg(F.collect_set(week("date")).alias("weeks"))
    report_weeks = F.array_union(
        "weeks", F.transform("weeks", lambda week_start: F.date_add(week_start, 7))
    )

    in_current_week = F.array_contains("weeks", current_week)
    in_previous_week = F.array_contains("weeks", F.date_sub(current_week, 7))
    is_first_week = current_week == F.array_min("weeks")
    return (
        url_weeks.withColumn("week", F.explode(report_weeks))
        .filter(current_week <= F.lit(last_day))
        .groupBy(*topic_key, "week")
        .agg(
            F.count_if(is_first_week).alias("new_urls"),
            F.count_if(in_current_week & in_previous_week).alias("kept_urls"),
            F.count_if(in_current_week & ~in_previous_week & ~is_first_week).alias(
                "returning_urls"
            ),
            F.count_if(~in_current_week).alias("lost_urls"),
        )
    )


def streaks(answers: DataFrame) -> DataFrame:
    """Count each URL's cited days and consecutive-day streaks, and find its longest streak (earliest on ties)."""
    # The array size is bounded by the scan period.
    url_dates = (
        explode_urls(answers)
        .groupBy("market", "url")
        .agg(F.sort_array(F.collect_set("date")).alias("cited"))
    )
    start_dates = F.array_except(
        "cited", F.transform("cited", lambda day: F.date_add(day, 1))
    )
    end_dates = F.array_except(
        "cited", F.transform("cited", lambda day: F.date_sub(day, 1))
    )
    url_streaks = url_dates.withColumn("starts", start_dates).withColumn(
        "lengths",
        F.zip_with("starts", end_dates, lambda start, end: F.datediff(end, start) + 1),
    )
    max_length = F.array_max("lengths")
    return url_streaks.select(
        "market",
        "url",
        F.size("cited").cast("bigint").alias("days"),
        F.array_min("cited").alias("first_day"),
        F.array_max("cited").alias("last_day"),
        F.size("starts").cast("bigint").alias("streaks"),
        max_length.cast("bigint").alias("longest_streak"),
        F.element_at(
            "starts", F.array_position("lengths", max_length).cast("int")
        ).alias("longest_from"),
    )
