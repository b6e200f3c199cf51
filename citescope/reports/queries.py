"""Named report queries that run against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.operators import authors, records
from citescope.operators.answers import flatten, filter_visibility_answers
from citescope.operators.catalogs import get_prompts_in_use
from citescope.operators.categories import (
    categorise_citations,
    get_domain_labels,
    with_domain,
)
from citescope.operators.days import dated_in
from citescope.operators.geography import (
    join_markets,
    is_unmapped,
    filter_mapped_rows,
    with_geography,
)
from citescope.periods import SNAPSHOT, Calendar
from citescope.plans.staging import create_scratch_folder
from citescope.reports import (
    audits,
    brands,
    citations,
    dashboard,
    graphs,
    mentions,
    similarity,
    sites,
    sketches,
)
from citescope.sources.datasets import Dataset
from citescope.sources.inputs import Folder, Inputs
from citescope.sources.storage import Location


def _load_visibility(inputs: Inputs, calendar: Calendar) -> DataFrame:
    return records.get_latest_visibility(inputs.visibility_records, calendar.scan)


def _load_answers(inputs: Inputs, calendar: Calendar) -> DataFrame:
    return filter_visibility_answers(inputs.answers, calendar.scan)


def _load_citations(inputs: Inputs, calendar: Calendar) -> DataFrame:
    return flatten(_load_answers(inputs, calendar))


def brand_visibility_trend(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Compute daily and trailing seven-day visibility per brand and topic, treating an absent brand as zero."""
    return brands.visibility_trend(_load_visibility(Inputs.of(spark, folder), calendar))


def brand_rank_movers(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Rank brands per topic and week, with each brand's change in rank."""
    return brands.rank_movers(_load_visibility(Inputs.of(spark, folder), calendar))


def owned_gap_to_leader(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Compare the client's brand with its top competitor per country, topic and platform over the last 30 days."""
    inputs = Inputs.of(spark, folder)
    recent_visibility = records.get_latest_visibility(
        inputs.visibility_records, calendar.lookback
    )
    return brands.gap_to_leader(recent_visibility, inputs.markets)


def visibility_anomalies(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Detect days when a brand's visibility deviates sharply from its trailing four-week baseline."""
    return brands.detect_anomalies(_load_visibility(Inputs.of(spark, folder), calendar))


def brand_sentiment_weekly(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Compute weekly sentiment per brand and topic, both unweighted and weighted by visibility."""
    inputs = Inputs.of(spark, folder)
    sentiment = records.get_latest_sentiment(inputs.sentiment_records, calendar.scan)
    return brands.weekly_sentiment(sentiment, _load_visibility(inputs, calendar))


def score_revisions(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Summarize the arrival lag and revision rate of the provider's metrics, to help size the refresh window."""
    return brands.summarize_revisions(
        records.get_visibility_versions(
            Inputs.of(spark, folder).visibility_records, calendar.scan
        )
    )


def mention_metrics_daily(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Compute daily visibility, share of voice and average position from the mentions in answers."""
    return mentions.daily_metrics(_load_answers(Inputs.of(spark, folder), calendar))


def brand_co_mentions(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Report how often each brand pair is mentioned in the same answer and which brand comes first."""
    return mentions.co_mentions(_load_answers(Inputs.of(spark, folder), calendar))


def prompt_mention_gaps(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Count answers that mention competitors but not the client's brand, per prompt and platform."""
    inputs = Inputs.of(spark, folder)
    return mentions.mention_gaps(_load_answers(inputs, calendar), inputs.markets)


def prompt_run_coverage(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Report whether each published prompt was answered in all its countries and platforms, plus unplanned runs."""
    inputs = Inputs.of(spark, folder)
    prompts = get_prompts_in_use(inputs.prompt_catalog, inputs.markets)
    return mentions.run_coverage(
        _load_answers(inputs, calendar), prompts, inputs.markets
    )


def tag_performance(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Compute the client's mention rate and the citation count per prompt tag and week."""
    inputs = Inputs.of(spark, folder)
    return mentions.tag_performance(_load_answers(inputs, calendar), inputs.markets)


def citation_rollup(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Roll up stored citations by region, country and platform, with subtotals and a grand total."""
    inputs = Inputs.of(spark, folder)
    return citations.rollup(
        filter_mapped_rows(
            dated_in(inputs.stored_citations, calendar.scan), inputs.regions
        )
    )


def top_cited_domains(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return the 20 most cited registrable domains per market and topic."""
    inputs = Inputs.of(spark, folder)
    return citations.top_domains(
        with_domain(_load_citations(inputs, calendar), inputs.suffixes)
    )


def owned_page_citations(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Report which client-owned pages are cited, how widely, and when each was first cited."""
    inputs = Inputs.of(spark, folder)
    return citations.owned_pages(_load_citations(inputs, calendar), inputs)


def category_mix_weekly(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Compute each platform's weekly mix of owned, earned and other citation categories."""
    inputs = Inputs.of(spark, folder)
    return citations.category_mix(_load_citations(inputs, calendar), inputs)


def unlisted_domain_worklist(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """List cited domains with no label in their market's domain list, with the provider's most common category."""
    inputs = Inputs.of(spark, folder)
    answers = filter_visibility_answers(
        inputs.answers, calendar.scan, keep_undated=True
    )
    return citations.unlisted_domains(flatten(answers), inputs)


def top_social_authors(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return the 20 most cited communities, channels and accounts per market and social site."""
    inputs = Inputs.of(spark, folder)
    recorded_authors = authors.get_recorded_authors(inputs.author_lookups)
    return citations.top_authors(
        _load_citations(inputs, calendar), recorded_authors, inputs.social
    )


def author_fill_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count stored citations with an author before and after enrichment, per site family."""
    inputs = Inputs.of(spark, folder)
    recorded_authors = authors.get_recorded_authors(inputs.author_lookups)
    return authors.compare_author_coverage(
        inputs.stored_citations, recorded_authors, inputs.social
    )


def citations_repull_diff(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Report what re-ingesting the stored citations would add and remove, per day and country."""
    inputs = Inputs.of(spark, folder)
    stored_citations = with_geography(
        dated_in(inputs.stored_citations, calendar.scan), inputs.regions
    )
    return audits.reconcile_citations(
        stored_citations, _load_citations(inputs, calendar)
    )


def domain_list_usage(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Count matches and provider overrides per domain list entry, to help prune and review the lists."""
    inputs = Inputs.of(spark, folder)
    citations_with_domain = with_domain(
        _load_citations(inputs, calendar), inputs.suffixes
    )
    return audits.domain_list_usage(
        get_domain_labels(inputs.citation_domains), citations_with_domain
    )


def citation_churn_weekly(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Report new, retained, returning and lost cited URLs per topic and week."""
    return citations.weekly_churn(
        _load_answers(Inputs.of(spark, folder), calendar), calendar.yesterday
    )


def citation_streaks(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Report each page's days cited, consecutive-day streaks and longest streak."""
    return citations.streaks(_load_answers(Inputs.of(spark, folder), calendar))


def source_gap_sites(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """List outreach targets per topic: sites cited mostly in answers that mention competitors but not the client."""
    inputs = Inputs.of(spark, folder)
    return sites.gap_sites(_load_answers(inputs, calendar), inputs.markets)


def site_brand_lift(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Compute the lift in a brand's mention rate when a given site is cited."""
    return sites.brand_lift(_load_answers(Inputs.of(spark, folder), calendar))


def platform_source_overlap(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Measure the overlap in cited sites per topic and platform pair."""
    return sites.platform_overlap(_load_answers(Inputs.of(spark, folder), calendar))


def source_concentration(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Measure how concentrated each topic's citations are across sites."""
    return sites.site_concentration(_load_answers(Inputs.of(spark, folder), calendar))


def site_authority_rank(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Score each site's authority from the co-citation graph."""
    return graphs.site_authority(_load_answers(Inputs.of(spark, folder), calendar))


def prompt_source_clusters(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Cluster prompts that share top cited pages, so that one piece of content can target each cluster."""
    return graphs.prompt_clusters(_load_answers(Inputs.of(spark, folder), calendar))


def brand_strength_ratings(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Rate brands by pairwise mention order, adjusting for the strength of co-mentioned brands."""
    return graphs.brand_strengths(_load_answers(Inputs.of(spark, folder), calendar))


def approx_distinct_urls(
    spark: SparkSession,
    folder: Folder,
    calendar: Calendar = SNAPSHOT,
    save_to: str | None = None,
) -> DataFrame:
    """Estimate distinct URLs per day, per week and overall. The daily sketches are written to `save_to`."""
    sketch_dataset = Dataset(Location(spark, save_to or create_scratch_folder(spark)))
    sketch_dataset.replace(
        sketches.build_daily_url_sketches(
            _load_answers(Inputs.of(spark, folder), calendar)
        )
    )
    return sketches.estimate_distinct_urls(sketch_dataset.read(), calendar.start)


def approx_heavy_urls(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Find URLs that account for at least 0.2% of all citations, using bounded memory."""
    return sketches.find_heavy_hitter_urls(
        _load_answers(Inputs.of(spark, folder), calendar)
    )


def approx_visibility_quantiles(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Estimate visibility quantiles per brand, market and platform."""
    return sketches.estimate_visibility_quantiles(
        _load_visibility(Inputs.of(spark, folder), calendar)
    )


def approx_similar_prompts(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Find potentially redundant prompts whose answers cite many of the same pages."""
    return similarity.find_similar_prompts(
        _load_answers(Inputs.of(spark, folder), calendar)
    )
