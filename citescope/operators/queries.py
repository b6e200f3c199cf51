"""Job steps exposed as named queries over a folder of input tables, for inspecting one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions import social, urls
from citescope.functions.cells import number, reads_true, parse_reporting_timestamp
from citescope.functions.labels import category_label
from citescope.functions.text import is_not_blank
from citescope.operators import (
    answers,
    authors,
    catalogs,
    categories,
    quality,
    records,
    selection,
)
from citescope.operators.conform import merge_spelling_variants
from citescope.operators.days import with_day
from citescope.operators.geography import is_unmapped, with_geography
from citescope.operators.selection import BrandEvidence
from citescope.periods import SNAPSHOT, Calendar
from citescope.plans.staging import with_pushdown_barrier, stage
from citescope.sources.inputs import Folder, Inputs
from citescope.sources.tables import CITATIONS, SCORES, FieldKind


def visibility_latest(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return each brand's latest visibility, share of voice and position per day, country, topic and platform."""
    return records.get_latest_visibility(
        Inputs.of(spark, folder).visibility_records, calendar.scan
    )


def sentiment_latest(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return the latest valid sentiment for each score key, as a share on the same scale as visibility."""
    return records.get_latest_sentiment(
        Inputs.of(spark, folder).sentiment_records, calendar.scan
    )


def topics_in_use(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each market's active topics, falling back to its disabled topics if none is active."""
    inputs = Inputs.of(spark, folder)
    topics = catalogs.get_topics_in_use(inputs.topic_catalog)
    catalogs.report_missing_markets(topics, inputs.markets, "usable topic")
    return topics


def tracked_assets_resolve(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each market's tracked brands, falling back to the stored scores if its catalog is empty."""
    inputs = Inputs.of(spark, folder)
    return catalogs.tracked_assets(inputs.markets, inputs.scan("stored_scores"))


def brand_top_by_metric(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return each topic's top 20 brands over the last 30 days by visibility, by share of voice and by position."""
    inputs = Inputs.of(spark, folder)
    visibility = records.get_latest_visibility(
        inputs.visibility_records, calendar.lookback
    )
    return selection.top_by_metric(
        visibility, catalogs.get_topics_in_use(inputs.topic_catalog), calendar.lookback
    )


def brand_top_by_sentiment(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return each topic's top 20 tracked brands over the last 30 days by positive sentiment."""
    inputs = Inputs.of(spark, folder)
    evidence = BrandEvidence.of(inputs, inputs.markets, calendar.lookback)
    return selection.top_by_sentiment(evidence.sentiment, calendar.lookback)


def brand_selection(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return the brands that each market reports on, with their selection order and reason."""
    inputs = Inputs.of(spark, folder)
    evidence = BrandEvidence.of(inputs, inputs.markets, calendar.scan)
    selected_brands = stage(
        selection.select_brands(evidence, inputs.markets, calendar.lookback)
    )
    catalogs.report_missing_markets(selected_brands, inputs.markets, "selected brand")
    return selected_brands


def scores_case_collapse(spark: SparkSession, folder: Folder) -> DataFrame:
    """Merge stored score rows whose keys differ only in case or surrounding whitespace."""
    inputs = Inputs.of(spark, folder)
    scores = with_geography(with_day(inputs.stored_scores), inputs.regions)
    metrics = {name: number(name) for name in SCORES.columns_of(FieldKind.METRIC)}
    return merge_spelling_variants(
        scores.withColumns({"is_owned": reads_true("is_owned"), **metrics})
    )


def answers_flatten(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Flatten the visibility answers to one row per citation, each with its answer's context."""
    visibility_answers = answers.filter_visibility_answers(
        Inputs.of(spark, folder).answers, calendar.scan, keep_undated=True
    )
    return answers.flatten(visibility_answers)


def url_parts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse every cited URL, including malformed ones, into host, path, segments and video parameter."""
    cited_urls = (
        answers.flatten_answers(Inputs.of(spark, folder).answers)
        .select(F.explode("urls").alias("url"))
        .dropna()
    )
    return (
        cited_urls.groupBy("url")
        .agg(F.count("*").alias("citations"))
        .select(
            "url",
            urls.extract_host("url").alias("host"),
            urls.path("url").alias("path"),
            urls.extract_path_segments("url").alias("segments"),
            urls.extract_query_param("url", "v").alias("v_param"),
            "citations",
        )
    )


def _load_all_citations(inputs: Inputs) -> DataFrame:
    return answers.explode_citations(
        answers.flatten_answers(inputs.answers), hostname="hostnames"
    )


def _load_cited_pages(inputs: Inputs) -> DataFrame:
    """Load each cited URL with its site. A URL is duplicated only if its hostname has multiple spellings."""
    pages = (
        _load_all_citations(inputs)
        .select("url", "hostname")
        .filter(is_not_blank("url"))
        .distinct()
    )
    return with_pushdown_barrier(pages, "site", urls.site("hostname", "url")).drop(
        "hostname"
    )


def registrable_domains(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the public suffix and registrable domain of every cited host."""
    inputs = Inputs.of(spark, folder)
    citations = with_pushdown_barrier(
        _load_all_citations(inputs),
        "host",
        urls.normalize_host(urls.cited_host("hostname", "url")),
    )
    hosts = (
        citations.filter(F.col("host") != "")
        .groupBy("host")
        .agg(F.count("*").alias("citations"))
    )
    suffix = inputs.suffixes.suffix("host")
    domain = inputs.suffixes.domain("host")
    return hosts.select(
        "host", suffix.alias("suffix"), domain.alias("domain"), "citations"
    )


def category_labels(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the display label for every category key that the provider uses."""
    category_key = F.explode("citation_details.citation_category").alias(
        "citation_category"
    )
    category_keys = Inputs.of(spark, folder).scan("answers").select(category_key)
    category_counts = (
        category_keys.dropna()
        .groupBy("citation_category")
        .agg(F.count("*").alias("citations"))
    )
    return category_counts.select(
        "citation_category",
        category_label("citation_category").alias("label"),
        "citations",
    )


def domain_overrides_load(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load each market's manually maintained domain list, with one category label per domain."""
    return categories.get_domain_labels(Inputs.of(spark, folder).citation_domains)


def citation_categories(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return each citation's category and its source: the domain list, an owned host or the provider."""
    inputs = Inputs.of(spark, folder)
    citations = answers.flatten(
        answers.filter_visibility_answers(
            inputs.answers, calendar.scan, keep_undated=True
        )
    )
    return categories.categorise_citations(citations, inputs).select(
        "seq", "place", "domain", "category", "decided_by"
    )


def url_authors(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the community, channel or account from every cited URL that has one in its path."""
    inputs = Inputs.of(spark, folder)
    parsed_urls = authors.parse_social_urls(
        _load_cited_pages(inputs).distinct(), inputs.social
    )
    return parsed_urls.select(
        "url", "site", "family", F.col("url_author").alias("author")
    )


def photo_url_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Normalize every cited photo site URL and classify it as a post, a profile or neither."""
    inputs = Inputs.of(spark, folder)
    segments = F.col("segments")
    photo_pages = _load_cited_pages(inputs).filter(
        inputs.social.family(F.col("site")) == social.PHOTO
    )
    parsed_urls = (
        photo_pages.select("url")
        .distinct()
        .withColumn(
            "segments", urls.extract_path_segments(urls.with_default_scheme("url"))
        )
    )
    return parsed_urls.select(
        "url",
        urls.to_https("url", inputs.social.photo).alias("normalized_url"),
        social.photo_url_type(segments).alias("url_type"),
        social.photo_shortcode(segments).alias("shortcode"),
        social.photo_username(segments).alias("username"),
    )


def author_lookup_keys(
    spark: SparkSession, folder: Folder, calendar: Calendar = SNAPSHOT
) -> DataFrame:
    """Return the distinct posts and videos in recent stored citations that need an author lookup."""
    inputs = Inputs.of(spark, folder)
    is_recent = F.isnull("date") | (F.col("date") >= F.lit(calendar.lookback.first))
    return authors.get_pending_lookups(
        with_day(inputs.stored_citations).filter(is_recent), inputs.social
    )


def lookup_replies_parse(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse one author per post or video from the raw lookup responses, many of which are errors or malformed."""
    return authors.aggregate_replies(Inputs.of(spark, folder).author_lookups)


def _count_distinct_values(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the distinct values of `columns` in each stored fact table, with their `row_count`."""
    scores = inputs.scan("stored_scores").select(
        F.lit("scores").alias("fact"), *columns
    )
    citations = inputs.scan("stored_citations").select(
        F.lit("citations").alias("fact"), *columns
    )
    return (
        scores.unionByName(citations)
        .groupBy("fact", *columns)
        .agg(F.count("*").alias("row_count"))
    )


def geography_resolve(spark: SparkSession, folder: Folder) -> DataFrame:
    """Resolve each pair of stored country and region values to a country, region and market."""
    inputs = Inputs.of(spark, folder)
    raw_values = _count_distinct_values(inputs, "country", "region").withColumns(
        {"country_cell": F.col("country"), "region_cell": F.col("region")}
    )
    return with_geography(raw_values, inputs.regions).select(
        "fact",
        "country_cell",
        "region_cell",
        "country",
        "region",
        is_unmapped().alias("unmapped"),
        inputs.markets.of_country("country").alias("market"),
        "row_count",
    )


def load_stamps_normalize(spark: SparkSession, folder: Folder) -> DataFrame:
    """Normalize the load timestamps of both stored fact tables to Toronto local time, so loads can be compared."""
    timestamps = _count_distinct_values(
        Inputs.of(spark, folder), "load_date"
    ).withColumnRenamed("load_date", "cell")
    return timestamps.filter(is_not_blank("cell")).select(
        "fact",
        "cell",
        parse_reporting_timestamp("cell").alias("toronto_time"),
        "row_count",
    )


def settings_check(
    spark: SparkSession, folder: Folder, strict: bool = False
) -> DataFrame:
    """Find configured countries with no region, multiple regions or multiple markets. If `strict`, raise on any."""
    inputs = Inputs.of(spark, folder)
    problems = quality.find_settings_problems(
        inputs.market_table, inputs.country_regions
    )
    if strict:
        quality.require_valid_settings(problems)
    return problems


def unmapped_countries(
    spark: SparkSession, folder: Folder, strict: bool = False
) -> DataFrame:
    """Find countries in the provider's data that have no region. If `strict`, raise on any."""
    inputs = Inputs.of(spark, folder)
    country = F.col("region.name")
    sources = {
        "answers": answers.flatten_answers(inputs.scan("answers")),
        "visibility_records": inputs.visibility_records.withColumn("country", country),
        "sentiment_records": inputs.sentiment_records.withColumn("country", country),
    }
    unmapped_df = quality.find_unmapped_countries(sources, inputs.regions)
    if strict:
        quality.require_mapped(unmapped_df)
    return unmapped_df


def score_key_violations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find groups of stored score rows that violate the table's case-insensitive unique key."""
    inputs = Inputs.of(spark, folder)
    return quality.find_score_key_violations(inputs.stored_scores, inputs.regions)


def column_violations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count missing, unparseable and over-length values in each column of the stored fact tables."""
    inputs = Inputs.of(spark, folder)
    score_violations = quality.count_column_violations(inputs.stored_scores, SCORES)
    citation_violations = quality.count_column_violations(
        inputs.stored_citations, CITATIONS
    )
    return score_violations.select(F.lit("scores").alias("fact"), "*").unionByName(
        citation_violations.select(F.lit("citations").alias("fact"), "*")
    )
