"""Resolve the author of a cited post or video from its URL, a lookup, or an earlier export."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions import social, urls
from citescope.functions.json_values import parse_object_fields, string_value
from citescope.functions.literals import create_literal_df
from citescope.functions.social import FAMILIES, FORUM, OTHER, PHOTO, VIDEO, SocialSites
from citescope.functions.text import empty_if_null, folded, is_not_blank, trim_or_null
from citescope.plans.joins import broadcast_if_small, join_lookup
from citescope.plans.ordering import add_row_number
from citescope.plans.staging import with_pushdown_barrier, is_small, stage

LOOKUP_KEY = ["kind", "lookup_key"]

# Given distinct lookup keys, returns `kind, lookup_key, author` with at most one row per key. The result may
# omit unresolved keys and may include keys that weren't requested.
AuthorDirectory = Callable[[DataFrame], DataFrame]

# Natural key for matching citations across pulls. Excludes the prompt because old exports lack it.
CITATION_KEY = ["date", "country", "topic", "platform", "url"]


def parse_social_urls(citations: DataFrame, sites: SocialSites) -> DataFrame:
    """Derive the site's `family`, the `url_author` and the post's `content_key` from `url` and `site`."""
    url = F.col("url")
    family = F.col("family")
    segments = F.col("_segments")
    url_to_parse = F.when(family == PHOTO, urls.with_default_scheme(url)).when(
        family != OTHER, url
    )
    parsed_df = with_pushdown_barrier(citations, "family", sites.family(F.col("site")))
    parsed_df = with_pushdown_barrier(
        parsed_df, "_segments", urls.extract_path_segments(url_to_parse)
    )

    is_short_link = F.col("site") == sites.video_short
    author = (
        F.when(family == FORUM, social.forum_community(segments))
        .when((family == VIDEO) & ~is_short_link, social.video_channel(segments))
        .when(family == PHOTO, social.photo_account(social.photo_username(segments)))
    )
    content_key = F.when(family == PHOTO, social.photo_shortcode(segments)).when(
        family == VIDEO, social.video_id(url, segments, is_short_link)
    )
    return parsed_df.withColumns(
        {"url_author": author, "content_key": content_key}
    ).drop("_segments")


def with_known_author(citations: DataFrame, sites: SocialSites) -> DataFrame:
    """Set `author` from the URL, falling back to the stored value.

    Rows still missing an author get a `lookup_key` if the URL provides one. `kind` holds the site family.
    """
    parsed_df = parse_social_urls(
        citations.withColumn("site", urls.site("hostname", "url")), sites
    )
    fallbacks = (
        [F.when(is_not_blank("author"), F.col("author"))]
        if "author" in citations.columns
        else []
    )
    enriched_df = with_pushdown_barrier(
        parsed_df, "author", F.coalesce("url_author", *fallbacks)
    )
    keyed_df = with_pushdown_barrier(
        enriched_df, "lookup_key", F.when(F.isnull("author"), F.col("content_key"))
    )
    return keyed_df.withColumnRenamed("family", "kind").drop(
        "site", "url_author", "content_key"
    )


def with_reply_author(author_lookups: DataFrame) -> DataFrame:
    """Extract the `author`, if any, from each lookup response's `payload`."""
    fields = parse_object_fields(
        "payload", ["author_url", "author_name", "owner_username"]
    )
    responses = with_pushdown_barrier(author_lookups, "reply", fields).withColumn(
        "channel",
        F.get(urls.extract_path_segments(string_value("reply.author_url")), 0),
    )
    video_author = F.coalesce(
        social.video_handle(F.col("channel")),
        trim_or_null(string_value("reply.author_name")),
    )
    photo_author = social.photo_account(string_value("reply.owner_username"))
    kind = F.col("kind")
    author = F.when(kind == VIDEO, video_author).when(kind == PHOTO, photo_author)
    return responses.withColumn("author", author).drop("reply", "channel")


def aggregate_replies(author_lookups: DataFrame) -> DataFrame:
    """Return one row per lookup key, with its first non-null author and its response count (`replies`)."""
    first_author = F.min_by(
        "author", F.when(F.isnotnull("author"), F.col("seq"))
    ).alias("author")
    return (
        with_reply_author(author_lookups)
        .groupBy(*LOOKUP_KEY)
        .agg(first_author, F.count("*").alias("replies"))
    )


def get_pending_lookups(citations: DataFrame, sites: SocialSites) -> DataFrame:
    """Return the lookup keys of stored citations missing an author, with the number of `citations` per key."""
    pending_df = with_known_author(citations, sites).filter(F.isnotnull("lookup_key"))
    return pending_df.groupBy(*LOOKUP_KEY).agg(F.count("*").alias("citations"))


def get_recorded_authors(author_lookups: DataFrame) -> DataFrame:
    """Return the author for each lookup key that a recorded response resolves."""
    return (
        aggregate_replies(author_lookups)
        .filter(F.isnotnull("author"))
        .select(*LOOKUP_KEY, "author")
    )


def join_authors(citations: DataFrame, authors: DataFrame) -> DataFrame:
    """Fill null `author` values from `authors`, whose other columns must form a unique join key."""
    join_keys = [name for name in authors.columns if name != "author"]
    joined_df = join_lookup(
        citations, authors.withColumnRenamed("author", "_found"), join_keys
    )
    return joined_df.withColumn("author", F.coalesce("author", "_found")).drop("_found")


def find_authors(
    citations: DataFrame, directory: AuthorDirectory, is_eligible: Column
) -> DataFrame:
    """Look up and stage authors per market and lookup key, for `with_known_author` rows matching `is_eligible`."""
    market_keys = (
        citations.filter(F.isnotnull("lookup_key") & is_eligible)
        .select("market", *LOOKUP_KEY)
        .distinct()
    )
    return stage(
        market_keys.join(
            directory(market_keys.select(*LOOKUP_KEY).distinct()), LOOKUP_KEY
        )
    )


def fill_authors(citations: DataFrame, authors: DataFrame) -> DataFrame:
    """Fill authors like `join_authors`, but join only the few rows that have a lookup key.

    The citations are read several times, so stage them first.
    """
    pending_df = citations.filter(F.isnotnull("lookup_key"))
    return citations.filter(F.isnull("lookup_key")).unionByName(
        stage(join_authors(pending_df, authors))
    )


def look_up_authors(citations: DataFrame, directory: AuthorDirectory) -> DataFrame:
    """Fill in the authors of all `with_known_author` rows that have a lookup key, with one lookup per key."""
    keys = citations.filter(F.isnotnull("lookup_key")).select(*LOOKUP_KEY).distinct()
    return fill_authors(citations, directory(keys))


def citation_join_key() -> list[Column]:
    """Return the `CITATION_KEY` columns as a null-safe string join key, treating null and empty as equal."""
    return [
        empty_if_null(F.col(name).cast("string")).alias(name) for name in CITATION_KEY
    ]


def restore_authors(
    citations: DataFrame, stored_df: DataFrame, sites: SocialSites
) -> DataFrame:
    """Backfill missing authors on re-pulled citations from the results of earlier lookups.

    Citations with the same key are matched one to one: the n-th row without an author, by `seq` and `place`,
    gets the n-th saved author in ascending order. Both DataFrames need a `market` and a parsed `date`.
    """
    join_keys = ["market", *CITATION_KEY]
    is_lookup_host = reduce(
        or_, (folded("hostname").endswith(host) for host in sites.lookup_hosts)
    )
    saved_df = stage(
        stored_df.filter(is_not_blank("author") & is_lookup_host).select(
            "market", *citation_join_key(), "author"
        )
    )

    missing_author_df = citations.filter(F.isnull("author")).select(
        "market", *citation_join_key(), "seq", "place"
    )
    matched_df = join_lookup(
        missing_author_df,
        saved_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    restored_df = stage(
        add_row_number(matched_df, join_keys, ["seq", "place"], "turn")
        .join(
            add_row_number(saved_df, join_keys, ["author"], "turn"),
            [*join_keys, "turn"],
        )
        .select("seq", "place", F.col("author").alias("_restored"))
    )
    joined_df = citations.join(
        broadcast_if_small(restored_df), ["seq", "place"], "left"
    )
    filled_df = joined_df.withColumn("author", F.coalesce("author", "_restored")).drop(
        "_restored"
    )
    # A broadcast join is cheap to recompute on every write. A shuffle of all citations is not, so stage it.
    return filled_df if is_small(restored_df) else stage(filled_df)


def author_coverage_by_family(citations: DataFrame, sites: SocialSites) -> DataFrame:
    """Count total rows and rows with an author for each site family present in the data."""
    with_site_df = citations.withColumn("site", urls.site("hostname", "url"))
    return with_site_df.groupBy(sites.family(F.col("site")).alias("family")).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_not_blank("author")).alias("filled"),
    )


def compare_author_coverage(
    citations: DataFrame, authors: DataFrame, sites: SocialSites
) -> DataFrame:
    """Count stored rows with an author before and after enrichment, for each of the four site families."""
    counts_df = (
        with_known_author(
            citations.withColumn("had_author", is_not_blank("author")), sites
        )
        .groupBy(*LOOKUP_KEY, "had_author", F.isnotnull("author").alias("has_author"))
        .agg(F.count("*").alias("rows"))
    )
    families = create_literal_df(
        citations.sparkSession, ({"kind": name} for name in FAMILIES), "kind string"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return (
        counts_df.join(broadcast_if_small(authors), LOOKUP_KEY, "left")
        .unionByName(families, allowMissingColumns=True)
        .groupBy(F.col("kind").alias("family"))
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(F.col("had_author")).alias("filled_before"),
            count_rows_where(F.col("has_author") | F.isnotnull("author")).alias(
                "filled_after"
            ),
        )
    )
