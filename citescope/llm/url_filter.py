"""Allow or block URLs using explicit rules first, then association rules mined from labelled URLs.

FP-growth finds frequent itemsets of URL tokens in the labelled data. Itemsets that predict `block` with enough
confidence and are not covered by a shorter itemset become *patterns*. Patterns are indexed by their rarest token, so
a URL is only tested against the few whose key it contains. Everything runs as DataFrame operations in the JVM.

Itemsets are extended one token at a time, rarest first. Each has a *conditional pattern base*: the remaining tokens
of the URLs that contain it, with identical paths merged. An itemset is pruned once one of its tokens excludes no
additional allowed URL, because it and all its supersets have at least the same confidence without that token.
Pruning loses no patterns and avoids enumerating all 2 ** n subsets of the n tokens shared by long URLs, as Spark
ML's `FPGrowth` would.
"""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions.literals import typed_literal, create_literal_df
from citescope.plans.joins import broadcast_if_small, join_lookup
from citescope.plans.staging import stage, temporary_stages

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, drug, adult, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "adult",
    "porn",
    "spam",
    "ads",
)

_PATTERN_SCHEMA = "key string, pattern array<string>, confidence double, support double"
_MIN_EXAMPLES = 2


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `classify_urls` from a short list of (verdict, host, path) tuples."""
    rows = (dict(zip(("verdict", "host", "path"), rule)) for rule in rules)
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (after the first `://`, ASCII-lowercased) and the path (up to any query or fragment).

    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphabetic tokens in the host, path and query, such as `host:casino` or `path:login`."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(
            *map(
                tokenize_part,
                ("host", "path", "query"),
                (*extract_host_and_path(url), query),
            )
        )
    )


def build_seed_labels(
    pages: DataFrame, rules: DataFrame, host_words: Iterable[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Build initial labels (`url`, `verdict`) for an unreviewed crawl.

    A URL takes the verdict of its matching rule. If none matches, it is blocked when a host token is in `host_words`.
    """
    blocked_tokens = typed_literal(
        [f"host:{word}" for word in host_words], "array<string>"
    )
    fallback = F.when(
        F.arrays_overlap(tokenize_url(F.col("url")), blocked_tokens), BLOCK
    ).otherwise(ALLOW)
    urls = _distinct_urls(pages)
    return urls.join(_match_longest_rules(urls, rules), "url", "left").select(
        "url", F.coalesce("verdict", fallback).alias("verdict")
    )


def mine_patterns(
    labels: DataFrame, min_support: float = 0.001, min_confidence: float = 0.7
) -> DataFrame:
    """Return each token `pattern` that predicts `block`, with its index `key`, `confidence` and `support`.

    `labels` has `url` and `verdict` columns; verdicts other than allow or block are ignored. Each remaining row is
    one basket of its URL's tokens. `support` is the fraction of rows that contain the pattern and are blocked (at
    least two are required), and `confidence` is the fraction of rows containing it that are blocked. Itemsets that
    still meet `min_confidence` with one token removed are omitted. URL and pattern lengths are unbounded, so the cost
    can be exponential when both allowed and blocked URLs contain many different large subsets of the same tokens.
    """
    blocked = F.col("blocked")
    allowed = F.col("allowed")
    confidence = blocked / (blocked + allowed)
    is_confident = confidence >= min_confidence
    with temporary_stages():
        baskets = stage(_build_baskets(labels))
        if (
            label_count := baskets.agg(F.sum(blocked + allowed)).first()[0] or 0
        ) < _MIN_EXAMPLES:
            return create_literal_df(labels.sparkSession, [], _PATTERN_SCHEMA)

        is_frequent = blocked >= max(
            math.ceil(min_support * label_count), _MIN_EXAMPLES
        )
        items = baskets.select(
            "basket", "blocked", "allowed", F.explode("tokens").alias("token")
        )
        singletons = _sum_verdict_counts(
            items, F.array("token").alias("pattern")
        ).filter(is_frequent)
        levels = [
            stage(
                singletons.withColumns(
                    {"confident": is_confident, "covered": F.lit(False)}
                )
            )
        ]
        bases = None
        while not (frontier := levels[-1].filter(allowed > 0)).isEmpty():
            paths = (
                _build_initial_bases(items, frontier)
                if bases is None
                else _prune_paths(bases, frontier)
            )
            bases = stage(_build_conditional_bases(paths))
            extended = bases.withColumn("token", F.explode("rest"))
            candidates = _sum_verdict_counts(
                extended, F.array_append("pattern", F.col("token")).alias("pattern")
            ).filter(is_frequent)
            levels.append(
                stage(
                    _prune_redundant_patterns(stage(candidates), frontier).withColumn(
                        "confident", is_confident
                    )
                )
            )

        minimal_itemsets = reduce(DataFrame.unionByName, levels).filter(
            "confident AND NOT covered"
        )
        metrics = confidence.alias("confidence"), (blocked / label_count).alias(
            "support"
        )
        patterns = minimal_itemsets.select(
            F.col("pattern")[0].alias("key"),
            F.sort_array("pattern").alias("pattern"),
            *metrics,
        )
        return stage(patterns, lasting=True)


def classify_urls(pages: DataFrame, rules: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict`, and any `pattern` with its `confidence`.

    A rule (`verdict`, `host`, `path`) matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest rule takes precedence, with ties broken by the longer host and then in favour of `block`. If no
    rule matches, a URL is blocked when it contains all tokens of a pattern. Null or empty URLs have no tokens and are
    allowed. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    urls = _distinct_urls(pages)
    url_tokens = urls.withColumn("tokens", tokenize_url(F.col("url"))).withColumn(
        "key", F.explode("tokens")
    )
    pattern_matches = url_tokens.join(broadcast_if_small(patterns), "key").filter(
        F.size(F.array_except("pattern", "tokens")) == 0
    )
    best_patterns = pattern_matches.groupBy("url").agg(
        F.max(F.struct("confidence", "support", "pattern")).alias("mined")
    )
    url_matches = _match_longest_rules(urls, rules).join(best_patterns, "url", "full")

    page_urls = pages.select("page_id", F.col("url").cast("string"))
    verdict = F.coalesce(
        "verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    return join_lookup(page_urls, url_matches, ["url"]).select(
        "page_id",
        *extract_host_and_path(F.col("url")),
        "rule",
        verdict,
        "mined.pattern",
        "mined.confidence",
    )


def _build_baskets(labels: DataFrame) -> DataFrame:
    """Return each distinct `tokens` list with a `basket` id and its `blocked` and `allowed` URL counts."""
    verdict = F.col("verdict")
    labelled = labels.filter(verdict.isin(ALLOW, BLOCK)).select(
        "verdict", tokenize_url(F.col("url")).alias("tokens")
    )
    counts = F.count_if(verdict == BLOCK).alias("blocked"), F.count_if(
        verdict == ALLOW
    ).alias("allowed")
    return (
        labelled.groupBy("tokens")
        .agg(*counts)
        .withColumn("basket", F.monotonically_increasing_id())
    )


def _sum_verdict_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")
    )


def _build_initial_bases(items: DataFrame, frontier: DataFrame) -> DataFrame:
    """Build the conditional base of the empty `pattern`, with each basket's frontier tokens in `rest`, rarest first."""
    token_counts = frontier.select(
        F.col("pattern")[0].alias("token"),
        (F.col("blocked") + F.col("allowed")).alias("freq"),
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("freq", "token")))[
        "token"
    ].alias("rest")
    paths = (
        join_lookup(items, token_counts, ["token"], "inner")
        .groupBy("basket", "blocked", "allowed")
        .agg(sorted_tokens)
    )
    return paths.withColumn("pattern", F.array().cast("array<string>"))


def _prune_paths(bases: DataFrame, frontier: DataFrame) -> DataFrame:
    """Filter each base's `rest` to the tokens that extend its `pattern` to an itemset in `frontier`."""
    prefix = F.slice("pattern", 1, F.size("pattern") - 1).alias("pattern")
    extensions = frontier.select(prefix, F.element_at("pattern", -1).alias("token"))
    paths = join_lookup(
        bases,
        extensions.groupBy("pattern").agg(F.collect_list("token").alias("ends")),
        ["pattern"],
        "inner",
    )
    return paths.withColumn(
        "rest", F.filter("rest", lambda token: F.array_contains("ends", token))
    )


def _build_conditional_bases(paths: DataFrame) -> DataFrame:
    """Extend each path's `pattern` with each token in `rest`, keeping the subsequent tokens as the new `rest`."""
    exploded = paths.select("*", F.posexplode("rest").alias("at", "token")).filter(
        F.col("at") + 1 < F.size("rest")
    )
    pattern = F.array_append("pattern", F.col("token"))
    remaining = F.slice("rest", F.col("at") + 2, F.size("rest"))
    return _sum_verdict_counts(
        exploded.withColumns({"pattern": pattern, "rest": remaining}), "pattern", "rest"
    )


def _prune_redundant_patterns(candidates: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep the candidates in which every token excludes at least one additional allowed URL.

    A candidate is flagged as `covered` if it meets the confidence threshold with one token removed.
    """
    parents = frontier.select(
        F.col("pattern").alias("shorter"),
        F.col("allowed").alias("allowed_without"),
        "confident",
    )
    subsets = candidates.withColumn("token", F.explode("pattern")).withColumn(
        "shorter", F.array_remove("pattern", F.col("token"))
    )
    return (
        join_lookup(subsets, parents, ["shorter"], "inner")
        .filter("allowed < allowed_without")
        .groupBy("pattern", "blocked", "allowed")
        .agg(F.count("*").alias("needed"), F.bool_or("confident").alias("covered"))
        .filter(F.col("needed") == F.size("pattern"))
        .drop("needed")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _distinct_urls(pages: DataFrame) -> DataFrame:
    return stage(
        pages.select(F.col("url").cast("string")).filter("url IS NOT NULL").distinct()
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each matched `url`. Supports any number of rules."""
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -count)
                for count in range(1, max_labels + 1)
            )
        )
    )
    candidates = urls.select("url", *extract_host_and_path(F.col("url"))).withColumn(
        "domain", F.explode(domains)
    )
    matches = candidates.join(broadcast_if_small(rules), "domain").filter(
        F.col("path").startswith(F.col("prefix"))
    )

    rule = F.concat("domain", "prefix")
    best_match = F.max(
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
