"""Derive the domain and category of each citation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.domains import PublicSuffixes
from citescope.functions.labels import OWNED, category_label
from citescope.functions.urls import normalize_host
from citescope.plans.joins import join_lookup
from citescope.plans.staging import with_pushdown_barrier
from citescope.settings import Markets
from citescope.sources.inputs import Inputs


def get_domain_labels(citation_domains: DataFrame) -> DataFrame:
    """Return the latest `label` per market and domain. A blank category in the latest row clears the label."""
    return (
        citation_domains.withColumn("domain", normalize_host("domain"))
        .filter(F.col("domain") != "")
        .groupBy("market", "domain")
        .agg(
            F.max_by("category", "seq").alias("category"),
            F.count("*").alias("line_count"),
        )
        .select(
            "market", "domain", category_label("category").alias("label"), "line_count"
        )
    )


def with_domain(citations: DataFrame, suffixes: PublicSuffixes) -> DataFrame:
    """Add the registrable `domain` of the hostname. Rows that already have a domain keep it."""
    derived_domain = suffixes.domain("_host")
    domain = (
        F.coalesce("domain", derived_domain)
        if "domain" in citations.columns
        else derived_domain
    )
    return with_pushdown_barrier(
        citations.withColumn("_host", normalize_host("hostname")), "domain", domain
    ).drop("_host")


def with_category(
    citations: DataFrame,
    markets: Markets,
    labels: DataFrame,
    join_fn: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Add `category` and `decided_by` to rows with a market, hostname, domain and source_category.

    The market's domain list takes precedence, followed by its owned hosts, then the provider's category key.
    """
    domain_labels = labels.filter(F.isnotnull("label")).select(
        "market", F.col("domain").alias("_domain"), "label"
    )
    keyed_df = citations.withColumns(
        {"_host": normalize_host("hostname"), "_domain": normalize_host("domain")}
    )
    matched_rule = (
        F.when(F.isnotnull("label"), "list")
        .when(markets.owns_host(F.col("_host"), F.col("_domain")), "owned")
        .otherwise("provider")
    )
    joined_df = with_pushdown_barrier(
        join_fn(keyed_df, domain_labels, ["market", "_domain"]),
        "decided_by",
        matched_rule,
    )
    category = F.coalesce(
        "label",
        F.when(F.col("decided_by") == "owned", OWNED),
        category_label("source_category"),
    )
    return joined_df.withColumn("category", category).drop("_host", "_domain", "label")


def categorise_citations(citations: DataFrame, inputs: Inputs) -> DataFrame:
    """Filter citations to the configured markets, and add domain and category using the reference data in `inputs`."""
    market_citations = with_domain(
        citations.filter(inputs.markets.includes_row()), inputs.suffixes
    )
    return with_category(
        market_citations, inputs.markets, get_domain_labels(inputs.citation_domains)
    )
