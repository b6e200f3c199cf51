"""The provider's nested answers, and one row per citation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions import urls
from citescope.functions.text import (
    folded,
    normalize_names,
    is_true,
    null_if_empty,
    join_with_pipes,
    trimmed,
    trim_or_null,
)
from citescope.operators.days import dated_in, dated_in_or_undated
from citescope.periods import Period
from citescope.plans.staging import with_pushdown_barrier
from citescope.settings import Markets


def flatten_answers(answers: DataFrame) -> DataFrame:
    """Answers in the reports' vocabulary, with their citations as parallel lists.

    `urls` comes from the citation details or, if there are none (`bare`), from the plain URL list. Keeping the
    details' fields apart lets a query that only needs URLs skip the others in the scan.
    """
    bare = ~is_true(F.array_size("citation_details.url") > 0)
    return answers.select(
        "seq",
        "market",
        "date",
        "analysis_type",
        F.col("model.name").alias("platform"),
        F.col("topic.name").alias("topic"),
        F.col("region").alias("country"),
        "prompt",
        "tags",
        "mentions",
        bare.alias("bare"),
        _array_or_empty(
            F.when(bare, F.col("citations")).otherwise(F.col("citation_details.url"))
        ).alias("urls"),
        _array_or_empty(F.col("citation_details.hostname")).alias("hostnames"),
        _array_or_empty(F.col("citation_details.path")).alias("paths"),
        _array_or_empty(F.col("citation_details.citation_category")).alias(
            "categories"
        ),
    )


def _array_or_empty(entries: Column) -> Column:
    return F.coalesce(entries, F.array())


def filter_visibility_answers(
    answers: DataFrame, period: Period, keep_undated: bool = False
) -> DataFrame:
    """The unnested answers to visibility prompts in the period."""
    in_period = dated_in_or_undated if keep_undated else dated_in
    return in_period(
        flatten_answers(answers).filter(F.col("analysis_type") == "visibility"), period
    )


def clean_name_columns(
    rows: DataFrame, clean: Callable[[str], Column], *names: str
) -> DataFrame:
    """Trim or fold some text columns with `clean`, and drop the rows in which one of them is blank."""
    for name in names:
        rows = with_pushdown_barrier(rows, name, clean(name)).filter(F.col(name) != "")
    return rows


def with_prompt_id(answers: DataFrame) -> DataFrame:
    """Fold the prompt, which must not be blank, and add a 16-byte `prompt_id` to shuffle in its place."""
    return clean_name_columns(answers, folded, "prompt").withColumn(
        "prompt_id", F.unhex(F.md5("prompt"))
    )


def get_distinct_prompts(answers: DataFrame) -> DataFrame:
    return answers.select("prompt_id", "prompt").distinct()


def mentioned_brands() -> Column:
    """An answer's distinct folded mentions, in the order in which they are first named."""
    return F.array_distinct(normalize_names("mentions"))


def cited_sites() -> Column:
    """The distinct sites that an answer cites."""
    return F.array_distinct(F.array_compact(F.zip_with("hostnames", "urls", urls.site)))


def with_ownership(answers: DataFrame, markets: Markets) -> DataFrame:
    """The markets' answers, with their `brands` and whether one of those is `owned` by the client."""
    named = with_pushdown_barrier(
        answers.filter(markets.includes_row()), "brands", mentioned_brands()
    )
    return named.withColumn("owned", F.arrays_overlap("brands", markets.owned_names()))


def explode_competitors(answers: DataFrame) -> DataFrame:
    """One row per `rival` of a `with_ownership` answer that leaves the client out; one with null for any other.

    Exactly one of an answer's rows `counts_answer`, so answers and rivals can be counted in the same pass.
    """
    rivals = F.posexplode_outer(F.when(~F.col("owned"), F.col("brands"))).alias(
        "_index", "rival"
    )
    return (
        answers.select("*", rivals)
        .withColumn("counts_answer", ~is_true(F.col("_index") > 0))
        .drop("_index")
    )


def citation_count() -> Column:
    return F.size(
        F.when(F.col("bare"), F.array_compact("urls")).otherwise(F.col("urls"))
    )


def explode_urls(answers: DataFrame) -> DataFrame:
    """One row per citation with a URL, which is added trimmed as `url`."""
    cited = answers.withColumn("url", F.explode("urls"))
    return with_pushdown_barrier(cited, "url", trimmed("url")).filter(
        F.col("url") != ""
    )


def explode_citations(answers: DataFrame, **details: str) -> DataFrame:
    """One row per citation, with its `place` in the answer, its `url` and any details, all as given.

    `details` names a column for each further list, as in `hostname="hostnames"`. A null entry among the
    details is a citation, while a null entry among bare URLs is not.
    """
    # Details are picked by position rather than zipped in, so that the scan can skip those that go unused.
    entries = answers.select("*", F.posexplode("urls").alias("_index", "url"))
    fields = {name: F.get(source, "_index") for name, source in details.items()}
    return (
        entries.withColumns({"place": F.col("_index") + 1, **fields})
        .filter(~F.col("bare") | F.isnotnull("url"))
        .drop("_index")
    )


def explode_sites(answers: DataFrame) -> DataFrame:
    """One row per citation that has a `site`."""
    cited = explode_citations(answers, hostname="hostnames")
    return with_pushdown_barrier(cited, "site", urls.site("hostname", "url")).filter(
        F.isnotnull("site")
    )


def flatten(answers: DataFrame) -> DataFrame:
    """One row per citation of the unnested answers, each with its answer's context."""
    context = answers.withColumns(
        {
            "country": trim_or_null("country"),
            "prompt": null_if_empty("prompt"),
            "tags": join_with_pipes("tags"),
            "mentioned": join_with_pipes("mentions"),
        }
    )
    return explode_citations(
        context, hostname="hostnames", path="paths", source_category="categories"
    ).select(
        "seq",
        "place",
        "market",
        "date",
        "topic",
        "platform",
        "country",
        "prompt",
        "tags",
        "mentioned",
        "url",
        F.coalesce(null_if_empty("hostname"), urls.extract_host("url")).alias(
            "hostname"
        ),
        F.when(F.col("bare"), urls.path("url")).otherwise(F.col("path")).alias("path"),
        "source_category",
    )
