"""Find prompts with similar sets of cited pages, using a similarity join with prefix filtering.

Each prompt's pages are sorted in the same global order, rarest first. Two prompts can only reach the threshold
if both have enough pages remaining from their first shared page onward. Frequently cited pages sort last, so they
rarely generate candidate pairs, and there are no false negatives. See Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection" (2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.operators.answers import (
    explode_urls,
    get_distinct_prompts,
    with_prompt_id,
)
from citescope.plans.joins import join_lookup
from citescope.plans.ordering import add_row_number
from citescope.plans.staging import shared, stage

# Each page's prompts and each prompt's candidates are salted into blocks of about this size to avoid join skew.
_BLOCK_SIZE = 1000


def find_similar_prompts(
    answers: DataFrame, threshold: float = 0.25, min_pages: int = 5
) -> DataFrame:
    """Return prompt pairs with at least `min_pages` pages each and a Jaccard similarity of at least `threshold`."""
    keyed_answers = with_prompt_id(answers)
    prompt_pages = _ordered_pages(keyed_answers, min_pages)

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (1 + threshold) >= threshold * (size + other_size) - 1e-9

    size = F.col("size")
    pages_left = F.col("pages_left")
    salt = F.pmod(F.xxhash64("prompt_id"), "blocks")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    small_prefixes = prompt_pages.filter(
        meets_threshold(pages_left, size, size)
    ).withColumn("block", salt)
    large_prefixes = prompt_pages.filter(
        meets_threshold(pages_left, size, threshold * size)
    ).withColumn("block", all_salts)
    small_key, large_key = (
        F.struct(f"{side}_size", f"{side}_id") for side in ("small", "large")
    )
    candidates = (
        _alias_join_side(small_prefixes, "small")
        .join(_alias_join_side(large_prefixes, "large"), ["page", "block"])
        .filter(small_key < large_key)
        .filter(
            meets_threshold(
                F.least("small_left", "large_left"),
                F.col("small_size"),
                F.col("large_size"),
            )
        )
        .select("small_id", "small_size", "large_id", "large_size")
        .distinct()
    )

    candidates = stage(candidates)
    pages = prompt_pages.select("prompt_id", "page")
    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    pairs = (
        _join_smaller_prompt_pages(candidates, pages)
        .join(pages.toDF("large_id", "page"), ["large_id", "page"], "left_semi")
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
        .withColumn("jaccard", F.col("shared") / union_size)
        .filter(F.col("jaccard") >= threshold)
    )
    prompt_lookup = shared(get_distinct_prompts(keyed_answers))
    for side in ("small", "large"):
        pairs = join_lookup(
            shared(pairs),
            prompt_lookup.toDF(f"{side}_id", side),
            [f"{side}_id"],
            "inner",
        )
    return pairs.select(
        F.least("small", "large").alias("prompt_a"),
        F.greatest("small", "large").alias("prompt_b"),
        "shared",
        "jaccard",
    )


def _ordered_pages(keyed_answers: DataFrame, min_pages: int) -> DataFrame:
    """Return each prompt's shared pages, with its total page count (`size`) and inclusive suffix length (`pages_left`)."""
    cited_pages = stage(
        explode_urls(keyed_answers)
        .select("prompt_id", F.unhex(F.md5("url")).alias("page"))
        .distinct()
    )
    set_sizes = (
        cited_pages.groupBy("prompt_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_pages)
    )
    page_freqs = (
        cited_pages.groupBy("page")
        .agg(F.count("*").alias("prompts"))
        .filter(F.col("prompts") > 1)
    )
    prompt_pages = join_lookup(
        shared(join_lookup(cited_pages, page_freqs, ["page"], "inner")),
        set_sizes,
        ["prompt_id"],
        "inner",
    )
    ranked_pages = add_row_number(
        prompt_pages, ["prompt_id"], [F.desc("prompts"), "page"], "pages_left"
    )
    return stage(
        ranked_pages.withColumn("blocks", F.ceil(F.col("prompts") / _BLOCK_SIZE))
    )


def _join_smaller_prompt_pages(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each candidate pair to its smaller prompt's pages, salting the candidates and replicating the pages."""
    block_counts = stage(
        candidates.groupBy("small_id").agg(
            F.ceil(F.count("*") / _BLOCK_SIZE).alias("blocks")
        )
    )
    salt = F.pmod(F.xxhash64("large_id"), "blocks")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    salted = join_lookup(candidates, block_counts, ["small_id"], "inner").withColumn(
        "block", salt
    )
    replicated = join_lookup(
        pages.toDF("small_id", "page"), block_counts, ["small_id"], "inner"
    ).withColumn("block", all_salts)
    return salted.join(replicated.drop("blocks"), ["small_id", "block"])


def _alias_join_side(prefixes: DataFrame, side: str) -> DataFrame:
    return prefixes.select("page", "block", "prompt_id", "size", "pages_left").toDF(
        "page", "block", f"{side}_id", f"{side}_size", f"{side}_left"
    )
