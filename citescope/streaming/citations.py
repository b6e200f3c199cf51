"""Incrementally update the citation tables and the author lookup queue from a stream of answers."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.literals import map_lookup
from citescope.functions.text import is_not_blank
from citescope.operators import authors
from citescope.operators.answers import flatten, filter_visibility_answers
from citescope.operators.authors import LOOKUP_KEY
from citescope.operators.citations import CitationRules
from citescope.operators.geography import join_markets, is_unmapped
from citescope.operators.watermarks import watermarks
from citescope.periods import Calendar
from citescope.plans.concurrency import run_concurrently
from citescope.plans.staging import stage
from citescope.sources.datasets import SLICE, Dataset
from citescope.sources.inputs import Inputs
from citescope.sources.tables import CITATIONS
from citescope.streaming.drops import append_batch, process_complete_days

# The bucket count must not change for an existing queue. A bucket is compacted once it reaches the folder limit.
_QUEUE_BUCKETS = 64
_FOLDERS_PER_BUCKET = 16


def ingest_citations(
    answers: DataFrame,
    inputs: Inputs,
    calendar: Calendar,
    table: Dataset,
    quarantine_table: Dataset,
) -> None:
    """Append each incoming answer's enriched citations exactly once, quarantining those with unmapped countries."""
    rules = CitationRules.of(inputs)
    rules = replace(rules, labels=stage(rules.labels))
    known_authors = stage(authors.get_recorded_authors(inputs.author_lookups))
    columns = ["seq", "place", "market", *CITATIONS.columns]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        categorised_df = stage(rules.categorise(batch_df))
        enriched_df = authors.look_up_authors(
            categorised_df.filter(~is_unmapped()), lambda keys: known_authors
        )
        outputs = (
            (table, enriched_df),
            (quarantine_table, categorised_df.filter(is_unmapped())),
        )
        run_concurrently(
            inputs.spark,
            (
                partial(append_batch, target, df.select(columns), batch_name)
                for target, df in outputs
            ),
        )

    citations = rules.uncategorised(
        filter_visibility_answers(answers, calendar.scan.onward(), keep_undated=True)
    )
    process_complete_days(citations, calendar.scan, table, write_batch)


def refresh_window(
    answers: DataFrame, inputs: Inputs, calendar: Calendar, table: Dataset
) -> None:
    """Replace each market's stored citations on or after its watermark with those from the incoming answers.

    The first run writes the older stored rows (`origin` = "kept") and persists the watermarks, which later
    runs reuse. New rows are raw citations; `ingest_citations` enriches them.
    """
    if not table.exists():
        _start_refresh(inputs, calendar, table)
    watermark_date = map_lookup(table.version().notes["pull_from"], "market", "date")
    citations = flatten(
        filter_visibility_answers(answers, calendar.scan.onward()).filter(
            F.col("date") >= watermark_date
        )
    )
    new_df = citations.withColumns(
        {"region": inputs.regions.of_country("country"), "origin": F.lit("new")}
    )
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in CITATIONS.columns
        if name not in new_df.columns
    }
    output_df = (
        new_df.withColumns(missing_columns)
        .filter(~is_unmapped())
        .select("market", "origin", *CITATIONS.columns)
    )
    process_complete_days(output_df, calendar.scan, table, partial(append_batch, table))


def _start_refresh(inputs: Inputs, calendar: Calendar, table: Dataset) -> None:
    watermarks_df = watermarks(
        inputs.scan("stored_citations"), inputs.markets, inputs.regions, calendar
    )
    market_watermarks = {
        row.market: str(row.pull_from) for row in watermarks_df.collect()
    }
    stored_df = join_markets(inputs.stored_citations, inputs.markets, inputs.regions)
    retained_df = stored_df.filter(
        F.isnull("date")
        | (F.col("date") < map_lookup(market_watermarks, "market", "date"))
    )
    output_df = retained_df.select(
        "market",
        F.lit("kept").alias("origin"),
        *CITATIONS.columns,
        F.lit("kept").alias(SLICE)
    )
    table.replace(output_df, notes={"pull_from": market_watermarks})


def describe_refresh(table: Dataset) -> DataFrame:
    """Count the citations and distinct URLs in a `refresh_window` table by market, origin and date."""
    url_count = F.count_distinct(F.when(is_not_blank("url"), F.col("url")))
    return (
        table.read()
        .groupBy("market", "origin", "date")
        .agg(F.count("*").alias("citations"), url_count.alias("urls"))
    )


def queue_lookups(
    answers: DataFrame, inputs: Inputs, calendar: Calendar, queue: Dataset
) -> None:
    """Enqueue each newly cited post or video once, unless a recorded lookup response already has its author.

    The queue is hash-bucketed by lookup key, so a batch reads only the buckets of its unresolved keys.
    """
    resolved_keys = stage(
        authors.get_recorded_authors(inputs.author_lookups).select(LOOKUP_KEY)
    )
    citations = flatten(
        filter_visibility_answers(answers, calendar.scan.onward(), keep_undated=True)
    )
    lookups_df = authors.with_known_author(citations, inputs.social).filter(
        F.isnotnull("lookup_key")
    )
    bucket = F.pmod(F.xxhash64(*LOOKUP_KEY), F.lit(_QUEUE_BUCKETS)).cast("string")

    def write_batch(batch_df: DataFrame, _: str) -> None:
        keys_df, folder_counts = (
            stage(
                batch_df.select(LOOKUP_KEY)
                .distinct()
                .join(resolved_keys, LOOKUP_KEY, "left_anti")
            ),
            {},
        )
        if queue.exists():
            affected_buckets = {
                row[0] for row in keys_df.select(bucket).distinct().collect()
            }
            folder_counts = {
                name: len(folders)
                for name, folders in queue.version().slices.items()
                if name in affected_buckets
            }
            buckets_to_compact = {
                name
                for name, count in folder_counts.items()
                if count >= _FOLDERS_PER_BUCKET
            }
            keys_df = keys_df.join(
                queue.read(affected_buckets), LOOKUP_KEY, "left_anti"
            ).unionByName(queue.read(buckets_to_compact))
        buckets_to_append = [
            name for name, count in folder_counts.items() if count < _FOLDERS_PER_BUCKET
        ]
        queue.replace_slices(
            keys_df.withColumn(SLICE, bucket).hint("rebalance", SLICE),
            add_to=buckets_to_append,
        )

    process_complete_days(
        lookups_df.select(*LOOKUP_KEY, "date"), calendar.scan, queue, write_batch
    )
