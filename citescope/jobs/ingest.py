"""Ingest JSON Lines file drops into the answers table."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.operators.answers import citation_count, flatten_answers
from citescope.operators.days import with_day
from citescope.plans.concurrency import run_concurrently
from citescope.plans.staging import stage
from citescope.sources.datasets import SLICE, Dataset
from citescope.sources.json_drops import read_answer_lines


def ingest_answers(drop_path: str, answers: Dataset, quarantine: Dataset) -> DataFrame:
    """Write valid records to `answers` and the raw text of malformed lines to `quarantine`.

    Re-ingesting the same path overwrites the rows previously loaded from it. Returns the drop's accepted answers.
    """
    spark = answers.location.spark
    slice_name = sha256(drop_path.rstrip("/").encode()).hexdigest()
    lines_df = stage(read_answer_lines(spark, drop_path)).withColumn(
        SLICE, F.lit(slice_name)
    )
    valid_df = lines_df.filter(F.isnull("broken_line")).drop("broken_line")
    malformed_df = lines_df.filter(F.isnotnull("broken_line")).select(
        F.lit(drop_path).alias("drop"), "broken_line", SLICE
    )
    run_concurrently(
        spark,
        [
            lambda: answers.replace_slices(valid_df),
            lambda: quarantine.replace_slices(malformed_df),
        ],
    )
    return answers.read([slice_name])


def describe_answers(answers_df: DataFrame) -> DataFrame:
    """Return each answer's date, context columns, and mention and citation counts."""
    context_cols = ["seq", "market", "date", "platform", "topic", "country", "prompt"]
    mention_count = F.coalesce(F.array_size("mentions"), F.lit(0))
    return with_day(flatten_answers(answers_df)).select(
        *context_cols,
        mention_count.alias("mentions"),
        citation_count().alias("citations")
    )
