"""Turn raw documents into packed training sequences: filter by quality, deduplicate, then pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous one. All but the last return
only the columns of `documents`. Empty input produces empty output, and nulls in `lang`, `source` or
`n_chars` pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.llm.buckets import bucket_by_id
from citescope.llm.documents import limit_arrow_batches, deduplicate_by_id
from citescope.llm.exact_dedup import track_duplicates
from citescope.llm.near_dedup import find_near_duplicates
from citescope.llm.quality_classifier import filter_by_quality
from citescope.llm.queries import (
    MIN_QUALITY_SCORE,
    packed_pieces,
    quality_model,
    read_table,
)
from citescope.llm.span_dedup import find_duplicate_spans, with_spans, strip_spans
from citescope.plans.joins import broadcast_if_small
from citescope.plans.staging import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the `documents` columns. Also limit the Arrow batch size, since all stages share the same workers."""
    limit_arrow_batches(spark)
    return docs.select(DOCUMENT_COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank texts and rows rejected by the classifier trained on the labelled documents in `sf_dir`."""
    return filter_by_quality(
        _prepare_documents(spark, docs), quality_model(spark, sf_dir), MIN_QUALITY_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are treated as equal."""
    return track_duplicates(_prepare_documents(spark, docs)).kept_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group.

    Blank texts are retained. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    docs = deduplicate_by_id(_prepare_documents(spark, docs))
    duplicate_ids = stage(
        find_near_duplicates(docs).filter("NOT kept").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes, and recompute `n_chars` for the modified texts.

    Documents left empty are retained and null texts stay null. `deduplicate_by_id` handles null and duplicate ids.
    """
    docs = bucket_by_id(deduplicate_by_id(_prepare_documents(spark, docs)))
    stripped_df = with_spans(docs, find_duplicate_spans(docs)).withColumn(
        "text", strip_spans(F.col("text"), F.col("spans"))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return stripped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    return packed_pieces(_prepare_documents(spark, docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
