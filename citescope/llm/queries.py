"""Queries that run each corpus operator on a full table in a data folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.llm.attention import GatedAttention
from citescope.llm.exact_dedup import CopyTracker
from citescope.llm.licenses import scan_licenses, train_license_model
from citescope.llm.near_dedup import find_near_duplicates
from citescope.llm.packing import pack_documents
from citescope.llm.quality_classifier import score_quality, train_quality_model
from citescope.llm.quality_rules import apply_quality_rules
from citescope.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from citescope.llm.sharding import write_shards
from citescope.llm.span_dedup import remove_duplicate_spans
from citescope.llm.tokens import UncasedWordEncoder, resolve_vocabulary_path
from citescope.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_rules_df,
    mine_patterns,
    build_seed_labels,
)
from citescope.plans.joins import broadcast_if_small
from citescope.plans.staging import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.7

# Manually curated URL rules as (verdict, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the 25% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, folder: str) -> GatedAttention:
    """Train the quality classifier on the folder's labels, excluding the holdout set."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs, UncasedWordEncoder(resolve_vocabulary_path(PACKING_VOCABULARY))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel(resolve_vocabulary_path(PIECE_MODEL))
    decoded = decode_pieces(
        encode_pieces(read_table(spark, folder, "documents"), model), model
    )
    round_trip = F.sha2("text", 256) == F.col("text_sha256")
    return decoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_pieces"),
        round_trip.alias("round_trip"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families mentioned in each document and the paragraphs that mention them."""
    docs = read_table(spark, folder, "documents")
    return scan_licenses(docs, train_license_model(docs))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, marking the lowest id in each cluster as kept."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = apply_quality_rules(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "p_quality")


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards to a scratch folder and return each document's shard assignment."""
    docs = read_table(spark, folder, "documents")
    output_dir = create_scratch_folder(spark)
    shards = write_shards(docs, output_dir.path).select(
        "shard_id",
        "depth",
        F.col("n_rows").alias("shard_rows"),
        F.col("n_bytes").alias("shard_bytes"),
        "oversized",
    )
    written = spark.read.schema("doc_id bigint, text string, shard_id bigint").parquet(
        str(output_dir / "shards")
    )
    sizes = written.select(
        "doc_id",
        "shard_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
    return sizes.join(broadcast_if_small(shards), "shard_id").select(
        *sizes.columns, *shards.columns[1:]
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the highest id in each group as kept."""
    # Use a glob so the streaming source works whether the table is a single file or a directory.
    groups = (
        CopyTracker(f"{folder}/{{documents.parquet}}", create_scratch_folder(spark))
        .catch_up()
        .groups()
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the URL rules, falling back to mined patterns."""
    pages = read_table(spark, folder, "pages")
    rules = create_rules_df(spark, URL_RULES)
    classified = classify_urls(
        pages, rules, mine_patterns(build_seed_labels(pages, rules))
    )
    return classified.withColumn("pattern", F.array_join("pattern", " "))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the rest."""
    return remove_duplicate_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in 2048-token sequences."""
    return packed_pieces(read_table(spark, folder, "documents")).drop("ids")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality score and whether it meets `MIN_QUALITY_SCORE`."""
    scores = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )
