"""Exact deduplication of a document stream, using on-disk state that never expires.

Documents arrive as Parquet files, and a row's *locator* is its file path and row index. The RocksDB state store
holds one small entry per digest: the id and locator of the first document with that digest. Texts are never stored
in the state. When a later document matches an entry, both texts are fetched by locator and compared byte for byte,
so a hash collision can't merge different texts.

The state is a streaming aggregation, so a heavily skewed key (say, a text shared by a third of all rows) is
partially aggregated within each task first.
"""

import hashlib
from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from citescope.llm.buckets import default_bucket_count
from citescope.llm.documents import early_shuffle_cleanup
from citescope.plans.buckets import write_buckets
from citescope.plans.joins import broadcast_if_small, join_lookup
from citescope.plans.staging import (
    create_scratch_folder,
    stage,
    stage_compact,
    temporary_stages,
)
from citescope.session import session_settings
from citescope.sources.datasets import SLICE, Dataset
from citescope.sources.storage import Location
from citescope.streaming.drops import UNLIMITED_FILE_AGE_OPTIONS

_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_ARRIVAL_SCHEMA = f"doc_id bigint, locator {_LOCATOR_TYPE}, digest binary"

# `variant` holds the text if it differs from the first text with the same digest, and is null otherwise.
_DECISION_SCHEMA = f"{_ARRIVAL_SCHEMA}, first_id bigint, variant binary"

# A run of consecutive staged rows has at most 2 ** _RUN_BITS rows.
_RUN_BITS = 14

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Batches are few and large, so unload the state store between them to free memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# On a mounted folder, Spark's default manager spawns eight `readlink` processes per file rename. This one spawns none.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


class CopyTracker:
    """Tracks duplicates across the Parquet files under `source` (a folder or a glob), storing its state in `folder`.

    Texts are compared after ASCII lowercasing, and null equals empty. Every row counts as a separate document, so
    a repeated row is treated like any other duplicate. Files must not change once they have arrived.
    """

    def __init__(
        self,
        source: str,
        folder: Location,
        schema: StructType | str = "doc_id bigint, text string",
        digest: Callable[[bytes], bytes] = sha256,
    ):
        self._spark = folder.spark
        self._source = source
        self._folder = folder
        self._schema = schema
        self._digest = digest
        self._decisions = Dataset(folder / "decisions")

    def catch_up(self, files_per_batch: int | None = None) -> "CopyTracker":
        """Ingest files added since the last call, regardless of age. Each is processed exactly once, even after a crash."""
        self._decisions.create(_DECISION_SCHEMA)
        options = UNLIMITED_FILE_AGE_OPTIONS | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        docs = (
            self._spark.readStream.schema(self._schema)
            .options(**options)
            .parquet(self._source)
        )
        digests = docs.select(
            F.col("doc_id").cast("bigint"),
            _locator(docs).alias("locator"),
            _content_key(self._digest).alias("digest"),
        )
        arrivals_path = str(self._folder / "arrivals")
        self._drain(
            digests.writeStream.format("parquet").option("path", arrivals_path),
            "digesting",
        )

        arrivals = (
            self._spark.readStream.schema(_ARRIVAL_SCHEMA)
            .options(**options)
            .parquet(arrivals_path)
        )
        first_seen = F.min(F.struct("seen_at", "locator", "doc_id")).alias("first")
        state_entries = (
            arrivals.withColumn("seen_at", F.current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        updates = arrivals.unionByName(state_entries, allowMissingColumns=True)
        self._drain(
            updates.writeStream.outputMode("update").foreachBatch(self._decide), "state"
        )
        return self

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `first_id` and `locator` for each ingested row.

        Each duplicate group keeps the row with the largest id. Null ids sort lowest and ties go to the largest
        locator, so exactly one row per group is kept. Unlike `keep_id`, `first_id` never changes.
        """
        text_key = F.struct("digest", "variant").alias("text_key")
        decisions = self._decisions.read().select("*", text_key)
        canonical_row = F.max(F.struct("doc_id", "locator")).alias("keeper")
        duplicate_groups = (
            decisions.groupBy("text_key")
            .agg(canonical_row, F.count("*").alias("size"))
            .filter("size > 1")
        )
        is_unique = F.col("size").isNull()
        return join_lookup(decisions, duplicate_groups, ["text_key"]).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("locator") == F.col("keeper.locator"))).alias("kept"),
            "digest",
            "first_id",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all their columns."""
        docs = self._spark.read.schema(self._schema).parquet(self._source)
        kept_locators = stage_compact(self.groups().filter("kept").select("locator"))
        return docs.join(
            broadcast_if_small(kept_locators),
            _locator(docs) == kept_locators["locator"],
            "left_semi",
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", str(self._folder / checkpoint_name)
        ).trigger(availableNow=True)
        with session_settings(
            self._spark,
            _ROCKSDB_STATE_CONF
            | (_CHECKPOINT_MANAGER_CONF if self._folder.is_mounted() else {}),
        ):
            query = writer.start()
        query.awaitTermination()

    def _decide(self, updates: DataFrame, batch_id: int) -> None:
        """Write decisions for a micro-batch of new rows and their state entries. A rerun overwrites the batch's output."""
        with temporary_stages(), early_shuffle_cleanup(self._spark):
            # AQE is disabled in a stateful stream's own session, so plan the rest in the caller's session.
            updates = stage(updates, self._spark)
            arrivals, state_entries = updates.filter("first IS NULL").drop(
                "first"
            ), updates.filter("first IS NOT NULL")
            arrivals = stage_compact(
                join_lookup(
                    arrivals, state_entries.select("digest", "first"), ["digest"]
                )
            )
            collisions = stage(
                self._collisions(
                    arrivals.filter(F.col("locator") != F.col("first.locator"))
                )
            )
            decisions = arrivals.join(
                broadcast_if_small(collisions), "locator", "left"
            ).select(
                "doc_id",
                "locator",
                "digest",
                F.col("first.doc_id").alias("first_id"),
                "variant",
            )
            self._decisions.replace_slices(decisions.withColumn(SLICE, F.lit(batch_id)))

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return the digest matches whose bytes differ from the first-seen text. Only the referenced files are read."""
        matches = matches.select("locator", F.col("first.locator").alias("first"))
        locators = stage_compact(
            matches.select(
                F.explode(F.array("locator", "first")).alias("locator")
            ).distinct()
        )
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]

        docs = self._spark.read.schema(self._schema).parquet(self._source)
        texts = docs.filter(docs.metadataColumn("_metadata")["file_path"].isin(files))
        texts = texts.select(_locator(docs).alias("locator"), "text")
        texts = texts.join(broadcast_if_small(locators), "locator", "left_semi")
        contents = stage_compact(
            texts.select("locator", _content_key(bytes).alias("variant"))
        )

        originals = contents.select(
            F.col("locator").alias("first"), F.col("variant").alias("original")
        )
        text_pairs = join_lookup(matches, originals, ["first"], "inner").join(
            contents, "locator"
        )
        return text_pairs.filter(F.col("variant") != F.col("original")).select(
            "locator", "variant"
        )


class _StagedFileTracker(CopyTracker):
    """Tracks duplicates in a DataFrame staged as files. Runs of consecutive rows share a bucket to avoid a shuffle.

    The row ids of duplicates can then be joined to their runs without shuffling the texts.
    """

    def __init__(self, docs: DataFrame):
        folder = create_scratch_folder(docs.sparkSession)
        suffix = uuid4().hex
        super().__init__(str(folder / "landed"), folder, docs.schema)
        self._number = f"number_{suffix}"
        self._run = f"run_{suffix}"
        numbered = docs.withColumn(self._number, F.monotonically_increasing_id())
        numbered = numbered.withColumn(self._run, F.shiftright(self._number, _RUN_BITS))
        self._landed = write_buckets(
            numbered, self._run, default_bucket_count(self._spark), folder / "landed"
        )

    def kept_rows(self) -> DataFrame:
        docs = self._landed
        locators = docs.select(
            docs[self._run].alias("run"), self._number, _locator(docs).alias("locator")
        )
        duplicates = locators.join(
            self.groups().filter("NOT kept"), "locator", "left_semi"
        )
        duplicates = stage_compact(
            duplicates.groupBy("run").agg(F.collect_list(self._number).alias("numbers"))
        )
        is_duplicate = (docs[self._run] == duplicates["run"]) & F.array_contains(
            duplicates["numbers"], docs[self._number]
        )
        return docs.join(
            duplicates.hint("shuffle_hash"), is_duplicate, "left_anti"
        ).drop(self._number, self._run)


def track_duplicates(docs: DataFrame) -> CopyTracker:
    """Deduplicate a DataFrame by staging its rows as files and ingesting them as a stream."""
    return _StagedFileTracker(docs).catch_up()


def _locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _content_key(key_fn: Callable[[bytes], bytes]) -> Column:
    """Apply `key_fn` to the ASCII-lowercased bytes of the `text` column."""

    def compute_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            (key_fn((text.as_py() or b"").lower()) for text in texts),
            pa.binary(),
            size=len(texts),
        )

    return F.arrow_udf(compute_keys, "binary")(F.col("text").cast("binary"))
