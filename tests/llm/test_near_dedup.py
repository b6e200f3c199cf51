import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from citescope.llm import near_dedup, queries
from citescope.llm.hyperminhash import (
    decode_registers,
    compute_band_keys,
    estimate_jaccard,
    longer_bands,
    build_registers,
    sketch_texts,
)
from citescope.llm.linking import find_connected_components, build_similarity_edges
from citescope.llm.near_dedup import _estimated_jaccard_comparator, find_near_duplicates
from citescope.sql_definitions import build_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_words,
    prose,
    texts_by_id,
)
from tests.rows import make_df, values


def brute_force_near_dedup(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def test_components_match_brute_force_with_small_blocks(spark, cluster_plans):
    variants = [edit_words(prose(1, 150), seed, seed % 7) for seed in range(70)]
    sliding_windows = [
        " ".join(prose(2, 600).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    threshold_texts = [
        make_numbered_words("a", 34),
        make_numbered_words("a", 44),
        make_numbered_words("b", 34),
        make_numbered_words("b", 45),
    ]
    short_texts = [
        "Two words",
        "two\nWORDS ",
        "two words more",
        "É",
        "é",
        "x " * 5,
        "x " * 9,
        "one",
    ]
    texts = [
        *variants,
        *sliding_windows,
        *threshold_texts,
        *short_texts,
        edit_words(LONG_TEXT, 1, 500),
    ]
    rows = [
        *zip(random.Random(1).sample(range(500), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_sketches=8, block_shingles=2000
    )
    assert_same_rows(result_df.collect(), brute_force_near_dedup(texts_by_id(rows)))


def test_no_edges_are_lost_when_common_footer_skews_buckets(spark, monkeypatch):
    refine_calls = []
    original_refine = near_dedup._finer_buckets
    monkeypatch.setattr(
        near_dedup,
        "_finer_buckets",
        lambda members: refine_calls.append(members) or original_refine(members),
    )
    # Pairwise Jaccard similarity is 0.46, or exactly 0.75 for texts that share a prefix.
    footer = make_numbered_words("f", 57)
    texts = [
        f"{make_numbered_words(f'a{seed % 450}x', 19)} {make_numbered_words(f'b{seed}x', 8)} {footer} {seed % 450} a b c"
        for seed in range(500)
    ]
    expected = brute_force_near_dedup(dict(enumerate(texts)))
    assert_same_rows(
        find_near_duplicates(
            make_documents_df(spark, list(enumerate(texts))), block_sketches=24
        ).collect(),
        expected,
    )
    assert refine_calls and sum(is_kept for *_, is_kept in expected) == 450


def test_longer_bands_prune_dissimilar_pairs():
    texts = [
        f"{make_numbered_words(f'w{seed}x', 60)} {make_numbered_words('f', 40)}"
        for seed in range(200)
    ]
    (sketches,) = sketch_texts(
        [pa.record_batch({"doc_id": range(200), "text": texts})], 5
    )
    buckets = [
        sketches.append_column("group", pa.array([band] * 200)) for band in range(100)
    ]
    bucket_sizes = Counter(
        key for batch in longer_bands(buckets) for key in batch["group"].to_pylist()
    )
    assert sum(
        math.comb(size, 2) for size in bucket_sizes.values()
    ) < 0.15 * 100 * math.comb(200, 2)


def test_longer_bands_split_threshold_pair_in_about_one_in_nine_buckets():
    registers = np.ones((2, 256), "<u2")
    registers[1, ::4] = 2
    sketches = [row.tobytes() for row in registers]
    buckets = pa.record_batch(
        {
            "group": np.arange(5000).repeat(2),
            "doc_id": range(10_000),
            "registers": sketches * 5000,
        }
    )
    members = pa.concat_batches(list(longer_bands([buckets])))
    bucket_sizes = Counter(
        zip(members["doc_id"].to_numpy() // 2, members["group"].to_numpy())
    )
    unsplit_buckets = {
        bucket for (bucket, _), size in bucket_sizes.items() if size == 2
    }
    assert 0.10 < 1 - len(unsplit_buckets) / 5000 < 0.125


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, small_tables):
    assert_matches_sql(
        queries.near_dedup(spark, str(small_tables)),
        build_sql_definition("near_dedup"),
        small_tables,
    )


def test_threshold_pairs_share_a_band_and_pass_estimated_jaccard_check():
    scales = [scale for scale in (1, 2, 5, 20, 60, 250) for _ in range(100)]
    texts = [
        make_numbered_words(f"w{pair_id}x", multiplier * scale + 4)
        for pair_id, scale in enumerate(scales)
        for multiplier in (3, 4)
    ]
    sketches = pa.concat_batches(
        list(
            sketch_texts(
                [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], 5
            )
        )
    )
    bands = [
        set(keys)
        for batch in compute_band_keys([sketches])
        for keys in batch["bands"].to_pylist()
    ]
    is_similar = _estimated_jaccard_comparator(sketches, 0.75)
    assert decode_registers(sketches["registers"]).nbytes == 512 * len(texts)
    for i in range(0, len(texts), 2):
        assert bands[i] & bands[i + 1] and not bands[i] & bands[i - 1]
        assert is_similar(i, np.array([i + 1, i - 1])).tolist() == [True, False]


def test_jaccard_estimate_corrects_for_random_collisions():
    set_size, n_sets = 2000, 3000
    hashes = np.random.default_rng(1).integers(
        2**64, size=set_size * n_sets, dtype=np.uint64
    )
    registers = build_registers(hashes, np.full(n_sets, set_size))
    estimates = [
        estimate_jaccard(
            sketch, set_size, registers[50:], np.full(n_sets - 50, set_size)
        )[0]
        for sketch in registers[:50]
    ]
    uncorrected = (registers[50:] == registers[:50, None]).mean()
    assert abs(np.mean(estimates)) < 0.1 * uncorrected


def test_comparison_count_is_linear_when_all_members_are_similar(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(rows):
        return lambda index, candidates: comparisons.add(len(candidates)) or np.ones(
            len(candidates), bool
        )

    members = spark.range(3000).select(
        F.lit(0).cast("bigint").alias("group"), F.col("id").alias("doc_id")
    )
    edges = build_similarity_edges(
        members.withColumn("weight", F.lit(1)),
        members.select("doc_id"),
        make_comparator,
        block_weight=100,
    )
    assert set(values(find_connected_components(edges), "component_id")) == {0}
    assert comparisons.value < 2 * 3000


def test_finds_connected_components_across_many_bounded_tasks(spark):
    chain, star = range(150), range(200, 260)
    edges = [
        *zip(chain, chain[1:]),
        *((230, leaf) for leaf in star),
        (-3, 301),
        (301, -3),
    ]
    components = find_connected_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=30
    )
    assert dict(components.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        star, 200
    ) | {-3: -3, 301: -3}
