import random
import re
from collections import Counter

import pytest

from citescope.llm import queries
from citescope.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_vote_model,
    apply_quality_rules,
    compute_text_signals,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, junk, prose
from tests.rows import make_df, values

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark, capsys):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "A",
        "🙂",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
    ]
    texts = [
        "a a a a",
        "a b c a b c",
        "x\n\nx\n \n \nx ",
        *("".join(rng.choices(parts, k=size)) for size in range(300)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    signals_df = compute_text_signals(make_documents_df(spark, rows))
    expected = [(doc_id, *brute_force_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(signals_df.select("doc_id", *COUNT_COLUMNS).collect(), expected)
    signals_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_vote_model_recovers_rule_accuracies_without_labels(spark):
    accuracy_on_good = [0.95, 0.9, 0.8, 0.99, 0.6]
    accuracy_on_bad = [0.9, 0.7, 0.85, 0.5, 0.6]
    rng = random.Random(2)

    def sample_votes(is_good: bool) -> list[int]:
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if is_good else (BAD, accuracy_on_bad)
        )
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < p else -true_label
            )
            for p in accuracies
        ]

    model = fit_vote_model(
        make_df(
            spark,
            [(sample_votes(rng.random() < 0.7),) for _ in range(20_000)],
            "votes array<int>",
        ),
        5,
    )
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


def test_rejects_junk_but_keeps_documents_flagged_by_one_unreliable_rule(spark):
    clean_rows = [(seed, prose(seed, 300)) for seed in range(150)]
    repeated_line_rows = [
        (seed, prose(seed, 300).replace("\n", "\nChorus\nChorus\n"))
        for seed in range(150, 180)
    ]
    junk_rows = [(seed, junk(seed)) for seed in range(200, 230)]
    length_boundary_rows = [(300, prose(300, 49)), (301, prose(301, 50))]
    results = apply_quality_rules(
        make_documents_df(
            spark,
            [
                *clean_rows,
                *repeated_line_rows,
                *junk_rows,
                *length_boundary_rows,
                *EDGE_CASE_ROWS,
            ],
        )
    ).collect()

    assert all(BAD in row.votes for row in results if row.doc_id in range(150, 180))
    assert {row.doc_id for row in results if row.base_failed} == {
        300,
        -5,
        1001,
        1002,
        1004,
        1005,
        2**62,
    }
    assert {
        row.doc_id for row in results if not row.base_failed and not row.kept
    } == set(range(200, 230))
    assert len(results) == 212 + len(EDGE_CASE_ROWS) and not any(
        row.kept and row.base_failed for row in results
    )


def test_keeps_clean_corpus_and_handles_empty_input(spark):
    assert set(
        values(
            apply_quality_rules(
                make_documents_df(spark, list(enumerate(map(prose, range(100)))))
            ),
            "kept",
        )
    ) == {True}
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_verdicts_match_unseen_labels(spark, medium_tables):
    labels = queries.read_table(spark, str(medium_tables), "labels")
    rows = (
        queries.quality_rules(spark, str(medium_tables))
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in rows) >= 0.98 * len(rows) > 0
