"""Weakly supervised quality rules: each rule votes or abstains, and rule weights are learned without labels.

Each rule has two accuracies, one on good texts and one on bad texts. Expectation-maximisation estimates both, along
with the fraction of good texts, from rule agreement across the corpus (the Dawid-Skene model). Texts are kept based
on their posterior probability of being good, so a single unreliable rule cannot reject one.

Signals are computed with built-in expressions, without a shuffle. Fitting needs only the number of texts per vote
combination, and there are at most 3 ** len(rules) combinations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.literals import sql_in_list
from citescope.llm.documents import select_id_and_text, index_range
from citescope.plans.staging import with_pushdown_barrier, stage

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with as was on be "
    "der die das und den von zu mit ist nicht ein eine für "
    "le la les de des et un une dans pour que qui "
    "el los las y en del por con para"
).split()

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PHRASE_WORDS = 3

# Priors for the class balance and rule accuracies, and their strength as a pseudo-count of texts.
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.4
_PRIOR_TEXTS = 20


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the output of `compute_text_signals`. If neither holds, the rule abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        votes = (
            F.when(F.col("n_words") == 0, ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
        )
        return votes.otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "n_symbols <= 0.1 * n_words", "n_symbols >= 0.3 * n_words"),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
        "n_dup_lines >= 0.5 * n_lines",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words >= 4 * sqrt(n_words)",
        "n_distinct_words <= least(0.3 * n_words, 3 * sqrt(n_words))",
    ),
    QualityRule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words",
    ),
    QualityRule(
        "letters", "n_letters >= 0.8 * word_chars", "n_letters <= 0.7 * word_chars"
    ),
    QualityRule(
        "lettered_words",
        "n_letterless_words <= 0.1 * n_words",
        "n_letterless_words >= 0.3 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals <= 0.2 * n_letters", "n_capitals > 0.5 * n_letters"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations <= 0.05 * n_words",
        "n_exclamations >= 0.3 * n_words",
    ),
    QualityRule(
        "stop_words",
        "n_stop_words >= 0.1 * n_words",
        "n_words >= 30 AND n_stop_words <= 0.03 * n_words",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Label model parameters: the fraction of good texts and each rule's accuracy on good and on bad texts."""

    good_share: float
    on_good: list[float]
    on_bad: list[float]

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get zero weight."""
        return [
            {
                GOOD: max(0.0, math.log(tpr / (1 - tnr))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - tpr) / tnr)),
            }
            for tpr, tnr in zip(self.on_good, self.on_bad)
        ]

    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        terms = (
            F.when(votes[i] == GOOD, weight[GOOD])
            .when(votes[i] == BAD, weight[BAD])
            .otherwise(0.0)
            for i, weight in enumerate(self.weights())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_odds()))))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the `compute_text_signals` columns plus `votes` (in rule order), `p_quality`, `base_failed` and `kept`.

    Texts that are null, empty, too short or too repetitive fail the base check regardless of the votes. The rest are
    kept if `p_quality` is at least `min_probability`. Null ids and duplicate rows pass through, and every row
    contributes to the fit.
    """
    signals = stage(
        compute_text_signals(docs).withColumn(
            "votes", F.array(*(rule.vote() for rule in rules))
        )
    )
    model = fit_vote_model(signals, len(rules))
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = signals.withColumns(
        {"p_quality": model.probability(F.col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_quality") >= min_probability)
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and counts over the full text for each row.

    `word_chars` counts the code points in words, and `n_symbols` the characters in `#*$%&|<>`. `n_lines` counts
    non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered
    by a repeated trigram, including its first occurrence.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = with_pushdown_barrier(
        select_id_and_text(docs),
        "words",
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
    )
    df = _with_repeat_words(df)
    df = with_pushdown_barrier(
        df,
        "lines",
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )

    def length_without(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"{char_class}+", ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(text) - length_without("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(
            F.expr(f"filter(words, word -> word IN {sql_in_list(STOP_WORDS)})")
        ),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_letters": length_without(r"\P{L}"),
        "n_capitals": F.length(text) - length_without(r"\p{Lu}"),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
    }
    return df.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def fit_vote_model(
    df: DataFrame, n_rules: int, max_steps: int = 200, tolerance: float = 1e-7
) -> VoteModel:
    """Fit the model to the `votes` column by expectation-maximisation."""
    vote_counts = sorted(
        (row.votes, row["count"]) for row in df.groupBy("votes").count().collect()
    )
    model = VoteModel(
        _PRIOR_GOOD_SHARE, [_PRIOR_ON_GOOD] * n_rules, [_PRIOR_ON_BAD] * n_rules
    )
    for _ in range(max_steps):
        weights, good_counts, bad_counts = model.weights(), [], []
        for votes, count in vote_counts:
            log_odds = model.prior_odds() + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            good_counts.append((votes, count / (1 + math.exp(-log_odds))))
            bad_counts.append((votes, count - good_counts[-1][1]))

        n_good, n_total = (
            sum(count for _, count in counts) for counts in (good_counts, vote_counts)
        )
        previous = model
        model = VoteModel(
            _smoothed_rate(n_good, n_total, _PRIOR_GOOD_SHARE),
            [
                _estimate_accuracy(good_counts, i, GOOD, _PRIOR_ON_GOOD)
                for i in range(n_rules)
            ],
            [
                _estimate_accuracy(bad_counts, i, BAD, _PRIOR_ON_BAD)
                for i in range(n_rules)
            ],
        )
        if (
            math.dist(
                [previous.good_share, *previous.on_bad],
                [model.good_share, *model.on_bad],
            )
            < tolerance
        ):
            break
    return model


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    return (count + _PRIOR_TEXTS * prior) / (total + _PRIOR_TEXTS)


def _estimate_accuracy(
    vote_counts: list[tuple[list[int], float]],
    rule_index: int,
    label: int,
    prior: float,
) -> float:
    cast_votes = [
        (votes[rule_index], count)
        for votes, count in vote_counts
        if votes[rule_index] != ABSTAIN
    ]
    return _smoothed_rate(
        sum(count for vote, count in cast_votes if vote == label),
        sum(count for _, count in cast_votes),
        prior,
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Integers are much cheaper to sort than strings, so candidate n-grams are found first by
    hash, with the position packed into the low 32 bits. Only those candidates are sorted and compared as text.
    """
    words = F.col("words")
    position_mask = F.lit(0xFFFFFFFF)

    def ngram_at(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_PHRASE_WORDS)]

    def find_adjacent_duplicates(col_name: str, key_fn) -> Column:
        items = F.col(col_name)
        pair_starts = F.filter(
            index_range(F.size(items) - 1),
            lambda i: key_fn(items[i]) == key_fn(items[i + 1]),
        )
        indices = F.array_union(pair_starts, F.transform(pair_starts, lambda i: i + 1))
        return F.transform(indices, lambda i: items[i])

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("phrase"), pos.alias("at")
        )

    starts = index_range(F.size(words) - _PHRASE_WORDS + 1)
    keys = F.transform(
        starts, lambda pos: F.shiftleft(F.hash(*ngram_at(pos)).cast("bigint"), 32) + pos
    )
    df = with_pushdown_barrier(df, "found", F.sort_array(keys))
    candidates = find_adjacent_duplicates("found", lambda key: F.shiftright(key, 32))
    df = with_pushdown_barrier(
        df, "found", F.sort_array(F.transform(candidates, resolve_ngram))
    )
    df = with_pushdown_barrier(
        df,
        "found",
        find_adjacent_duplicates("found", lambda item: item["phrase"])["at"],
    )

    def shift_positions(offset: int) -> Column:
        return F.transform("found", lambda pos: pos + offset)

    covered_positions = F.array_distinct(
        F.concat(*map(shift_positions, range(_PHRASE_WORDS)))
    )
    return df.withColumn("n_repeat_words", F.size(covered_positions)).drop("found")
