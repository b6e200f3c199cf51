"""Small test corpora. All prose, low-quality text and addresses in them are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ré si to vü wa".split()
_FUNCTION_WORDS = "the of and to in is that with".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = "kept score group key hash row words spans digest locator votes verdict host ids shard_id".split()


def prose(seed: int, n_words: int = 120) -> str:
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        words.append(word.title() if i % 12 == 0 else word)
        words.append({11: ". ", 23: ", ", 35: ".\n"}.get(i % 36, " "))
    return "".join(words).strip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate prose corrupted in one of three ways that the quality rules' base check doesn't detect."""
    words = prose(seed, n_words).split()
    corrupted = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
    )
    return " ".join(corrupted[seed % 3])


def edit_words(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


LONG_TEXT = prose(99, 150_000)

# Null, empty, blank and very long texts, a null id, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (-5, None),
    (1001, ""),
    (1002, " \t\n\x0b\x0c\r"),
    (1003, LONG_TEXT),
    (1004, "one"),
    (1005, "Ünïcödé\u00a0no\u2003break 🙂 \x00 İ J\u030c"),
    (None, prose(1006)),
    (1007, prose(1007)),
    (1007, prose(1007)),
    (1008, prose(1008)),
    (1008, prose(1009)),
    (2**62, None),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    docs = make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the expected output of `deduplicate_by_id` as a mapping from id to text."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
