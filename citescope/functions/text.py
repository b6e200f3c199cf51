"""Trimming, case folding and normalization of name arrays.

*Trimmed* text has no leading or trailing Unicode whitespace, *blank* text is null or empty after trimming, and
*folded* text is trimmed and lowercased. Spark's built-in `trim` only removes spaces, which is not enough for
names padded with tabs or non-breaking spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: ColumnOrName) -> Column:
    return F.lower(trimmed(text))


def null_if_empty(text: ColumnOrName) -> Column:
    if isinstance(text, str):
        return F.nullif(text, F.lit(""))
    # Avoid `nullif`, which would evaluate the expression twice inside a CASE or a filter.
    return F.get(F.array_remove(F.array(text), ""), 0)


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def trim_or_null(text: ColumnOrName) -> Column:
    return null_if_empty(trimmed(text))


def normalize_or_null(text: ColumnOrName) -> Column:
    return null_if_empty(folded(text))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text is non-blank. Never returns null."""
    return is_true(F.ltrim(text, F.lit(WHITE_SPACE)) != "")


def normalize_names(names: ColumnOrName) -> Column:
    """Trim and lowercase names and drop blanks, preserving order and duplicates. A null array becomes empty."""
    normalized = F.transform(
        F.coalesce(names, F.array()), lambda name: empty_if_null(folded(name))
    )
    return F.array_remove(normalized, "")


def join_with_pipes(names: ColumnOrName) -> Column:
    """Join the array's non-null elements with `|`, returning null if the result is empty."""
    return null_if_empty(F.array_join(names, "|"))


def split_pipe_tokens(text: ColumnOrName) -> Column:
    """Split pipe-delimited text into distinct, non-blank tokens, trimmed and lowercased."""
    return F.array_distinct(normalize_names(F.split(text, r"\|")))


def casing_rank(name: ColumnOrName) -> Column:
    """Rank a name's casing for display, best first: Acme (0), AcMe or 907 (1), ACME (2), acme (3), null/empty (4)."""

    def matches(pattern: str) -> Column:
        return F.rlike(name, F.lit(pattern))

    return (
        F.when(empty_if_null(name) == "", 4)
        .when(matches(r"^\p{Lu}(?=\P{Ll}*+\p{Ll})\P{Lu}*+\z"), 0)
        .when(matches(r"^\P{L}*+\p{Lu}[\P{L}\p{Lu}]*+\z"), 2)
        .when(matches(r"^\P{L}*+\p{Ll}[\P{L}\p{Ll}]*+\z"), 3)
        .otherwise(1)
    )
