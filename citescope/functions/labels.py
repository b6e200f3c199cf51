"""Display labels for citation categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citescope.functions.literals import map_lookup
from citescope.functions.text import WHITE_SPACE, ColumnOrName, null_if_empty

OWNED = "Owned"

# Labels for the provider's standard keys. Nearly all citations take this fast path and skip `title_case_label`.
STANDARD_LABELS = {
    "competition": "Competition",
    "earned_institutions": "Institutions",
    "earned_media": "Earned Media",
    "other": "Other",
    "owned": OWNED,
    "pr_wire": "PR Wire",
    "social": "Social",
}


def category_label(key: ColumnOrName) -> Column:
    """Convert a category key to its display label, or null if it has no words. The conversion is idempotent.

    For example, `earned_media` becomes `Earned Media`, `pr_wire` becomes `PR Wire` and `b2b` becomes `B2B`.
    Both `earned_institutions` and `institution` map to `Institutions`.
    """
    standard_label = map_lookup(
        STANDARD_LABELS, F.replace(F.lower(key), F.lit(" "), F.lit("_"))
    )
    return F.coalesce(standard_label, title_case_label(key))


def title_case_label(key: ColumnOrName) -> Column:
    """Join the key's words with single spaces and capitalise each run of letters."""
    words = F.regexp_replace(
        F.btrim(key, F.lit("_" + WHITE_SPACE)), r"[_\p{IsWhite_Space}]+", "_"
    )
    # `initcap` only treats spaces as word boundaries, so insert a temporary space before each run of letters.
    capitalised = F.initcap(F.regexp_replace(words, r"(\P{L})(?=\p{L})", "$1 "))
    label = F.replace(F.replace(capitalised, F.lit(" ")), F.lit("_"), F.lit(" "))
    label = F.regexp_replace(label, r"(?<![^ ])Pr(?![^ ])", "PR")
    return null_if_empty(
        F.regexp_replace(
            label, r"^(?:Earned Institutions|Institution)\z", "Institutions"
        )
    )
