"""Validate an export's raw string columns and cast them to the table schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.cells import day, exact_number
from citescope.functions.text import empty_if_null, folded, is_not_blank, casing_rank
from citescope.operators.geography import is_unmapped, with_geography
from citescope.plans.staging import with_pushdown_barrier
from citescope.settings import Regions
from citescope.sources.tables import FACTS, MAX_NAME_LENGTH, SCORES, FieldKind, Table

UNMAPPED_COUNTRY = "unmapped country"

_EXACT_PARSERS = {FieldKind.DAY: day, FieldKind.METRIC: exact_number}


def case_insensitive_key(table: Table, suffix: str = "") -> list[Column]:
    """Return the table's key columns, normalised to match a database collation that ignores case and padding.

    String columns have nulls replaced with empty strings and `suffix` appended to their names.
    """
    return [
        (
            F.col(name)
            if name == "date"
            else empty_if_null(folded(name)).alias(name + suffix)
        )
        for name in table.key
    ]


def merge_spelling_variants(scores: DataFrame) -> DataFrame:
    """Merge typed score rows whose keys differ only in case or padding. `seq` gives the row order.

    A brand's spelling variants describe the same mentions, so visibility and share use the maximum, not the sum.
    """

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.isnotnull(name), F.col("seq"))).alias(name)

    def max_or_zero(name: str) -> Column:
        return F.max(
            F.coalesce(name, F.lit(0).cast(scores.schema[name].dataType))
        ).alias(name)

    ranked_df = with_pushdown_barrier(scores, "spelling_class", casing_rank("asset"))
    merged_df = ranked_df.groupBy(*case_insensitive_key(SCORES, "_key")).agg(
        F.min("seq").alias("first_seq"),
        F.count("*").alias("line_count"),
        *(
            F.min_by(name, "seq").alias(name)
            for name in ("country", "region", "topic", "platform")
        ),
        F.min_by("asset", F.struct("spelling_class", "seq")).alias("asset"),
        F.bool_or("is_owned").alias("is_owned"),
        max_or_zero("visibility"),
        max_or_zero("share_of_voice"),
        first_non_null("average_position"),
        first_non_null("positive_sentiment"),
    )
    return merged_df.select("first_seq", "line_count", *SCORES.columns)


class ConformResult(NamedTuple):
    """The valid typed rows, and the rejected rows with their rejection `reason`."""

    rows: DataFrame
    rejected: DataFrame


def conform(raw_df: DataFrame, table: Table, regions: Regions) -> ConformResult:
    """Cast raw strings to a published table's schema. Invalid rows are rejected; values are never truncated.

    Keyed tables are deduplicated on their case-insensitive key and require a `seq` column giving the row order.
    """
    table.check_columns(raw_df.columns)
    if table in FACTS:
        raw_df = with_geography(raw_df, regions)
    parsers = {
        field.name: _EXACT_PARSERS[field.kind]
        for field in table.fields
        if field.kind in _EXACT_PARSERS
    }
    for name, parse in parsers.items():
        raw_df = with_pushdown_barrier(raw_df, _value_column_name(name), parse(name))
    checked_df = with_pushdown_barrier(raw_df, "reason", _first_rejection_reason(table))

    valid_df = checked_df.filter(F.isnull("reason"))
    typed_df = table.read_cells(
        valid_df.withColumns(
            {name: F.col(_value_column_name(name)) for name in parsers}
        )
    )
    if table is SCORES:
        typed_df = merge_spelling_variants(typed_df)
    elif table.key:
        first_row = F.min_by(F.struct(*table.columns), "seq").alias("line")
        typed_df = (
            typed_df.groupBy(*case_insensitive_key(table))
            .agg(first_row)
            .select("line.*")
        )
    rejected_df = checked_df.filter(F.isnotnull("reason")).drop(
        *map(_value_column_name, parsers)
    )
    return ConformResult(
        typed_df.select(*(field.stored() for field in table.fields)), rejected_df
    )


def _value_column_name(cell: str) -> str:
    return f"{cell}_value"


def _first_rejection_reason(table: Table) -> Column:
    reasons = [F.when(is_unmapped(), UNMAPPED_COUNTRY)] if table in FACTS else []
    for name in table.columns_of(FieldKind.DAY):
        reasons.append(F.when(F.isnull(_value_column_name(name)), "undated"))
    for name in table.columns_of(FieldKind.METRIC):
        reasons.append(
            F.when(
                is_not_blank(name) & F.isnull(_value_column_name(name)),
                f"unreadable {name}",
            )
        )
    for name in table.columns_of(FieldKind.NAME):
        reasons.append(F.when(F.length(name) > MAX_NAME_LENGTH, f"{name} too long"))
    return F.coalesce(*reasons)
