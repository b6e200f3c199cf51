"""Data quality checks for the settings, the provider's data and the stored fact tables."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.errors import SchemaMismatchError, SettingsError, UnmappedCountryError
from citescope.functions.cells import day, number
from citescope.functions.text import (
    empty_if_null,
    folded,
    normalize_names,
    is_not_blank,
    trimmed,
)
from citescope.operators.conform import case_insensitive_key
from citescope.operators.days import with_day
from citescope.operators.dimensions import outline_of
from citescope.operators.geography import with_geography
from citescope.plans.ordering import add_row_number
from citescope.plans.staging import is_small, stage
from citescope.settings import Regions
from citescope.sources.tables import (
    FACTS,
    MAX_NAME_LENGTH,
    SCORES,
    Field,
    FieldKind,
    Table,
)

# Maximum number of invalid values shown in an error message; the check's DataFrame contains all of them.
_MAX_ERROR_EXAMPLES = 20


def find_settings_problems(
    market_table: DataFrame, country_regions: DataFrame
) -> DataFrame:
    """Find countries with no region, multiple regions, or multiple markets whose exports would overwrite each other."""
    region_mappings = country_regions.filter(
        is_not_blank("country") & is_not_blank("region")
    ).select(folded("country").alias("country"), trimmed("region").alias("region"))
    market_mappings = market_table.select(
        F.explode(normalize_names(F.split("countries", ","))).alias("country"), "market"
    )
    countries = (
        region_mappings.unionByName(market_mappings, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            F.collect_set("region").alias("regions"),
            F.collect_set("market").alias("markets"),
        )
    )
    regions, markets = (
        F.array_join(F.sort_array(column), "|") for column in ("regions", "markets")
    )
    details = {
        "several_regions": F.when(F.size("regions") > 1, regions),
        "no_region": F.when(F.size("regions") == 0, markets),
        "several_markets": F.when(F.size("markets") > 1, markets),
    }
    problems = countries.withColumns(details).unpivot(
        "country", list(details), "problem", "detail"
    )
    return problems.filter(F.isnotnull("detail")).select("problem", "country", "detail")


def require_valid_settings(problems: DataFrame) -> None:
    if examples := problems.orderBy("problem", "country").take(_MAX_ERROR_EXAMPLES):
        raise SettingsError(
            "; ".join(
                f"{row.country}: {row.problem} ({row.detail})" for row in examples
            )
        )


def find_unmapped_countries(
    sources: Mapping[str, DataFrame], regions: Regions
) -> DataFrame:
    """Find normalized countries with no region, per source and market. Each source needs `market, country, date`."""
    combined_df = reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias("source"), "market", "country", "date")
            for name, df in sources.items()
        ),
    )
    unmapped_df = with_day(
        combined_df.filter(
            regions.of_country("country").isNull() & is_not_blank("country")
        )
    )
    return unmapped_df.groupBy(
        "source", "market", folded("country").alias("country")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def require_mapped(unmapped_df: DataFrame) -> None:
    """Raise `UnmappedCountryError`, listing the countries, if `unmapped_df` is not empty."""
    if (
        examples := unmapped_df.select("country")
        .distinct()
        .orderBy("country")
        .take(_MAX_ERROR_EXAMPLES)
    ):
        raise UnmappedCountryError([row.country for row in examples])


def find_score_key_violations(stored_scores: DataFrame, regions: Regions) -> DataFrame:
    """Find groups of dated score rows that violate the case-insensitive unique key."""
    dated_scores = with_geography(
        with_day(stored_scores).filter(F.isnotnull("date")), regions
    )
    return (
        dated_scores.select(
            *case_insensitive_key(SCORES),
            empty_if_null("asset").alias("spelling"),
            "seq",
        )
        .groupBy(*SCORES.key)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("spelling").alias("spellings"),
            F.min("seq").alias("first_seq"),
        )
        .filter(F.col("line_count") > 1)
    )


def require_unique_key(rows: DataFrame, table: Table) -> None:
    duplicate_keys = (
        rows.groupBy(*case_insensitive_key(table))
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    if examples := duplicate_keys.take(_MAX_ERROR_EXAMPLES):
        raise SchemaMismatchError(
            f"{table.name} repeats the keys {[tuple(row) for row in examples]}"
        )


class ConstraintResult(NamedTuple):
    table_name: str
    rule: str
    column_name: str
    rows_checked: int
    bad_rows: int

    def __str__(self) -> str:
        return f"{self.bad_rows} of {self.rows_checked} rows of {self.table_name} break {self.rule} ({self.column_name})"


class Outlined(NamedTuple):
    """A table's `rows` and a summary (`outline`) counting rows and over-length names. Fact tables use `outline_of`."""

    rows: DataFrame
    outline: DataFrame

    @classmethod
    def of(cls, rows: "DataFrame | Outlined", table: Table) -> "Outlined":
        if isinstance(rows, cls):
            return rows
        length_checks = {
            f"_long_{name}": F.length(name) > MAX_NAME_LENGTH
            for name in table.columns_of(FieldKind.NAME)
        }
        measures = {"_rows": F.lit(1)} | {
            name: is_too_long.cast("int") for name, is_too_long in length_checks.items()
        }
        if table not in FACTS:
            return cls(rows, rows.withColumns(measures))
        if not table.key:
            return cls(rows, outline_of(rows, measures))
        # Duplicate key detection needs the values of the last key column and the dates in each file.
        rows = rows.withColumn("_file", _file_hash(rows))
        return cls(
            rows, outline_of(rows, measures, daily=["_file"], apart=table.key[-1:])
        )


def _file_hash(rows: DataFrame) -> Column:
    """Hash the source file path, so filters on the hash prune files. Rows not read from files count as one file."""
    try:
        return F.xxhash64(rows.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return F.lit(0)


def check_constraints(
    rows: DataFrame | Outlined, table: Table
) -> list[ConstraintResult]:
    """Count the rows of a typed or CSV table that would violate a reporting database's constraints.

    `required` applies only to dates, as other required columns have defaults. `too_long` applies to names.
    `repeated_key` counts all dated rows that share a key, ignoring case and surrounding whitespace.
    """
    date_columns = table.columns_of(FieldKind.DAY)
    violations = {
        ("required", name): F.when(F.isnull(name), F.col("_rows"))
        for name in date_columns
    }
    violations |= {
        ("too_long", name): F.col(f"_long_{name}")
        for name in table.columns_of(FieldKind.NAME)
    }
    aggregates = {"rows": F.sum("_rows")} | {
        " ".join(check): F.sum(bad_rows) for check, bad_rows in violations.items()
    }

    rows, summary = (
        with_day(df) if date_columns else df for df in Outlined.of(rows, table)
    )
    counts = (
        summary.agg(
            *(
                F.coalesce(count, F.lit(0)).alias(name)
                for name, count in aggregates.items()
            )
        )
        .first()
        .asDict()
    )
    if table.key:
        key_counts = (
            _find_duplicate_key_candidates(
                Outlined(rows.dropna(subset=date_columns), summary), table
            )
            .groupBy(*table.key)
            .count()
        )
        counts["repeated_key key"] = (
            key_counts.filter(F.col("count") > 1).agg(F.sum("count")).first()[0] or 0
        )
    rows_checked = counts.pop("rows")
    return [
        ConstraintResult(table.name, *name.split(), rows_checked, count)
        for name, count in counts.items()
    ]


def _find_duplicate_key_candidates(
    rows: DataFrame | Outlined, table: Table
) -> DataFrame:
    """Return the case-insensitive key of every row with a duplicate key, possibly with false positives.

    Each value of the last key column gets an ID, and each row sets that ID's bit in a 64-bit bitmap grouped by the
    remaining key columns. Only the bitmaps are shuffled. A bitmap with as many set bits as rows has no duplicates.
    Hash collisions between bitmaps can cause false positives but not false negatives. Only files containing the
    date and country of a candidate bitmap are rescanned.
    """
    rows, summary = Outlined.of(rows, table)
    keys = rows.select(*case_insensitive_key(table))
    *prefix_columns, last_column = table.key
    if table not in FACTS or is_small(rows):
        return keys

    # Assign nearby IDs to names used in the same country so that they share bitmaps.
    country_columns = [name for name in prefix_columns if name == "country"]
    names_by_country = summary.select(
        *country_columns, empty_if_null(folded(last_column)).alias(last_column)
    )
    distinct_names = stage(
        names_by_country.groupBy(last_column).agg(
            F.min(F.concat_ws("", *country_columns)).alias("_place")
        )
    )
    name_ids = stage(
        add_row_number(distinct_names, [], ["_place", last_column], "_number").drop(
            "_place"
        )
    )
    if not is_small(name_ids):
        return keys

    hashes = {
        "_word": F.xxhash64(*prefix_columns, F.shiftright("_number", 6)),
        "_part": F.xxhash64(prefix_columns[0], *country_columns),
    }
    hashed_keys = (
        rows.select(*case_insensitive_key(table), "_file")
        .join(F.broadcast(name_ids), last_column)
        .withColumns(hashes)
    )
    set_bit_count = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, CAST(_number % 64 AS INT))"))
    )
    candidates = stage(
        hashed_keys.groupBy(*hashes)
        .agg((F.count("*") > set_bit_count).alias("_doubtful"))
        .filter("_doubtful")
    )
    join_key = "_word"
    if not is_small(candidates):
        join_key = "_part"
        candidates = stage(candidates.select("_part").distinct())
        if not is_small(candidates):
            return keys

    file_index = (
        summary.dropna(subset="_file")
        .select(*case_insensitive_key(table), "_file")
        .withColumn("_part", hashes["_part"])
    )
    candidate_files = (
        file_index.join(F.broadcast(candidates), "_part", "left_semi")
        .select("_file")
        .distinct()
        .collect()
    )
    if not candidate_files:
        return keys.limit(0)
    pruned_keys = hashed_keys.filter(
        f"_file IN ({', '.join(str(file_hash) for (file_hash,) in candidate_files)})"
    )
    return pruned_keys.join(F.broadcast(candidates), join_key, "left_semi").select(
        *table.key
    )


def count_column_violations(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count missing, unparseable and over-length values per column in a single scan."""
    counts = raw_df.agg(F.array(*map(_violation_counts, table.fields)).alias("columns"))
    return counts.select(F.inline("columns"))


def _violation_counts(field: Field) -> Column:
    is_missing = empty_if_null(field.name) == ""
    parser = {FieldKind.DAY: day, FieldKind.METRIC: number}.get(field.kind)
    is_unparseable = (
        ~is_missing & parser(field.name).isNull() if parser else F.lit(False)
    )
    is_too_long = (
        F.length(field.name) > MAX_NAME_LENGTH
        if field.kind is FieldKind.NAME
        else F.lit(False)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.required).alias("required"),
        F.count_if(is_missing).alias("missing"),
        F.count_if(is_unparseable).alias("unreadable"),
        F.count_if(is_too_long).alias("too_long"),
    )
