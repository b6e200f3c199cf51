"""Embed settings in the query plan as literals to avoid joins."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions.text import ColumnOrName


def typed_literal(value: object, data_type: str) -> Column:
    """Build a typed literal, which may be nested or empty. Catalyst parses it once, at planning time."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def sql_in_list(values: Iterable[str]) -> str:
    """Format strings as a SQL `IN` list. Avoids `Column.isin`, which makes several JVM calls per value."""
    escaped = (
        value.replace("\\", "\\\\").replace("'", "\\'") for value in sorted(values)
    )
    return "(" + ", ".join(f"'{value}'" for value in escaped) + ")"


def map_lookup(
    mapping: Mapping[str, object], key: ColumnOrName, value_type: str = "string"
) -> Column:
    """Look up the key in a literal map, returning null if it is missing."""
    return F.try_element_at(
        typed_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL schema of `name type` fields."""
    return spark.sql("SELECT 1").select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
