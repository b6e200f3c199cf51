"""Partition the shared fact tables into slices by country, because an export overwrites whole countries.

A slice name may have a `SettledDays` suffix, marking a slice that a refresh can leave in place.
"""

import re
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions.literals import create_literal_df
from citescope.functions.text import null_if_empty
from citescope.sources.datasets import SLICE, Dataset

NO_COUNTRY = "none"

_SEPARATOR = "~"


class SettledDays(NamedTuple):
    """Parsed name of a slice that contains only complete days, derived with known `rules`."""

    country: str
    first: date
    last: date
    rules: str
    export: str

    @classmethod
    def of(cls, name: str) -> "SettledDays | None":
        if _SEPARATOR not in name:
            return None
        country, first_day, last_day, rules, export = name.split(_SEPARATOR)
        return cls(
            country,
            date.fromisoformat(first_day),
            date.fromisoformat(last_day),
            rules,
            export,
        )

    @staticmethod
    def label(first_day: Column, last_day: Column, rules: str, export: str) -> Column:
        return F.concat_ws(
            _SEPARATOR,
            first_day.cast("string"),
            last_day.cast("string"),
            F.lit(rules),
            F.lit(export),
        )


def repartition_by_country(df: DataFrame) -> DataFrame:
    """Rebalance by country, scaling each country's task count to its size to avoid small files."""
    return df.hint("rebalance", "country")


def assign_country_slices(
    df: DataFrame, settled_label: Column | None = None
) -> DataFrame:
    """Assign each exact country value a slice name that is valid and unique on any file system.

    Rows with a non-null `settled_label` (see `SettledDays.label`) go to a separate slice with that suffix.
    """
    encoded_country = F.substring(F.url_encode(null_if_empty("country")), 1, 60)
    slice_name = F.coalesce(
        F.concat(encoded_country, F.lit("-"), F.hex(F.xxhash64("country"))),
        F.lit(NO_COUNTRY),
    )
    return df.withColumn(
        SLICE,
        (
            slice_name
            if settled_label is None
            else F.concat_ws(_SEPARATOR, slice_name, settled_label)
        ),
    )


def country_part(name: str) -> str:
    return name.partition(_SEPARATOR)[0]


def get_country_part_mapping(
    spark: SparkSession, countries: Collection[str]
) -> dict[str, str]:
    """Return a mapping from slice name prefix (`country_part`) to country."""
    countries_df = create_literal_df(
        spark, ({"country": name} for name in countries), "country string"
    )
    return {
        row[SLICE]: row.country for row in assign_country_slices(countries_df).collect()
    }


def is_sliced_by_country(dataset: Dataset) -> bool:
    """Return whether the dataset is non-empty and fully partitioned by country."""
    slice_names = dataset.version().slices
    return bool(slice_names) and all(
        re.fullmatch(f".+-[0-9A-F]+|{NO_COUNTRY}", country_part(name))
        for name in slice_names
    )


def sort_files_by_date(sliced_df: DataFrame) -> DataFrame:
    """Sort each file's rows by date, so that date-filtered reads can skip most row groups."""
    return sliced_df.sortWithinPartitions(SLICE, "date")


def read_countries(
    dataset: Dataset,
    countries: Collection[str] | None,
    excluded_slices: Collection[str] = (),
) -> DataFrame:
    """Read the slices for `countries`, except `excluded_slices`, without listing any other files.

    Falls back to a full read, with no exclusions, if `countries` is None or the dataset isn't partitioned by country.
    """
    if countries is None or not is_sliced_by_country(dataset):
        return dataset.read()
    country_by_prefix = get_country_part_mapping(dataset.location.spark, countries)
    return dataset.read(
        {
            name
            for name in dataset.version().slices
            if country_part(name) in country_by_prefix
        }.difference(excluded_slices)
    )
