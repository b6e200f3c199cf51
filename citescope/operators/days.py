"""Parse the `date` column and filter rows by period."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.cells import day
from citescope.periods import Period
from citescope.plans.staging import with_pushdown_barrier


def is_typed(rows: DataFrame) -> bool:
    """Return whether the rows come from a typed table rather than a raw string export, based on the `date` type."""
    return dict(rows.dtypes)["date"] == "date"


def with_day(rows: DataFrame) -> DataFrame:
    """Parse the `date` string, yielding null if it is missing or invalid. Typed rows are returned unchanged."""
    return rows if is_typed(rows) else with_pushdown_barrier(rows, "date", day("date"))


def dated_in(rows: DataFrame, period: Period) -> DataFrame:
    """Return the rows that fall within the period, with `date` parsed."""
    # Parquet row group skipping needs a predicate on the raw column. Values that start with a digit sort
    # chronologically; any other value may be a padded date, so it must pass the pre-filter.
    raw_date = F.col("date")
    end_exclusive = period.last + timedelta(days=1)
    in_range = (raw_date >= period.first.isoformat()) & (
        raw_date < end_exclusive.isoformat()
    )
    return with_day(
        rows.filter(in_range | (raw_date < "0") | (raw_date >= ":"))
    ).filter(period.contains())


def dated_in_or_undated(rows: DataFrame, period: Period) -> DataFrame:
    return with_day(rows).filter(F.isnull("date") | period.contains())


def count_rows_per_day(rows: DataFrame) -> DataFrame:
    """Return the `row_count` per day, grouping undated rows under a null date."""
    raw_date_counts = rows.groupBy("date").count()
    return (
        with_day(raw_date_counts).groupBy("date").agg(F.sum("count").alias("row_count"))
    )
