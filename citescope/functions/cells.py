"""Parse string cells into typed values. Unparseable input yields null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citescope.functions.text import (
    ColumnOrName,
    folded,
    is_true,
    null_if_empty,
    trimmed,
)
from citescope.periods import REPORTING_ZONE

METRIC_TYPE = "decimal(38,16)"

_PADDING = r"\p{IsWhite_Space}*+"
_ISO_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_NUMBER_PATTERN = (
    rf"^{_PADDING}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_PADDING}\z"
)
_TIMESTAMP_PATTERN = rf"^({_ISO_DAY})(?:[T ]({_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?)(Z|[+-]{_HOUR_MINUTE})?)?\z"


def day(cell: ColumnOrName) -> Column:
    """Parse a leading YYYY-MM-DD date from the trimmed cell, or return null if it is missing or invalid."""
    return F.regexp_extract(cell, rf"^{_PADDING}({_ISO_DAY})", 1).try_cast("date")


def week(date: ColumnOrName) -> Column:
    """Truncate the date to the start of its week (Monday)."""
    return F.trunc(date, "week")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def _extract_number(cell: ColumnOrName) -> Column:
    # Return null on no match: casting an empty string would throw and catch an exception for each such cell.
    return null_if_empty(F.regexp_extract(cell, _NUMBER_PATTERN, 1))


def number(cell: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Values such as `0,25`, `62%` and `NaN` yield null."""
    return finite_or_null(_extract_number(cell).try_cast("double"))


def exact_number(cell: ColumnOrName) -> Column:
    """Parse the cell as `METRIC_TYPE`, rounding half up. Return null on invalid input or overflow."""
    number_str = _extract_number(cell)
    # Treat tiny values as zero: rescaling a number like 1e-999999999 digit by digit would take the JVM minutes.
    is_negligible = F.lower(cell).contains("e") & (
        F.abs(number_str.try_cast("double")) < 1e-18
    )
    return F.when(is_negligible, "0").otherwise(number_str).try_cast(METRIC_TYPE)


def reads_true(cell: ColumnOrName) -> Column:
    return is_true(folded(cell).isin("true", "1", "yes"))


def utc_to_reporting_time(utc_timestamp: ColumnOrName) -> Column:
    """Convert a timezone-naive UTC timestamp to local time in the reporting time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(REPORTING_ZONE), utc_timestamp)


def parse_reporting_timestamp(cell: ColumnOrName) -> Column:
    """Parse an ISO timestamp into the reporting time zone. Values without `Z` or an offset are assumed to be in it."""
    timestamp_str = trimmed(cell)
    date, time, zone = (
        F.regexp_extract(timestamp_str, _TIMESTAMP_PATTERN, group)
        for group in (1, 2, 3)
    )
    naive_timestamp = F.concat_ws(" ", date, time).try_cast("timestamp_ntz")
    offset = (
        F.when(zone == "Z", "00:00").otherwise(zone).try_cast("interval hour to minute")
    )
    return F.when(zone == "", naive_timestamp).otherwise(
        utc_to_reporting_time(naive_timestamp - offset)
    )
