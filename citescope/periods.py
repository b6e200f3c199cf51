"""Date ranges covered by a run."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_ZONE = "America/Toronto"


def reporting_now() -> datetime:
    """Return the current time in the reporting time zone as a naive datetime."""
    return datetime.now(ZoneInfo(REPORTING_ZONE)).replace(tzinfo=None)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    def contains(self, date_column: str = "date") -> Column:
        """Return whether the date column falls within the period, or null if the date is null."""
        return F.col(date_column).between(F.lit(self.first), F.lit(self.last))

    def onward(self) -> "Period":
        """Return an open-ended period with the same start date."""
        return Period(self.first, date.max - timedelta(days=1))

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]


@dataclass(frozen=True)
class Calendar:
    """A run date and the periods derived from it.

    The provider's data for the run date is still incomplete, so every period ends the day before.
    """

    run_day: date
    start: date = date(2026, 9, 1)
    lookback_days: int = 30

    @classmethod
    def today(cls, **options) -> "Calendar":
        return cls(reporting_now().date(), **options)

    @property
    def yesterday(self) -> date:
        return self.run_day - timedelta(days=1)

    @property
    def scan(self) -> Period:
        """The period covering every complete day since reporting began."""
        return Period(self.start, self.yesterday)

    @property
    def lookback(self) -> Period:
        """The trailing window of complete days used to rank brands."""
        return Period(
            max(self.start, self.run_day - timedelta(days=self.lookback_days)),
            self.yesterday,
        )


# The named queries use a fixed run date so that their results are reproducible.
SNAPSHOT = Calendar(run_day=date(2026, 11, 10))
