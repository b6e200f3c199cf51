"""Exceptions that abort a job. None of them leaves a published table partially written."""


class CitescopeError(Exception):
    """Base class for all errors that the library raises intentionally."""


class UsageError(CitescopeError):
    """Raised when options conflict with each other or with the warehouse state."""


class SettingsError(CitescopeError):
    """Raised when the markets, region map, suffix list or Spark session are misconfigured."""


class UnmappedCountryError(CitescopeError):
    """Raised in strict mode when countries have no region mapping."""

    def __init__(self, countries: list[str]):
        super().__init__(f"No region is configured for: {', '.join(countries)}")
        self.countries = countries


class EmptyResultError(CitescopeError):
    """Raised in strict mode when a market has no rows to publish."""


class SchemaMismatchError(CitescopeError):
    """Raised when the columns of a file or DataFrame don't match the target table's schema."""


class CheckpointError(CitescopeError):
    """Raised when a checkpoint references rows that no longer exist."""


class ConcurrentWriteError(CitescopeError):
    """Raised when another writer modifies a dataset before the current write commits."""


class ConstraintError(CitescopeError):
    """Raised in strict mode when the output has duplicate keys, missing dates or text too long for its column."""


class HistoryLossError(CitescopeError):
    """Raised in strict mode when a run would overwrite stored rows for dates it didn't pull."""
