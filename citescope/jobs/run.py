"""Options and state shared by all jobs in a run."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citescope.errors import UsageError
from citescope.functions.literals import create_literal_df
from citescope.operators.authors import AuthorDirectory
from citescope.operators.geography import with_geography
from citescope.operators.merging import exclude_replaced_countries
from citescope.operators.quality import ConstraintResult
from citescope.operators.selection import TOP_BRANDS
from citescope.periods import Calendar, reporting_now
from citescope.plans.staging import create_scratch_folder
from citescope.settings import Markets
from citescope.sources.country_slices import read_countries
from citescope.sources.datasets import Dataset
from citescope.sources.inputs import Folder, Inputs
from citescope.sources.tables import FACTS, SCORES, Table
from citescope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Data quality results for each table a run publishes. Populated before a strict run aborts.

    Attributes:
        constraints: Per table, the number of rows in the merged table that violate each constraint.
        displaced: Per table, the number of older rows overwritten without their dates being refetched.
    """

    constraints: dict[str, list[ConstraintResult]] = field(default_factory=dict)
    displaced: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Run:
    """The context for a single run of one or more jobs.

    Attributes:
        calendar: The run date and the periods derived from it. Defaults to today in Toronto.
        only_markets: Slugs of the markets to process. Defaults to all markets.
        strict: Fail without publishing, instead of warning, on an unmapped country, an empty market, a constraint
            violation or displaced history.
        keep_history: Retain older citations that a fetch would overwrite, and skip rows without a date or country
            if they are already stored.
        files: Write CSV exports.
        tables: Write typed tables.
        top_brands: The number of brands in each topic's top lists.
        directory: The lookup source for missing authors. Defaults to the inputs' recorded responses.
        adopts: The fact tables that an empty warehouse bootstraps from the inputs' stored exports.
        brand_history: Scores used to derive a brand catalog for markets without one. Defaults to the stored scores.
        load_date: The load timestamp applied to every written row, in Toronto local time.
        report: Collects the run's data quality results for the caller.
    """

    inputs: Inputs
    warehouse: Warehouse
    calendar: Calendar = field(default_factory=Calendar.today)
    only_markets: Sequence[str] | None = None
    strict: bool = False
    keep_history: bool = False
    files: bool = True
    tables: bool = True
    top_brands: int = TOP_BRANDS
    directory: AuthorDirectory | None = None
    adopts: Sequence[Table] = FACTS
    brand_history: DataFrame | None = None
    load_date: datetime = field(default_factory=reporting_now)
    report: RunReport = field(default_factory=RunReport)

    def __post_init__(self):
        if not (self.files or self.tables):
            raise UsageError("A run must write files, tables or both")
        if self.only_markets is not None and not self.markets.slugs:
            raise UsageError("A run needs at least one market")

    @classmethod
    def trial(
        cls, spark: SparkSession, folder: Folder, calendar: Calendar, **options
    ) -> "Run":
        """Create a run that executes every step but publishes to a scratch warehouse."""
        return cls(
            Inputs.of(spark, folder),
            Warehouse(spark, create_scratch_folder(spark)),
            calendar,
            **options
        )

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @cached_property
    def markets(self) -> Markets:
        return (
            self.inputs.markets
            if self.only_markets is None
            else self.inputs.markets.only(self.only_markets)
        )

    def targets(self, table: Table) -> list[Dataset]:
        """Return the shared datasets that this run publishes the table to."""
        candidates = (
            (self.tables, self.warehouse.table(table)),
            (self.files, self.warehouse.files(table)),
        )
        return [dataset for is_enabled, dataset in candidates if is_enabled]

    def stored(
        self, fact: Table, countries: Collection[str] | None = None
    ) -> DataFrame:
        """Read the fact table's current rows, which may be typed or strings and may use the legacy schema.

        A run that writes tables prefers the typed table. Otherwise the CSV files are read, with unmerged market
        exports overriding their countries. `countries` is a pruning hint: other countries may or may not be returned.
        """
        if self.tables and self.warehouse.table(fact).version().slices:
            return read_countries(self.warehouse.table(fact), countries)
        shared_df = self.shared(fact, countries)
        pending_exports = self.warehouse.market_files(fact)
        if not pending_exports.version().slices:
            return shared_df
        existing_df, new_df = (
            with_geography(df, self.inputs.regions)
            for df in (shared_df, pending_exports.read())
        )
        retained_df = exclude_replaced_countries(existing_df, new_df)
        return (
            fact.typed(retained_df)
            .select(fact.columns)
            .unionByName(fact.typed(new_df).select(fact.columns))
        )

    def shared(
        self, fact: Table, countries: Collection[str] | None = None
    ) -> DataFrame:
        """Read the shared fact from the first available source: CSV files, typed table, or the inputs' stored export."""
        for dataset in (self.warehouse.files(fact), self.warehouse.table(fact)):
            if dataset.version().slices:
                return read_countries(dataset, countries)
        if fact not in self.adopts:
            return create_literal_df(self.spark, [], fact.stored_schema)
        return (
            self.inputs.stored_scores
            if fact is SCORES
            else self.inputs.stored_citations
        )
