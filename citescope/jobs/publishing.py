"""Write-audit-publish: write a run's output, validate it, and only then make it visible."""

import logging
from collections.abc import Callable, Collection
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.errors import ConstraintError, EmptyResultError, HistoryLossError
from citescope.functions.cells import parse_reporting_timestamp
from citescope.functions.text import trim_or_null
from citescope.jobs.exports import Export
from citescope.jobs.run import Run
from citescope.operators.conform import UNMAPPED_COUNTRY
from citescope.operators.geography import is_unmapped, with_geography
from citescope.operators.merging import (
    exclude_refetched_citations,
    exclude_replaced_countries,
    exclude_overlapping_prompts,
    except_all_by_key,
)
from citescope.operators.quality import Outlined, check_constraints, require_mapped
from citescope.plans.concurrency import run_concurrently
from citescope.plans.staging import estimate_source_bytes
from citescope.sources import country_slices
from citescope.sources.country_slices import (
    NO_COUNTRY,
    country_part,
    sort_files_by_date,
    assign_country_slices,
)
from citescope.sources.datasets import (
    SLICE,
    PendingChange,
    Dataset,
    ReplacedSliceSelector,
)
from citescope.sources.tables import (
    CITATIONS,
    FACTS,
    LOAD_DATE,
    PROMPTS,
    FieldKind,
    Table,
)

log = logging.getLogger(__name__)

DISPLACED_REASON = "replaced without being pulled again"


def merge_prompts(
    target: Dataset, new_df: DataFrame, allow_duplicates: bool = True
) -> DataFrame:
    """Return the new prompts plus the stored prompts whose countries don't overlap with theirs.

    A stored prompt without a country never overlaps. If it reappears in `new_df`, the stored copy is dropped unless
    `allow_duplicates` is set.
    """
    retained_df = (
        exclude_overlapping_prompts(target.read(), new_df)
        if target.exists()
        else new_df.limit(0)
    )
    return (
        retained_df
        if allow_duplicates
        else except_all_by_key(retained_df, new_df, F.struct(*PROMPTS.columns))
    ).unionByName(new_df)


class Publication:
    """The pending writes of one job. `commit` stages and validates them all before making them visible."""

    def __init__(self, run: Run):
        self.run = run
        self._stamp = run.load_date.isoformat(sep=" ", timespec="microseconds")
        self._quarantine_slice = f"{run.load_date:%Y%m%dT%H%M%S.%f}"
        self._exports: list[Export] = []
        self._rejected: dict[str, DataFrame] = {}
        self._writes: list[Callable[[], None]] = []
        self._changes: list[PendingChange] = []
        self._checked: set[str] = set()
        self._outlines: dict[Table, DataFrame] = {}

    def formatted(
        self, df: DataFrame, table: Table, target: Dataset, *extra_columns: str
    ) -> DataFrame:
        """Select the table's columns in the target's types, plus `load_date` from `df` if present, else from the run."""
        load_date = F.col(LOAD_DATE) if LOAD_DATE in df.columns else F.lit(self._stamp)
        if target.is_csv:
            return df.select(
                *extra_columns, *table.as_text(), load_date.alias(LOAD_DATE)
            )
        typed_columns = (field.stored() for field in table.fields)
        return df.select(
            *extra_columns,
            *typed_columns,
            load_date.cast("timestamp_ntz").alias(LOAD_DATE),
        )

    def write(
        self,
        target: Dataset,
        df: DataFrame,
        replaces: ReplacedSliceSelector | None = None,
        metadata: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Queue a write for `commit` (see `Dataset.prepare`). `check` receives the target's full post-write contents."""

        def prepare() -> None:
            self._changes.append(change := target.prepare(df, replaces, metadata))
            if check:
                check(change.read())

        if replaces:
            target.check_layout(df)
        self._writes.append(prepare)

    def constraints_of(self, table: Table) -> Callable[[DataFrame], None] | None:
        """Return a check that reports the table's constraint violations.

        Later calls for the same table return None, so only the first of its typed and CSV copies is checked.
        """
        if table.name in self._checked:
            return None
        self._checked.add(table.name)
        return partial(self._check, table)

    def _check(self, table: Table, df: DataFrame) -> None:
        outlined = Outlined.of(df, table)
        self.run.report.constraints[table.name] = check_constraints(outlined, table)
        # A fact table with no files is read from a fallback source, so this outline can't be reused for it.
        if estimate_source_bytes(df):
            self._outlines[table] = outlined.outline

    def facts_in_outline(
        self, read_fact: Callable[[Table], DataFrame]
    ) -> list[DataFrame]:
        """Return both fact tables for building dimensions, using the outline saved by `commit` or else `read_fact`."""
        return [
            self._outlines[fact] if fact in self._outlines else read_fact(fact)
            for fact in FACTS
        ]

    def reject(self, name: str, df: DataFrame) -> None:
        """Queue rows for quarantine. Without a `reason` column, the reason defaults to an unmapped country."""
        self._rejected[name] = (
            df
            if "reason" in df.columns
            else df.withColumn("reason", F.lit(UNMAPPED_COUNTRY))
        )

    def admit(self, export: Export) -> None:
        """Register an export for `commit` to check for empty markets, unmapped countries and displaced history."""
        self._exports.append(export)
        if export.unmapped is not None:
            self.reject(export.table.name, export.unmapped)
        if export.displaced is not None:
            self.reject(
                _displaced_name(export),
                export.displaced.withColumn("reason", F.lit(DISPLACED_REASON)),
            )

    def write_market_files(self, export: Export) -> None:
        """Overwrite the CSV export of each non-empty market. Part files follow the table's sort order."""
        target = self.run.warehouse.market_files(export.table)
        sorted_df = export.sorted_rows().withColumnRenamed("market", SLICE)
        self.write(
            target, self.formatted(sorted_df, export.table, target, SLICE), replaces=set
        )

    def replace_countries(self, target: Dataset, export: Export) -> None:
        """Overwrite the countries in the export and keep all others. Rows without a country are appended.

        Only those countries' files are written, skipping slices that the export leaves untouched. A target that
        isn't partitioned by country yet is fully rewritten once, including the existing rows that are retained.
        """
        fact = export.table
        stored_slices = set(target.version().slices)
        packed_df = export.packed_by_country().withColumn(
            "country", trim_or_null("country")
        )
        packed_df = assign_country_slices(packed_df, export.settled)
        if not target.is_csv:
            packed_df = packed_df.withColumns(
                {f.name: f.stored() for f in fact.fields if f.kind is FieldKind.METRIC}
            )
        output_df = self.formatted(export.unpack(packed_df), fact, target, SLICE)
        allow_duplicates = not (self.run.keep_history and fact is CITATIONS)

        def select_replaced_slices(written_slices: Collection[str]) -> set[str]:
            countries = set(map(country_part, [*written_slices, *export.untouched])) - (
                {NO_COUNTRY} if allow_duplicates else set()
            )
            return {
                name
                for name in stored_slices - export.untouched
                if country_part(name) in countries
            }

        if is_partitioned := country_slices.is_sliced_by_country(target):
            retained_df = None if allow_duplicates else target.read([NO_COUNTRY])
        elif (
            existing_df := target.read() if stored_slices else self.run.shared(fact)
        ).inputFiles():
            retained_df = exclude_replaced_countries(
                self._resolved(existing_df, fact), export.outline
            )
        else:
            retained_df = None
        if retained_df is not None:
            if not allow_duplicates:
                retained_df = exclude_refetched_citations(
                    retained_df, export.changed_rows, F.isnull(trim_or_null("country"))
                )
            retained_df = assign_country_slices(
                country_slices.repartition_by_country(retained_df)
            )
            output_df = output_df.unionByName(
                self.formatted(retained_df, fact, target, SLICE)
            )
        self.write(
            target,
            sort_files_by_date(output_df),
            select_replaced_slices if is_partitioned else None,
            check=self.constraints_of(fact),
        )

    def _resolved(self, existing_df: DataFrame, fact: Table) -> DataFrame:
        """Convert stored rows to the current schema, preserving load dates and rejecting unmapped countries."""
        parsed_load_date = parse_reporting_timestamp(
            F.col(LOAD_DATE).cast("string")
            if LOAD_DATE in existing_df.columns
            else F.lit("")
        )
        load_date = F.coalesce(
            parsed_load_date.cast("string"), F.lit(self._stamp)
        ).alias(LOAD_DATE)
        resolved_df = fact.read_cells(
            with_geography(existing_df, self.run.inputs.regions)
        ).select(*fact.columns, load_date)
        self.reject(
            f"{fact.name}_stored",
            resolved_df.filter(is_unmapped()).select(fact.as_text()),
        )
        return resolved_df.filter(~is_unmapped())

    def commit(self) -> None:
        """Quarantine rejected rows, then stage and commit the writes.

        No write becomes visible if staging fails or a strict run aborts.
        """
        audit_steps = [
            partial(self._quarantine, name, rejected_df)
            for name, rejected_df in self._rejected.items()
        ]
        audit_steps.append(self._empty_markets)
        try:
            with ExitStack() as stack:
                if self.run.strict:
                    run_concurrently(self.run.spark, audit_steps)
                    self._require_complete()
                for export in self._exports:
                    stack.enter_context(export.being_written())
                run_concurrently(
                    self.run.spark,
                    self._writes if self.run.strict else [*self._writes, *audit_steps],
                )
            self._report()
        except Exception:
            for change in self._changes:
                change.discard()
            raise
        run_concurrently(self.run.spark, (change.commit for change in self._changes))

    def quarantined(self, name: str) -> DataFrame:
        """Return the rows that `commit` quarantined under `name`."""
        return self.run.warehouse.quarantine(name).read([self._quarantine_slice])

    def _require_complete(self) -> None:
        for quarantined_df in map(self.quarantined, self._rejected):
            if "country" in quarantined_df.columns:
                require_mapped(
                    quarantined_df.filter(F.col("reason") == UNMAPPED_COUNTRY)
                )
        if empty_markets := self._empty_markets():
            raise EmptyResultError(
                f"There is nothing to publish for {', '.join(empty_markets)}"
            )

    def _report(self) -> None:
        report, errors = self.run.report, []
        for export in self._exports:
            name = _displaced_name(export)
            has_displaced_rows = (
                name in self._rejected
                and self.run.warehouse.quarantine(name).folders(
                    [self._quarantine_slice]
                )
            )
            report.displaced[export.table.name] = count = (
                self.quarantined(name).count() if has_displaced_rows else 0
            )
            if count:
                errors.append(
                    HistoryLossError(
                        f"{count} older rows of {export.table.name} are {DISPLACED_REASON}"
                    )
                )
        if violations := [
            result
            for name in sorted(self._checked)
            for result in report.constraints[name]
            if result.bad_rows
        ]:
            errors.append(ConstraintError("; ".join(map(str, violations))))
        for error in errors:
            if self.run.strict:
                raise error
            log.warning("%s", error)

    def _empty_markets(self) -> list[str]:
        return [
            f"{export.table.name} of {slug}"
            for export in self._exports
            for slug in export.empty_markets
        ]

    def _quarantine(self, name: str, df: DataFrame) -> None:
        target = self.run.warehouse.quarantine(name)
        target.replace_slices(df.withColumn(SLICE, F.lit(self._quarantine_slice)))
        for folder in target.folders([self._quarantine_slice]):
            log.warning("Rows of %s were set aside in %s", name, folder)


def _displaced_name(export: Export) -> str:
    return f"{export.table.name}_displaced"


def build_fact_publication(run: Run, export: Export) -> Publication:
    """Build a publication that writes each market's CSV export and the exported countries in the shared table."""
    publication = Publication(run)
    publication.admit(export)
    if run.tables:
        publication.replace_countries(run.warehouse.table(export.table), export)
    if run.files:
        publication.write_market_files(export)
    return publication
