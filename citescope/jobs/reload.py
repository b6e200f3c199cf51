"""Load CSV exports into the typed tables without fetching from the provider."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.literals import create_literal_df
from citescope.jobs.publishing import Publication
from citescope.jobs.run import Run
from citescope.operators.conform import conform
from citescope.operators.quality import require_unique_key
from citescope.plans.concurrency import run_concurrently
from citescope.plans.joins import broadcast_if_small
from citescope.plans.ordering import add_row_number
from citescope.plans.staging import stage
from citescope.sources.country_slices import (
    repartition_by_country,
    sort_files_by_date,
    assign_country_slices,
)
from citescope.sources.csv_files import (
    LINE_BITS,
    read_header,
    read_large_csv,
    with_positions,
)
from citescope.sources.datasets import SLICE
from citescope.sources.storage import Location
from citescope.sources.tables import FACTS, LOAD_DATE, TABLES, Table

_REPORT_SCHEMA = "table_name string, status string, rows_read bigint, rows_rejected bigint, rows_loaded bigint"


class _StagedExport(NamedTuple):
    """A CSV export: `lines` holds its staged rows with `seq`, and `to_rewrite` its rows for an order-preserving rewrite."""

    lines: DataFrame
    to_rewrite: DataFrame


def load_table(publication: Publication, table: Table, raw_df: DataFrame) -> None:
    """Overwrite a typed table with the conformed rows, subject to a unique key check, and quarantine rejected rows."""
    run = publication.run
    conformed = conform(raw_df, table, run.inputs.regions)
    target = run.warehouse.table(table)
    output_df = publication.formatted(conformed.rows, table, target)
    check = partial(require_unique_key, table=table) if table.key else None
    if table in FACTS:
        output_df = sort_files_by_date(
            assign_country_slices(repartition_by_country(output_df))
        )
    publication.write(target, output_df, check=check)
    publication.reject(
        _quarantine_name(table), conformed.rejected.select(*table.columns, "reason")
    )


def _quarantine_name(table: Table) -> str:
    return f"{table.name}_loaded"


def reload_tables(
    run: Run, export_folder: str | None = None, create_only: bool = False
) -> DataFrame:
    """Create missing tables, load each table that has an export, and return one report row per table.

    Exports are read from `TABLE.csv` in `export_folder` if given, otherwise from the warehouse's shared files. In both
    cases the warehouse's files are rewritten with the same rows in the same order and the tables' load date.
    """
    for table in TABLES:
        run.warehouse.table(table).create(table.stored_schema)
    tables_to_load = () if create_only else TABLES
    staged_exports = run_concurrently(
        run.spark,
        (partial(_read_export, run, table, export_folder) for table in tables_to_load),
    )
    exports = {
        table: export for table, export in zip(tables_to_load, staged_exports) if export
    }

    publication = Publication(run)
    for table, (staged_df, rewrite_df) in exports.items():
        load_table(publication, table, staged_df)
        csv_dataset = run.warehouse.files(table)
        publication.write(
            csv_dataset,
            publication.formatted(
                rewrite_df.drop(LOAD_DATE),
                table,
                csv_dataset,
                *{SLICE} & {*rewrite_df.columns},
            ),
        )
    publication.commit()

    def build_report_row(table: Table) -> dict:
        if table not in exports:
            return {
                "table_name": table.name,
                "status": "skipped",
                "rows_read": 0,
                "rows_rejected": 0,
                "rows_loaded": 0,
            }
        return {
            "table_name": table.name,
            "status": "loaded",
            "rows_read": exports[table].lines.count(),
            "rows_rejected": publication.quarantined(_quarantine_name(table)).count(),
            "rows_loaded": run.warehouse.table(table).read().count(),
        }

    return create_literal_df(
        run.spark,
        run_concurrently(
            run.spark, (partial(build_report_row, table) for table in TABLES)
        ),
        _REPORT_SCHEMA,
    )


def _read_export(
    run: Run, table: Table, export_folder: str | None
) -> _StagedExport | None:
    """Read and stage the table's export, if any. A missing `seq` column is derived from file and line order."""
    if export_folder is None:
        csv_dataset = run.warehouse.files(table)
        raw_df = with_positions(csv_dataset.read()) if csv_dataset.exists() else None
    else:
        path = Location(run.spark, export_folder) / f"{table.name}.csv"
        raw_df = (
            read_large_csv(run.spark, [path.path], read_header(run.spark, path.path))
            if path.exists()
            else None
        )
    if raw_df is None:
        return None

    columns = raw_df.drop("_piece", "_line").columns
    table.check_columns(columns)
    if "seq" in columns:
        staged_df = stage(
            raw_df.select(columns).withColumn("seq", F.col("seq").cast("bigint"))
        )
        return _StagedExport(staged_df, staged_df.orderBy("seq"))

    staged_df = stage(raw_df)
    split_order_df = broadcast_if_small(
        stage(
            add_row_number(
                staged_df.select("_piece").distinct(), [], ["_piece"], "_place"
            )
        )
    )
    seq = F.shiftleft("_place", LINE_BITS) + F.col("_line")
    # Each input split is rewritten by the task that reads it, into a folder named after the split's position.
    partitioned_df = raw_df.join(split_order_df, "_piece").withColumn(
        SLICE, F.format_string("lines%08d", "_place")
    )
    numbered_df = staged_df.join(split_order_df, "_piece").select(
        seq.alias("seq"), *columns
    )
    return _StagedExport(
        numbered_df, partitioned_df.sortWithinPartitions(SLICE, "_line")
    )
