"""Migrate fact tables from older schemas to the current one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.errors import SchemaMismatchError
from citescope.functions.cells import reads_true
from citescope.functions.text import is_not_blank
from citescope.operators.conform import UNMAPPED_COUNTRY, ConformResult
from citescope.operators.days import is_typed
from citescope.settings import Markets, Regions
from citescope.sources.tables import LOAD_DATE, SCORES, Table

# Columns added to the fact tables in later schema versions, with their data types.
_ADDED_COLUMNS = {"region": "string", "prompt": "string", LOAD_DATE: "timestamp_ntz"}


def upgrade_schema(
    fact_df: DataFrame, table: Table, markets: Markets, regions: Regions
) -> ConformResult:
    """Migrate a fact table to the current columns and column order, inferring its schema version from its columns.

    A table without `country` stores its countries in `region`. Only null regions are backfilled, so no stored
    value is overwritten and the migration is idempotent.
    """
    if "country" not in fact_df.columns:
        fact_df = fact_df.withColumnRenamed("region", "country")
    target_columns = [
        *(["seq"] if "seq" in fact_df.columns else []),
        *table.columns,
        LOAD_DATE,
    ]
    missing_columns = set(target_columns).difference(fact_df.columns)
    if mismatched_columns := sorted(
        missing_columns.difference(_ADDED_COLUMNS, ["is_owned"])
        | set(fact_df.columns).difference(target_columns)
    ):
        raise SchemaMismatchError(
            f"This is no known layout of {table.name}; it differs in {mismatched_columns}"
        )

    columns_to_add = {
        name: dtype if is_typed(fact_df) else "string"
        for name, dtype in _ADDED_COLUMNS.items()
        if name in missing_columns
    }
    fact_df = fact_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in columns_to_add.items()}
    )
    fact_df = fact_df.withColumn(
        "region", F.coalesce("region", regions.of_country("country"))
    )
    is_unmapped = F.isnull("region") & is_not_blank("country")

    if table is SCORES:
        stored_is_owned = reads_true(F.col("is_owned").cast("string"))
        fact_df = fact_df.withColumns(
            {
                "is_owned": (
                    markets.owns_brand_anywhere("asset")
                    if "is_owned" in missing_columns
                    else stored_is_owned
                ),
                "region": F.coalesce("region", F.when(~is_not_blank("country"), "")),
            }
        )
    fact_df = fact_df.select(target_columns)
    return ConformResult(
        fact_df.filter(~is_unmapped),
        fact_df.filter(is_unmapped).withColumn("reason", F.lit(UNMAPPED_COUNTRY)),
    )
