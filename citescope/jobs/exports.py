"""Job outputs, and how they are partitioned and sorted for writing."""

from collections import Counter
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from citescope.operators.catalogs import report_missing_markets
from citescope.plans.staging import reuse_shuffle, estimate_tasks_for_bytes
from citescope.settings import Markets
from citescope.sources.country_slices import repartition_by_country
from citescope.sources.tables import Table

# Per-cell memory overhead in a sort, in addition to the cell's text.
_BYTES_PER_CELL = 16

# A country below this share of its market would produce a small file in each of the market's range partitions.
_RARE_SHARE = 0.02


@dataclass(frozen=True)
class Export:
    """New rows to publish to one table for a set of markets.

    Attributes:
        packed: Rows with `market` and the table's columns, or a compact form that a subclass unpacks.
        unmapped: Rows excluded because their country has no region mapping.
        displaced: Stored rows that the export overwrites even though it doesn't cover their dates.
        untouched: Slices of the shared table that are included in the export unchanged.
        changed: Packed rows outside the `untouched` slices. Only set if there are such slices.
        settled: The `SettledDays.label` of a row that a later refresh may leave unchanged.
        filled_markets: Markets known to be non-empty without a scan.
    """

    table: Table
    markets: Markets
    packed: DataFrame
    unmapped: DataFrame | None = None
    displaced: DataFrame | None = None
    untouched: frozenset[str] = frozenset()
    changed: DataFrame | None = None
    settled: Column | None = None
    filled_markets: frozenset[str] = frozenset()

    @cached_property
    def rows(self) -> DataFrame:
        return self.unpack(self.packed).select("market", *self.table.columns)

    @property
    def outline(self) -> DataFrame:
        """Rows covering each market's dimension values. Defaults to `packed`; subclasses may return fewer rows."""
        return self.packed

    @property
    def changed_rows(self) -> DataFrame:
        return self.packed if self.changed is None else self.changed

    @cached_property
    def empty_markets(self) -> list[str]:
        """Markets with no rows. Nothing is published for them, so their existing rows are preserved."""
        markets_to_check = self.markets.only(
            set(self.markets.slugs) - self.filled_markets
        )
        description = f"rows for {self.table.name}; none are published"
        return (
            report_missing_markets(self.outline, markets_to_check, description)
            if markets_to_check.slugs
            else []
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Expand packed rows into table rows. Prefer to run conversions and shuffles before this step."""
        return packed

    def being_written(self) -> AbstractContextManager[None]:
        """Return a context manager that wraps all writes of the export, so subclasses can retain shared data."""
        return nullcontext()

    def packed_by_country(self) -> DataFrame:
        """Return the packed rows missing from the shared table, repartitioned to a few countries per task."""
        return repartition_by_country(self.changed_rows)

    def sorted_rows(self) -> DataFrame:
        """Return the rows sorted by market, then by the table's sort keys."""
        # Many rows can share a sort key. Using the input partition ID as a tiebreaker lets the sort split them.
        tagged_df = self.rows.withColumn("_tie", F.spark_partition_id())
        return tagged_df.orderBy("market", *self.table.order, "_tie").drop("_tie")


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in bytes during a sort."""
    cell_sizes = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in rows.columns
    ]
    return sum(cell_sizes) + _BYTES_PER_CELL * len(cell_sizes)


class RangePartitionedRows:
    """Rows of a large fact table, range-partitioned by market and sort keys in one shuffle shared by all writes.

    Partitions are sized by the rows' in-memory size, which is many times their compressed size, so that
    sorting a partition doesn't spill to disk.
    """

    def __init__(
        self, rows: DataFrame, table: Table, summary_df: DataFrame | None = None
    ):
        """Pass a `summary_df` with `estimate_row_bytes` totals in a `bytes` column to avoid scanning the rows."""
        self._rows = rows
        self._order = ["market", *table.order]
        self._outline = (
            rows.withColumn("bytes", estimate_row_bytes(rows))
            if summary_df is None
            else summary_df
        )
        self._place = F.xxhash64("market", "country")

    def in_order(self) -> DataFrame:
        return self._ranges.sortWithinPartitions(*self._order)

    def by_country(self) -> DataFrame:
        """Return the rows partitioned to a few countries per task. Only rare countries' rows are reshuffled."""
        market_bytes = Counter()
        for market, _, size in self._sizes:
            market_bytes[market] += size
        common_keys = [
            key
            for market, key, size in self._sizes
            if size >= _RARE_SHARE * market_bytes[market]
        ]
        if len(common_keys) == len(self._sizes):
            return self._ranges
        is_common = self._place.isin(common_keys)
        return self._ranges.filter(is_common).unionByName(
            repartition_by_country(self._ranges.filter(~is_common))
        )

    @cached_property
    def _sizes(self) -> list[Row]:
        """Estimated size in bytes of each (market, country) pair."""
        return (
            self._outline.groupBy("market", self._place).agg(F.sum("bytes")).collect()
        )

    @cached_property
    def _ranges(self) -> DataFrame:
        num_partitions = estimate_tasks_for_bytes(
            self._rows, sum(size for _, _, size in self._sizes)
        )
        # Break ties by input partition ID so that rows with equal sort keys can be split across partitions.
        tagged_df = self._rows.withColumn("_tie", F.spark_partition_id())
        return reuse_shuffle(
            tagged_df.repartitionByRange(num_partitions, *self._order, "_tie").drop(
                "_tie"
            )
        )
