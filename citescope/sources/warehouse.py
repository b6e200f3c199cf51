"""Storage layout for the datasets that the jobs publish."""

from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import SparkSession

from citescope.sources.datasets import Dataset, PublishedDataset
from citescope.sources.storage import Location
from citescope.sources.tables import Table


class Warehouse:
    """A folder on shared storage that holds one dataset per table and purpose."""

    def __init__(self, spark: SparkSession, root: object):
        self.root = Location(spark, root)

    def table(self, table: Table) -> PublishedDataset:
        """Return the typed table shared by all markets, published at `tables/TABLE/current`."""
        return PublishedDataset(self.root / "tables" / table.name)

    def files(self, table: Table) -> PublishedDataset:
        """Return the CSV export shared by all markets, published at `files/TABLE/current`."""
        return PublishedDataset(self.root / "files" / table.name, is_csv=True)

    def current(self, table: Table) -> Dataset | None:
        """Return the typed table if populated, otherwise the shared CSV export, or None if neither is."""
        return next(
            (
                dataset
                for dataset in (self.table(table), self.files(table))
                if dataset.version().slices
            ),
            None,
        )

    def market_files(self, table: Table) -> Dataset:
        """Return the sorted per-market CSV exports, each stored as a slice at `markets/MARKET/TABLE` until merged."""
        markets_dir = self.root / "markets"
        return PublishedDataset(
            self.root / "exports" / table.name,
            True,
            lambda slug: markets_dir / quote(slug, "") / table.name,
        )

    def author_ledger(self) -> Dataset:
        """Return the log of all requests made to social sites, with their responses."""
        return Dataset(self.root / "lookups")

    def quarantine(self, name: str) -> Dataset:
        """Return the dataset of rejected rows and their rejection reasons, with one slice per run."""
        return Dataset(self.root / "quarantine" / name)

    def progress(self, table: Table, markets: Collection[str] | None = None) -> Dataset:
        """Return the completed batches of an unpublished pull, isolated per set of markets (default: all)."""
        return Dataset(
            self.root / "progress" / table.name / "+".join(sorted(markets or ["all"])),
            compression="zstd",
        )

    def stream(self, name: str) -> Dataset:
        """Return a stream's output dataset, which also holds its checkpoint."""
        return Dataset(self.root / "streams" / name)

    def datasets(self, table: Table) -> list[Dataset]:
        """Return all datasets that store the table's rows."""
        progress_datasets = (
            self.progress(table, [name])
            for name in (self.root / "progress" / table.name).names()
        )
        return [
            self.table(table),
            self.files(table),
            self.market_files(table),
            *progress_datasets,
        ]
