"""Read the tables in a run's input folder."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property, partial, reduce
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.errors import SettingsError, UsageError
from citescope.functions.domains import PublicSuffixes
from citescope.functions.literals import create_literal_df
from citescope.functions.social import SocialSites
from citescope.plans.staging import repartition_scan
from citescope.settings import Markets, Regions, registry_suffixes
from citescope.sources import schemas
from citescope.sources.csv_files import read_domain_list
from citescope.sources.datasets import Dataset
from citescope.sources.setting_files import SettingsFile, read_suffix_list
from citescope.sources.storage import Location
from citescope.sources.tables import CITATIONS, LOAD_DATE, SCORES, Table
from citescope.sources.warehouse import Warehouse

# Maps a stable batch ID to a function that lazily reads that batch of answers.
AnswerBatches = Mapping[str, Callable[[], DataFrame]]

_STORED_FACTS = {"stored_scores": SCORES, "stored_citations": CITATIONS}


def _to_export_cells(df: DataFrame, fact: Table) -> DataFrame:
    """Cast a published fact table's columns to strings, as in an export, adding `seq` if the table has a key."""
    seq_columns = [F.monotonically_increasing_id().alias("seq")] if fact.key else []
    return df.select(*seq_columns, *fact.as_text(), F.col(LOAD_DATE).cast("string"))


class Inputs:
    """Reads each input table from `NAME.parquet` (one or more files) plus the dataset `NAME` that jobs append to.

    Answers and stored facts go through `repartition_scan` for per-row string processing; use `scan` for simple
    counts. If a `published` warehouse is given, stored facts are read from it. To replay an earlier run, `as_of`
    excludes records that the provider delivered at or after that time (UTC).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        published: Warehouse | None = None,
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._published = published
        self._as_of = as_of

    @classmethod
    def of(cls, spark: SparkSession, folder: "Folder") -> "Inputs":
        return folder if isinstance(folder, cls) else cls(spark, folder)

    def dataset(self, name: str) -> Dataset:
        return Dataset(self.folder / name)

    def has(self, name: str) -> bool:
        return (self.folder / f"{name}.parquet").exists() or self.dataset(name).exists()

    def scan(self, name: str) -> DataFrame:
        """Read one of the `schemas.INPUT_TABLES` without repartitioning it."""
        if (
            self._published
            and name in _STORED_FACTS
            and (fact := self._published.current(_STORED_FACTS[name]))
        ):
            return _to_export_cells(fact.read(), _STORED_FACTS[name])

        location = self.folder / f"{name}.parquet"
        schema = schemas.INPUT_TABLES[name]
        paths = [location.path] if location.exists() else []
        if paths or self.dataset(name).exists():
            return self.spark.read.schema(schema).parquet(
                *paths, *self.dataset(name).folders()
            )
        if name in schemas.OPTIONAL_TABLES:
            return create_literal_df(self.spark, [], schema)
        raise UsageError(f"There is no table {name} in {self.folder}")

    def as_of(self, cutoff: datetime) -> "Inputs":
        return Inputs(self.spark, self.folder, self._published, cutoff)

    def _delivered(self, df: DataFrame) -> DataFrame:
        if self._as_of is None:
            return df
        return df.filter(
            F.col("pulled_at") < F.lit(self._as_of.isoformat()).cast("timestamp_ntz")
        )

    def _setting(self, name: str, file_df: DataFrame | None) -> DataFrame:
        if file_df is not None and self.has(name):
            raise SettingsError(
                f"{self.folder} has {name} both as a table and in a text file; keep only one"
            )
        return self.scan(name) if file_df is None else file_df

    @cached_property
    def _settings_file(self) -> SettingsFile:
        return SettingsFile(self.folder / "settings.toml")

    @cached_property
    def market_table(self) -> DataFrame:
        return self._setting("markets", self._settings_file.markets())

    @cached_property
    def country_regions(self) -> DataFrame:
        return self._setting("country_regions", self._settings_file.country_regions())

    @cached_property
    def markets(self) -> Markets:
        return Markets.from_table(self.market_table)

    @cached_property
    def regions(self) -> Regions:
        return Regions.from_table(self.country_regions)

    @cached_property
    def suffixes(self) -> PublicSuffixes:
        suffix_list_df = read_suffix_list(self.folder / "public_suffix_list.dat")
        return registry_suffixes(self._setting("suffix_rules", suffix_list_df))

    @cached_property
    def social(self) -> SocialSites:
        return self._settings_file.social_sites()

    @cached_property
    def topic_catalog(self) -> DataFrame:
        return self.scan("topic_catalog")

    @cached_property
    def prompt_catalog(self) -> DataFrame:
        return self.scan("prompt_catalog")

    @cached_property
    def answers(self) -> DataFrame:
        return self._delivered(repartition_scan(self.scan("answers")))

    def answer_batches(self, files_per_batch: int = 20_000) -> AnswerBatches:
        """Split the answer files into batches. Each batch ID is a hash of its file paths and changes with them."""
        files = sorted(self.answers.inputFiles())
        batches = [
            files[start : start + files_per_batch]
            for start in range(0, len(files), files_per_batch)
        ]

        def read_batch(batch: list[str]) -> DataFrame:
            if len(batch) == len(files):
                return self.answers
            return self._delivered(
                repartition_scan(
                    self.spark.read.schema(schemas.ANSWERS).parquet(
                        *map(unquote, batch)
                    )
                )
            )

        return {
            sha256(" ".join(batch).encode()).hexdigest(): partial(read_batch, batch)
            for batch in batches or [[]]
        }

    @cached_property
    def visibility_records(self) -> DataFrame:
        return self._delivered(self.scan("visibility_records"))

    @cached_property
    def sentiment_records(self) -> DataFrame:
        return self._delivered(self.scan("sentiment_records"))

    @cached_property
    def author_lookups(self) -> DataFrame:
        return self.scan("author_lookups")

    @cached_property
    def stored_scores(self) -> DataFrame:
        return repartition_scan(self.scan("stored_scores"))

    @cached_property
    def stored_citations(self) -> DataFrame:
        return repartition_scan(self.scan("stored_citations"))

    @cached_property
    def citation_domains(self) -> DataFrame:
        """The citation_domains table, falling back to each market's `citation_domains/MARKET.csv`."""
        domains_df = self.scan("citation_domains")
        if self.has("citation_domains"):
            return domains_df
        market_dfs = (
            read_domain_list(
                self.spark, f"{self.folder}/citation_domains/{slug}.csv", slug
            )
            for slug in self.markets.slugs
        )
        return reduce(DataFrame.unionByName, market_dfs, domains_df)


# The input to a named query: an input folder path or an existing `Inputs` instance.
Folder = str | Inputs
