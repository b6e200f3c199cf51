"""The client's settings: markets, the region map and the suffix list.

These tables are maintained manually and don't grow with the data. Each is collected once, subject to a row
limit, and sent to the executors as literals in the query plan.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from citescope.errors import SettingsError, UsageError
from citescope.functions.domains import PublicSuffixes
from citescope.functions.literals import create_literal_df, map_lookup
from citescope.functions.text import WHITE_SPACE, ColumnOrName, folded, is_true

# Several times the length of the public suffix list, which is by far the largest settings table.
MAX_SETTINGS_ROWS = 50_000


def _collect_settings_rows(table: DataFrame, table_name: str) -> list[Row]:
    rows = table.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise SettingsError(
            f"{table_name} has more than {MAX_SETTINGS_ROWS} rows, too many for a list of settings"
        )
    return rows


def _trim(text: str | None) -> str:
    return (text or "").strip(WHITE_SPACE)


def _normalize(text: str | None) -> str:
    return _trim(text).lower()


def _distinct(values: Iterable[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(value for value in values if value))


@dataclass(frozen=True)
class Market:
    """Settings for one market: its countries, client-owned brands and hosts, and the provider's brand catalog."""

    slug: str
    countries: tuple[str, ...] = ()
    owned_asset: str = ""
    owned_aliases: tuple[str, ...] = ()
    owned_hosts: tuple[str, ...] = ()
    owned_tokens: tuple[str, ...] = ()
    catalog: tuple[tuple[str, bool], ...] = ()

    @classmethod
    def from_row(cls, row: Row) -> "Market":
        """Parse a row of the markets table, dropping blank and duplicate entries."""
        catalog: dict[str, bool] = defaultdict(bool)
        for asset in row.tracked_assets or ():
            if asset is not None and _trim(asset.name):
                catalog[asset.name] |= bool(asset.is_owned)
        return cls(
            slug=row.market,
            countries=_distinct(_trim(country) for country in row.countries.split(",")),
            owned_asset=_trim(row.owned_asset),
            owned_aliases=_distinct(_trim(alias) for alias in row.owned_aliases or ()),
            owned_hosts=_distinct(
                _normalize(host).rstrip(".") for host in row.owned_hosts or ()
            ),
            owned_tokens=_distinct(
                _normalize(token) for token in row.owned_tokens or ()
            ),
            catalog=tuple(catalog.items()),
        )

    @property
    def owned_names(self) -> dict[str, str]:
        """Map each normalized client brand name to its first spelling, preferring the primary brand over aliases."""
        names: dict[str, str] = {}
        for spelling in _distinct((self.owned_asset, *self.owned_aliases)):
            names.setdefault(_normalize(spelling), spelling)
        return names


class Markets:
    """A set of markets, and the expressions that apply their settings to a `market` column."""

    def __init__(self, markets: Iterable[Market]):
        self._markets = sorted(markets, key=lambda market: market.slug)
        self.slugs = [market.slug for market in self._markets]
        self.owners = {
            country: market.slug
            for market in reversed(self._markets)
            for country in market.countries
        }
        self.countries = sorted(self.owners)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Markets":
        return cls(
            Market.from_row(row) for row in _collect_settings_rows(table, "markets")
        )

    def __iter__(self) -> Iterator[Market]:
        return iter(self._markets)

    def only(self, slugs: Iterable[str]) -> "Markets":
        requested_slugs = set(slugs)
        if unknown := sorted(requested_slugs.difference(self.slugs)):
            raise UsageError(
                f"Unknown market: {', '.join(unknown)}. Known: {', '.join(self.slugs)}"
            )
        return Markets(market for market in self if market.slug in requested_slugs)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per market, for reports that also list markets without data."""
        return create_literal_df(
            spark, ({"market": slug} for slug in self.slugs), "market string"
        )

    def includes_row(self) -> Column:
        return F.col("market").isin(self.slugs)

    def of_country(self, country: ColumnOrName) -> Column:
        """Look up a country's market by exact match, taking the first by slug if several match."""
        return map_lookup(self.owners, country)

    def owned_names(self) -> Column:
        """Return the normalized names of the client's brands in the row's market."""
        return map_lookup(
            {market.slug: list(market.owned_names) for market in self},
            "market",
            "array<string>",
        )

    def owns_brand(self, name: ColumnOrName) -> Column:
        return is_true(F.array_contains(self.owned_names(), folded(name)))

    def owns_brand_anywhere(self, name: ColumnOrName) -> Column:
        return is_true(
            folded(name).isin(
                sorted({name for market in self for name in market.owned_names})
            )
        )

    def owns_host(self, host: Column, domain: Column) -> Column:
        """Check if the client owns the host or domain in the row's market. Expects `urls.normalize_host` output for both."""
        slugs_by_rules = defaultdict(list)
        for market in self:
            slugs_by_rules[market.owned_hosts, market.owned_tokens].append(market.slug)

        is_owned = F.lit(False)
        for (hosts, tokens), slugs in slugs_by_rules.items():
            conditions = [host.isin(list(hosts)), domain.isin(list(hosts))]
            conditions += [host.endswith(f".{parent}") for parent in hosts]
            conditions += [
                column.contains(token) for token in tokens for column in (host, domain)
            ]
            is_owned |= F.col("market").isin(slugs) & reduce(or_, conditions)
        return is_true(is_owned)


class Regions:
    """Mapping of countries to reporting regions. A country with no region or multiple regions is unmapped."""

    def __init__(self, entries: Iterable[tuple[str | None, str | None]]):
        regions_by_country = defaultdict(set)
        spellings = defaultdict(set)
        for country, region in entries:
            if _trim(region):
                spellings[_normalize(region)].add(_trim(region))
                regions_by_country[_normalize(country)].add(_trim(region))
        self._regions = {
            country: min(regions)
            for country, regions in regions_by_country.items()
            if country and len(regions) == 1
        }
        self._labels = {label: min(variants) for label, variants in spellings.items()}
        self.entries = sorted(self._regions.items()), sorted(self._labels.items())

    @classmethod
    def from_table(cls, table: DataFrame) -> "Regions":
        return cls(
            _collect_settings_rows(table.select("country", "region"), "country_regions")
        )

    def of_country(self, country: ColumnOrName) -> Column:
        """Look up a country's region, ignoring case and surrounding whitespace."""
        return map_lookup(self._regions, folded(country))

    def label(self, region_name: ColumnOrName) -> Column:
        """Return the canonical spelling of a region name, or null if it is unknown."""
        return map_lookup(self._labels, folded(region_name))


def registry_suffixes(suffix_rules: DataFrame) -> PublicSuffixes:
    """Load the registry suffix rules. Private suffixes are excluded, so hosted sites group under the operator's domain."""
    public_rules = suffix_rules.filter(~F.col("is_private")).select("suffix")
    return PublicSuffixes(
        row.suffix for row in _collect_settings_rows(public_rules, "suffix_rules")
    )
