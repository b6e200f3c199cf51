"""Load manually maintained or downloaded settings files as the tables that the jobs use."""

import tomllib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.errors import SettingsError
from citescope.functions.literals import create_literal_df
from citescope.functions.social import SocialSites
from citescope.sources import schemas
from citescope.sources.storage import Location

_SECTIONS = {"defaults", "markets", "regions", "social_sites"}
_MARKET_LISTS = {
    "countries",
    "owned_aliases",
    "owned_hosts",
    "owned_tokens",
    "tracked_assets",
}

# Marks the start of the privately operated suffixes in the Public Suffix List.
_PRIVATE_SECTION = "// ===BEGIN PRIVATE DOMAINS==="


def _check_keys(context: str, settings: dict, allowed_keys: set[str]) -> None:
    if unknown_keys := sorted(settings.keys() - allowed_keys):
        raise SettingsError(
            f"{context} has no setting {', '.join(unknown_keys)}. Known: {', '.join(sorted(allowed_keys))}"
        )


def _require_string_list(context: str, values: object) -> list[str]:
    if not isinstance(values, list) or not all(
        isinstance(value, str) for value in values
    ):
        raise SettingsError(f"{context} must be a list of texts")
    return values


class SettingsFile:
    """A TOML file with `[markets.SLUG]`, shared market `[defaults]`, `[regions]` and `[social_sites]` sections."""

    def __init__(self, location: Location):
        self._spark = location.spark
        try:
            self._sections = (
                tomllib.loads(location.read_text()) if location.exists() else {}
            )
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(f"{location} can't be read: {error}") from error
        _check_keys(str(location), self._sections, _SECTIONS)

    def markets(self) -> DataFrame | None:
        rows = [
            self._market(slug, overrides)
            for slug, overrides in self._sections.get("markets", {}).items()
        ]
        return create_literal_df(self._spark, rows, schemas.MARKETS) if rows else None

    def country_regions(self) -> DataFrame | None:
        rows = [
            {"country": country, "region": region}
            for region, countries in self._sections.get("regions", {}).items()
            for country in _require_string_list(f"Region {region}", countries)
        ]
        return (
            create_literal_df(self._spark, rows, schemas.COUNTRY_REGIONS)
            if rows
            else None
        )

    def social_sites(self) -> SocialSites:
        hosts = self._sections.get("social_sites", {})
        _check_keys("social_sites", hosts, set(vars(SocialSites())))
        return SocialSites(**hosts)

    def _market(self, slug: str, overrides: dict) -> dict:
        settings = self._sections.get("defaults", {}) | overrides
        _check_keys(f"Market {slug}", settings, {"owned_asset", *_MARKET_LISTS})
        list_settings = {
            name: _require_string_list(
                f"{name} of market {slug}", settings.get(name, [])
            )
            for name in _MARKET_LISTS
        }
        if not list_settings["countries"] or not settings.get("owned_asset"):
            raise SettingsError(f"Market {slug} needs countries and an owned_asset")
        if any("," in country for country in list_settings["countries"]):
            raise SettingsError(f"A country of market {slug} has a comma in its name")
        return list_settings | {
            "market": slug,
            "owned_asset": settings["owned_asset"],
            "countries": ",".join(list_settings["countries"]),
            "tracked_assets": [
                {"name": name} for name in list_settings["tracked_assets"]
            ],
        }


def read_suffix_list(location: Location) -> DataFrame | None:
    """Read the rules (the first token of each line) from a Public Suffix List file. Return None if it is missing."""
    if not location.exists():
        return None
    sections = F.posexplode(F.split("value", _PRIVATE_SECTION, 2)).alias(
        "section", "lines"
    )
    rules = F.regexp_extract_all("lines", F.lit(r"(?m)^(?!//)\S+"), 0)
    return (
        location.spark.read.text(location.path, wholetext=True)
        .select(sections)
        .select(
            F.explode(rules).alias("suffix"), (F.col("section") > 0).alias("is_private")
        )
    )
