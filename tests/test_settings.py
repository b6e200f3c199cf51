from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from citescope.errors import SettingsError, UnmappedCountryError, UsageError
from citescope.operators import queries
from citescope.operators.geography import with_geography
from citescope.periods import Calendar, Period
from citescope.settings import MAX_SETTINGS_ROWS, Market, Markets, Regions
from citescope.sources.inputs import Inputs
from tests.rows import answer, evaluate, make_df, market, values, write_tables


def test_periods_end_the_day_before_the_run():
    calendar = Calendar(date(2026, 11, 10))
    assert calendar.scan == Period(date(2026, 9, 1), date(2026, 11, 9))
    assert calendar.lookback == Period(date(2026, 10, 11), date(2026, 11, 9))
    assert Calendar(date(2026, 9, 5)).lookback.first == date(2026, 9, 1)


def test_run_day_defaults_to_today_in_toronto():
    before = datetime.now(ZoneInfo("America/Toronto")).date()
    assert Calendar.today().run_day in (
        before,
        datetime.now(ZoneInfo("America/Toronto")).date(),
    )


def test_unknown_markets_are_rejected():
    with pytest.raises(UsageError, match="nowhere"):
        Markets([Market("east")]).only(["east", "nowhere"])


def test_oversized_settings_table_is_rejected_not_truncated(spark):
    regions_df = spark.range(MAX_SETTINGS_ROWS + 1).selectExpr(
        "string(id) AS country", "'North' AS region"
    )
    with pytest.raises(SettingsError):
        Regions.from_table(regions_df)


def test_owned_hosts_are_matched_per_market(spark):
    markets = Markets(
        [
            Market("east", owned_hosts=("care.example",), owned_tokens=("acme",)),
            Market("west"),
        ]
    )
    cases = [
        ("east", "shop.care.example", "other.example", True),
        ("east", None, "care.example", True),
        ("east", "notacme.example", None, True),
        ("east", "scare.example", "scare.example", False),
        ("east", None, None, False),
        ("west", "care.example", "care.example", False),
    ]
    input_df = make_df(
        spark, cases, "market string, host string, domain string, owned boolean"
    )
    result_df = input_df.withColumn(
        "owned", markets.owns_host(F.col("host"), F.col("domain"))
    )
    assert result_df.collect() == cases


def test_resolves_geography_for_current_and_legacy_rows(spark):
    regions = Regions(
        [("Aland", "North"), ("AL", "North"), ("Twice", "North"), ("twice", "South")]
    )
    cases = {
        (" Aland ", None): ("Aland", "North"),
        ("al", "junk"): ("al", "North"),
        ("Aland", "south"): ("Aland", "South"),
        (None, "Aland"): ("Aland", "North"),
        ("", "North"): (None, None),
        ("Twice", ""): ("Twice", None),
    }
    resolved_df = with_geography(
        make_df(spark, list(cases), "country string, region string"), regions
    )
    assert resolved_df.select("country", "region").collect() == list(cases.values())


def test_strict_validation_errors_include_invalid_values(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        markets=[market("east", "Aland, Lost")],
        answers=[answer(region=" Nowhere")],
    )
    with pytest.raises(SettingsError, match="lost: no_region"):
        queries.settings_check(spark, input_dir, strict=True)
    with pytest.raises(UnmappedCountryError, match="nowhere"):
        queries.unmapped_countries(spark, input_dir, strict=True)


def test_social_hosts_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        answers=[answer("https://talk.test/r/Pumps", "https://forum.example/r/Pumps")],
    )
    (input_dir / "settings.toml").write_text('social_sites.forum = "talk.test"')
    expected = [("forum.example", None), ("talk.test", "r/Pumps")]
    assert values(queries.url_authors(spark, input_dir), "site", "author") == expected


SETTINGS_FILE = """
[defaults]
owned_asset = "Acme"
owned_hosts = ["Acme.example."]

[markets.east]
countries = ["Aland", "Borland"]
tracked_assets = ["Rival"]

[markets.west]
countries = ["Corland"]
owned_asset = "Acme West"

[regions]
North = ["Aland", "AL"]
"""


def test_loads_markets_and_regions_from_settings_file(spark, tmp_path):
    (tmp_path / "settings.toml").write_text(SETTINGS_FILE)
    inputs = Inputs(spark, tmp_path)
    assert list(inputs.markets) == [
        Market(
            "east",
            ("Aland", "Borland"),
            "Acme",
            owned_hosts=("acme.example",),
            catalog=(("Rival", False),),
        ),
        Market("west", ("Corland",), "Acme West", owned_hosts=("acme.example",)),
    ]
    assert evaluate(spark, inputs.regions.of_country("x"), [" al", "Corland"]) == {
        " al": "North",
        "Corland": None,
    }

    with pytest.raises(SettingsError, match="keep only one"):
        queries.settings_check(spark, write_tables(tmp_path))


@pytest.mark.parametrize(
    ("written", "instead", "complaint"),
    [
        ("owned_hosts", "owned_host", "no setting owned_host"),
        ("[regions]", "[region]", "no setting region"),
        ('["Corland"]', '"Corland"', "must be a list"),
        ('["Corland"]', "[]", "needs countries"),
        ('["Corland"]', '["Corland, Republic of"]', "comma"),
        ("[defaults]", "[defaults", "can't be read"),
    ],
)
def test_invalid_settings_file_raises_descriptive_error(
    spark, tmp_path, written, instead, complaint
):
    (tmp_path / "settings.toml").write_text(SETTINGS_FILE.replace(written, instead))
    with pytest.raises(SettingsError, match=complaint):
        queries.settings_check(spark, tmp_path)


def test_parses_public_suffix_list_in_published_format(spark, tmp_path):
    lines = [
        "// A comment",
        "example",
        "co.example  and a remark",
        "",
        "*.zone.test",
        "!www.zone.test",
    ]
    lines += ["// ===BEGIN PRIVATE DOMAINS===", "pages.example"]
    (tmp_path / "public_suffix_list.dat").write_text("\r\n".join(lines))
    expected = {
        "www.shop.co.example": "shop.co.example",
        "a.b.c.zone.test": "b.c.zone.test",
        "a.www.zone.test": "www.zone.test",
        "me.pages.example": "pages.example",
    }
    assert (
        evaluate(spark, Inputs(spark, tmp_path).suffixes.domain("x"), list(expected))
        == expected
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(UsageError, match="no table answers"):
        queries.url_parts(spark, tmp_path)
