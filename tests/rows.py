"""Builders for small input tables. All brands, sites and accounts in the tests are fictional."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citescope.sources import schemas

PULLED_AT = datetime(2026, 11, 10, 6, 0)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        [{"seq": seq} | row for seq, row in enumerate(records, start=1)], arrow_schema
    )


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted fields are null, except `seq`, which is the row number."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def evaluate(spark: SparkSession, expression: Column, texts: list) -> dict:
    """Evaluate the expression with each text as column `x` and return the results keyed by text."""
    return dict(
        make_df(spark, [(text,) for text in texts], "x string")
        .select("x", expression)
        .collect()
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or as scalars for a single column, sorted by `repr`."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=repr)


def write_table(path: Path, rows: list, schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: list) -> Path:
    """Write default input tables for two markets to `folder`, with `tables` overriding the defaults."""
    defaults = {
        "markets": [market("east", "Aland, Borland"), market("west", "Corland")],
        "country_regions": [
            ("Aland", "North"),
            ("AL", "North"),
            ("Borland", "North"),
            ("Corland", "South"),
        ],
        "suffix_rules": [
            ("example", False),
            ("co.example", False),
            ("pages.example", True),
        ],
        "topic_catalog": [("east", "Pumps", "active"), ("west", "Pumps", None)],
        "prompt_catalog": [],
        "answers": [],
        "visibility_records": [],
        "sentiment_records": [],
    }
    for name, rows in (defaults | tables).items():
        write_table(folder / f"{name}.parquet", rows, schemas.INPUT_TABLES[name])
    return folder


def market(slug: str, countries: str, **overrides) -> dict:
    tracked_assets = [
        {"name": "Acme", "is_owned": True},
        {"name": "Rival", "is_owned": None},
    ]
    ownership = {
        "owned_asset": "Acme",
        "owned_hosts": ["acme.example"],
        "tracked_assets": tracked_assets,
    }
    return {"market": slug, "countries": countries} | ownership | overrides


def answer(*urls: str, **overrides) -> dict:
    return {
        "market": "east",
        "date": "2026-11-01",
        "analysis_type": "visibility",
        "model": {"name": "Bot"},
        "topic": {"name": "Pumps"},
        "region": "Aland",
        "prompt": "Which pump?",
        "citations": list(urls),
        "pulled_at": PULLED_AT,
    } | overrides


def _make_record(country: str, overrides: dict) -> dict:
    dimensions = {"model": {"name": "Bot"}, "region": {"name": country}}
    return (
        {"market": "east", "date": "2026-11-01", "pulled_at": PULLED_AT}
        | dimensions
        | overrides
    )


def visibility(
    asset: str, value: float | None, country: str = "Aland", **overrides
) -> dict:
    metrics = {"visibility_score": value, "share_of_voice": value}
    return _make_record(
        country,
        {"topic": {"name": "Pumps"}, "asset": {"name": asset}} | metrics | overrides,
    )


def sentiment(
    asset: str, value: float | None, country: str = "Aland", **overrides
) -> dict:
    return _make_record(
        country,
        {"topic": "Pumps", "asset": asset, "positive_sentiment": value} | overrides,
    )


def prompt(text: str | None, *countries: str, **overrides) -> dict:
    dimensions = {
        "topic": {"name": "Pumps"},
        "regions": [{"name": name} for name in countries],
    }
    return (
        {"market": "east", "prompt": text, "analysis_type": "visibility"}
        | dimensions
        | overrides
    )


def stored_citation(url: str, **overrides) -> dict:
    return {
        "date": "2026-10-01",
        "topic": "Pumps",
        "platform": "Bot",
        "url": url,
        "country": "Aland",
    } | overrides


def stored_score(asset: str, **overrides) -> dict:
    dimensions = {
        "country": "Aland",
        "topic": "Pumps",
        "platform": "Bot",
        "asset": asset,
    }
    return (
        {"date": "2026-10-01", "visibility": "0.5", "share_of_voice": "0.25"}
        | dimensions
        | overrides
    )
