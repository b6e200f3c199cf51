"""Test brand selection and the score fact table on small, manually verifiable datasets."""

import logging

from citescope.operators import queries
from citescope.operators.selection import BrandEvidence, select_brands
from citescope.periods import SNAPSHOT
from citescope.sources.inputs import Inputs
from tests.rows import market, sentiment, stored_score, values, visibility, write_tables


def collect_selected_brands(spark, input_dir, count):
    inputs = Inputs(spark, input_dir)
    evidence = BrandEvidence.of(inputs, inputs.markets, SNAPSHOT.scan)
    selected_df = select_brands(evidence, inputs.markets, SNAPSHOT.lookback, count)
    return [
        (row.asset, row.reason, row.is_owned)
        for row in selected_df.orderBy("pick_order").collect()
    ]


def test_selects_top_ranked_brands_then_primary_brand_then_observed_aliases(
    spark, tmp_path
):
    catalog = [{"name": name} for name in ("ACME", "Liked", "Acme Go", "ACME GO")]
    aliases = ["acme go", "Acme Zero", "Acme Absent", "leader"]
    input_dir = write_tables(
        tmp_path,
        markets=[
            market("east", "Aland", tracked_assets=catalog, owned_aliases=aliases)
        ],
        visibility_records=[
            visibility("Leader", 0.9, average_position=3.0),
            visibility("First", 0.2, average_position=1.0),
            visibility("Neither", 0.5, average_position=2.0),
            visibility("Acme Go", 1e-4, date="2026-09-01"),
            visibility("Acme Zero", 0.0),
        ],
        sentiment_records=[sentiment("Liked", 80.0), sentiment("Untracked", 99.0)],
    )
    assert collect_selected_brands(spark, input_dir, count=1) == [
        ("Leader", "metric", True),
        ("First", "metric", False),
        ("Liked", "sentiment", False),
        ("ACME", "primary", True),
        ("ACME GO", "alias", True),
    ]


def test_empty_catalog_falls_back_to_stored_scores(spark, tmp_path):
    score_rows = [
        stored_score("Silent"),
        stored_score(" rival ", positive_sentiment="0.4"),
        stored_score("Rival", is_owned="yes"),
        stored_score("Sister", is_owned="1"),
    ]
    input_dir = write_tables(
        tmp_path,
        markets=[market("east", "Aland", tracked_assets=[])],
        stored_scores=score_rows,
    )
    tracked_df = queries.tracked_assets_resolve(spark, input_dir)
    expected = [(1, "rival", False), (2, "Sister", True), (3, "Acme", True)]
    assert values(tracked_df, "catalog_order", "asset", "is_owned") == expected


def test_warns_about_markets_without_topics_or_brands(spark, tmp_path, caplog):
    input_dir = write_tables(
        tmp_path,
        markets=[market("east", "Aland"), market("idle", "Corland", owned_asset="")],
    )
    with caplog.at_level(logging.WARNING):
        queries.topics_in_use(spark, input_dir)
        queries.brand_selection(spark, input_dir)
    assert caplog.messages == [
        "Market idle has no usable topic",
        "Market idle has no selected brand",
    ]
