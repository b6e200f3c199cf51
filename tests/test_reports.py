"""Test each exact report on a small dataset against manually calculated results."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from citescope.reports import queries
from tests.comparison import assert_same_rows
from tests.rows import (
    answer,
    prompt,
    sentiment,
    stored_citation,
    visibility,
    write_tables,
)

october = partial(date, 2026, 10)
november = partial(date, 2026, 11)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected: list[tuple], **tables: list) -> None:
        assert_same_rows(
            query(spark, write_tables(tmp_path, **tables)).collect(), expected
        )

    return assert_query_result


def make_answer_citing(*sites: str, **overrides) -> dict:
    return answer(*(f"https://{site}.example/" for site in sites), **overrides)


def make_categorised_answer(site: str, *categories: str | None, **overrides) -> dict:
    details = [
        {"url": f"https://{site}.example/", "citation_category": category}
        for category in categories
    ]
    return answer(citation_details=details, **overrides)


def test_mention_share_counts_duplicates_and_position_ignores_blanks(expect):
    answers = [
        answer(mentions=[" ", "Acme", "rival", "ACME "]),
        answer(mentions=["Rival"]),
        answer(),
        answer(mentions=[]),
    ]
    answers += [
        answer(mentions=["Acme"], region=" "),
        answer(mentions=["Acme"], date="2026-11-10"),
    ]
    group_key = ("east", november(1), "Aland", "Pumps", "Bot")
    expected = [
        (*group_key, "acme", 1, 0.25, 0.5, 1.0),
        (*group_key, "rival", 2, 0.5, 0.5, 1.5),
    ]
    expect(queries.mention_metrics_daily, expected, answers=answers)


def test_trend_treats_missing_visibility_as_zero_and_uses_seven_day_window(expect):
    records = [
        visibility("Acme", 0.8),
        visibility("ACME", 0.4),
        visibility("Acme", None, "Borland"),
    ]
    records += [
        visibility("Acme", 0.1, date="2026-11-07"),
        visibility("Rival", 0.6, date="2026-11-08"),
    ]
    metrics_by_brand = {
        "acme": [(1, 0.4, 0.4, 2), (7, 0.1, 0.3, 3), (8, 0.0, 0.05, 2)],
        "rival": [(1, 0.0, 0.0, 2), (7, 0.0, 0.0, 3), (8, 0.6, 0.3, 2)],
    }
    expected = [
        ("east", "Pumps", brand, november(day), *metrics)
        for brand, days in metrics_by_brand.items()
        for day, *metrics in days
    ]
    expect(queries.brand_visibility_trend, expected, visibility_records=records)


def test_tied_brands_share_rank_and_previous_rank_is_null_after_missing_week(expect):
    weeks = {
        "2026-10-25": {"a": 0.5, "b": 0.5, "c": 0.1},
        "2026-10-26": {"c": 0.9, "a": 0.2},
        "2026-11-02": {"b": 0.3},
    }
    records = [
        visibility(brand, score, date=day)
        for day, brands in weeks.items()
        for brand, score in brands.items()
    ]
    expected = [
        (october(19), "a", 0.5, 1, None, None),
        (october(19), "b", 0.5, 1, None, None),
        (october(19), "c", 0.1, 3, None, None),
        (october(26), "c", 0.9, 1, 3, 2),
        (october(26), "a", 0.2, 2, 1, -1),
        (november(2), "b", 0.3, 1, None, None),
    ]
    expect(
        queries.brand_rank_movers,
        [("east", "Pumps", *row) for row in expected],
        visibility_records=records,
    )


def test_leading_competitor_uses_thirty_day_lookback_and_breaks_ties_by_name(expect):
    records = [
        visibility("Acme", 0.4, date="2026-10-11"),
        visibility("Zeta", 0.6, date="2026-10-11"),
    ]
    records += [
        visibility("Beta", 0.6),
        visibility("Zeta", 0.9, date="2026-10-10"),
        visibility("ACME", None, "Borland"),
    ]
    expected = [
        ("east", "Aland", "Pumps", "Bot", 2, 0.2, "beta", 0.3),
        ("east", "Borland", "Pumps", "Bot", 1, 0.0, None, None),
    ]
    expect(queries.owned_gap_to_leader, expected, visibility_records=records)


def test_anomaly_requires_seven_baseline_days_with_variance_within_four_weeks(expect):
    def make_series(
        asset: str, days_back: list[int], history: list[float], current_score: float
    ) -> list[dict]:
        days = [str(november(1) - timedelta(days=offset)) for offset in [*days_back, 0]]
        return [
            visibility(asset, score, date=day)
            for day, score in zip(days, [*history, current_score], strict=True)
        ]

    # The baseline has a mean of 0.2 and a sample standard deviation of 0.1.
    baseline = [0.1, 0.3, 0.1, 0.3, 0.1, 0.3, 0.2]
    recent_offsets = [6, 5, 4, 3, 2, 1]
    records = [
        *make_series("Just flagged", [28, *recent_offsets], baseline, 0.5),
        *make_series("Not far enough", [28, *recent_offsets], baseline, 0.49),
        *make_series("Too short", [29, *recent_offsets], baseline, 1.0),
        *make_series("Flat", [7, *recent_offsets], [0.2] * 7, 1.0),
    ]
    expected = [
        ("east", "Aland", "Pumps", "Bot", "Just flagged", november(1), 0.5, 0.2, 3.0)
    ]
    expect(queries.visibility_anomalies, expected, visibility_records=records)


def test_sentiment_is_weighted_only_by_matched_positive_visibility(expect):
    shares = [
        sentiment("Acme", 100),
        sentiment("Acme", 20, "Borland"),
        sentiment("ACME", 60),
    ]
    shares.append(sentiment("Acme", 0.5, date="2026-11-02"))
    records = [
        visibility("Acme", 0.3),
        visibility("Acme", 0.1, "Borland"),
        visibility("Acme", 0.0, date="2026-11-02"),
    ]
    expected = [
        ("east", "Pumps", "acme", october(26), 3, 1, 0.6, 0.8),
        ("east", "Pumps", "acme", november(2), 1, 0, 0.5, None),
    ]
    expect(
        queries.brand_sentiment_weekly,
        expected,
        visibility_records=records,
        sentiment_records=shares,
    )


def test_co_mentions_require_at_least_two_shared_answers(expect):
    answers = [
        answer(mentions=names)
        for names in (["B", "a", "b "], ["A", None, "b", "c"], ["b", "a"], ["a"])
    ]
    expect(queries.brand_co_mentions, [("east", "a", "b", 3, 1, 0.75)], answers=answers)


def test_top_competitor_excludes_answers_mentioning_owned_brand(expect):
    answers = [
        answer(mentions=names)
        for names in (["Zeta", "Acme"], ["Zeta", "zeta"], ["Beta"], [""])
    ]
    answers += [
        answer(mentions=["ACME"], prompt=" Other? "),
        answer(mentions=["Beta"], prompt=" "),
    ]
    expected = [
        ("east", "Which pump?", "Bot", 4, 1, 2, "beta"),
        ("east", "Other?", "Bot", 1, 1, 0, None),
    ]
    expect(queries.prompt_mention_gaps, expected, answers=answers)


def test_coverage_distinguishes_missing_from_unplanned_combinations(expect):
    planned_prompts = [
        prompt("Which PUMP?", "Aland", "Borland", platforms=[{"name": "bot"}])
    ] * 2
    answers = [
        answer(),
        answer(),
        answer(date="2026-11-09"),
        answer(region="AL"),
        answer(region="Borland", date=None),
    ]
    expected = [
        ("east", "which pump?", "aland", "bot", "covered", 3, 2, november(9)),
        ("east", "which pump?", "borland", "bot", "missing", 0, 0, None),
        ("east", "which pump?", "al", "bot", "unplanned", 1, 1, november(1)),
    ]
    expect(
        queries.prompt_run_coverage,
        expected,
        prompt_catalog=planned_prompts,
        answers=answers,
    )


def test_answers_count_once_per_tag_and_untagged_answers_group_under_null(expect):
    answers = [
        make_answer_citing(
            "a", "a", tags=["Price", "price ", "b2b"], mentions=["acme"]
        ),
        answer(tags=["PRICE"], prompt="Other?"),
    ]
    answers.append(make_answer_citing("a", tags=[" "], prompt=None, date="2026-11-02"))
    expected = [
        ("price", october(26), 2, 2, 2, 0.5),
        ("b2b", october(26), 1, 1, 2, 1.0),
        (None, november(2), 1, 0, 1, 0.0),
    ]
    expect(
        queries.tag_performance, [("east", *row) for row in expected], answers=answers
    )


def test_revision_lag_uses_toronto_local_date(expect):
    before_midnight = datetime(2026, 11, 3, 4, 59)
    at_midnight = datetime(2026, 11, 3, 5)
    versions = {"Revised": [0.2, 0.9, 0.5], "Restored": [0.2, 0.9, 0.2], "Once": [0.1]}
    records = [
        visibility(asset, score, pulled_at=before_midnight)
        for asset, scores in versions.items()
        for score in scores
    ]
    records += [
        visibility("Withdrawn", 0.4, pulled_at=before_midnight),
        visibility("Withdrawn", None, pulled_at=at_midnight),
    ]
    expect(
        queries.score_revisions,
        [("east", 1, 3, 2, 1, 0.3), ("east", 2, 1, 1, 1, None)],
        visibility_records=records,
    )


def test_rollup_level_distinguishes_subtotals_from_null_keys(expect):
    stored = [
        stored_citation("u", author="@a"),
        stored_citation("u", country=" ALAND", platform=" "),
    ]
    stored += [
        stored_citation(" ", country=None),
        stored_citation("v", country="Nowhere"),
        stored_citation("v", date=""),
    ]
    expected = [
        (3, "North", "aland", "bot", 1, 1, 1),
        (3, "North", "aland", None, 1, 1, 0),
        (3, None, None, "bot", 1, 0, 0),
        (2, "North", "aland", None, 2, 1, 1),
        (2, None, None, None, 1, 0, 0),
        (1, "North", None, None, 2, 1, 1),
        (1, None, None, None, 1, 0, 0),
        (0, None, None, None, 3, 1, 1),
    ]
    expect(queries.citation_rollup, expected, stored_citations=stored)


def test_top_twenty_domains_break_ties_by_name_and_report_share_of_all_citations(
    expect,
):
    answers = [
        make_answer_citing("www.Z", "z", *(f"d{i:02d}" for i in range(22))),
        make_answer_citing("shop.z"),
        make_answer_citing("z", date=None),
    ]
    expected = [
        (1, "z.example", 3, 2, 0.12),
        *((i + 2, f"d{i:02d}.example", 1, 1, 0.04) for i in range(19)),
    ]
    expect(
        queries.top_cited_domains,
        [("east", "Pumps", *row) for row in expected],
        answers=answers,
    )


def test_owned_pages_are_grouped_by_site_and_path_ignoring_other_url_parts(expect):
    answers = [
        answer(
            "https://www.acme.example/a//b/?x=1",
            "http://acme.example/a/b#top",
            "https://other.example/a/b",
        ),
        answer(
            "https://acme.example/a/b",
            "https://acme.example/A/b",
            date="2026-09-01",
            prompt=" WHICH pump?",
            model=None,
        ),
    ]
    expected = [
        ("/a/b", 3, 2, 1, 1, date(2026, 9, 1), november(1)),
        ("/A/b", 1, 1, 1, 0, date(2026, 9, 1), date(2026, 9, 1)),
    ]
    expect(
        queries.owned_page_citations,
        [("east", "acme.example", *row) for row in expected],
        answers=answers,
    )


def test_category_mix_applies_domain_list_overrides(expect):
    answers = [
        make_categorised_answer("acme", "social"),
        make_categorised_answer("listed", None),
        make_categorised_answer("other", "social", None),
    ]
    listed_domains = [
        {"market": "east", "domain": "listed.example", "category": "Social"}
    ]
    expected = [("Owned", 1, 1, 0.25), ("Social", 2, 1, 0.5), (None, 1, 0, 0.25)]
    expected = [("east", october(26), "bot", *row) for row in expected]
    expect(
        queries.category_mix_weekly,
        expected,
        answers=answers,
        citation_domains=listed_domains,
    )


def test_worklist_suggests_most_frequent_category_and_breaks_ties_by_name(expect):
    answers = [
        make_categorised_answer("a", "social", "earned_media", None),
        make_categorised_answer("b", None),
        make_categorised_answer("acme", "social"),
    ]
    expected = [
        ("east", "a.example", 3, 1, 2, "Earned Media", 0.5),
        ("east", "b.example", 1, 1, 0, None, None),
    ]
    expect(queries.unlisted_domain_worklist, expected, answers=answers)


MAKER_REPLIES = [
    {"kind": "photo", "lookup_key": "Code", "payload": '{"owner_username": "MAKER"}'}
]


def test_authors_from_urls_and_lookups_are_ranked_together_per_family(expect):
    pages = ["maker", "p/Code", "p/code", "zed", "zed"]
    answers = [
        answer(
            *(f"https://photo.example/{page}" for page in pages),
            "https://forum.example/r/Pumps",
        )
    ]
    expected = [
        ("photo", 1, "@maker", 2, 2),
        ("photo", 2, "@zed", 2, 1),
        ("forum", 1, "r/pumps", 1, 1),
    ]
    expect(
        queries.top_social_authors,
        [("east", *row) for row in expected],
        answers=answers,
        author_lookups=MAKER_REPLIES,
    )


def test_author_fill_report_includes_every_family(expect):
    stored = [
        stored_citation(f"https://photo.example/{page}", author=" ")
        for page in ("maker", "p/Code", "p/Unknown")
    ]
    stored += [
        stored_citation(None, author="Kept", date=None),
        stored_citation("https://forum.example/about"),
    ]
    expected = [
        ("photo", 3, 0, 2),
        ("other", 1, 1, 1),
        ("forum", 1, 0, 0),
        ("video", 0, 0, 0),
    ]
    expect(
        queries.author_fill_report,
        expected,
        stored_citations=stored,
        author_lookups=MAKER_REPLIES,
    )


def test_repull_diff_matches_stored_and_new_citations_one_to_one(expect):
    stored = [
        *[stored_citation("same", topic="")] * 3,
        stored_citation("u", country=None, region="Borland"),
    ]
    answers = [
        answer("same", "same", "new", topic=None, date="2026-10-01"),
        answer("u", region=None),
    ]
    expected = [(october(1), "Aland", 2, 1, 1), (october(1), "Borland", 0, 1, 0)]
    expect(
        queries.citations_repull_diff,
        expected,
        stored_citations=stored,
        answers=answers,
    )


def test_source_gap_site_requires_three_gap_answers_and_fewer_owned_answers(expect):
    answers = [
        make_answer_citing("gap", "gap", "even", "rare", mentions=names)
        for names in (["B"], ["b", "C"])
    ]
    answers += [
        make_answer_citing("gap", "even", mentions=["B"]),
        make_answer_citing("gap"),
        make_answer_citing("gap", "even", mentions=["Acme", "D"]),
    ]
    answers += [make_answer_citing("even", mentions=["Acme"])] * 2
    expect(
        queries.source_gap_sites,
        [("east", "Pumps", "gap.example", 5, 1, 3, 2)],
        answers=answers,
    )


def test_lift_uses_all_answers_as_baseline_and_requires_five_co_occurrences(expect):
    answers = [
        *[make_answer_citing("a", "www.a", mentions=["X", "x", "Y"])] * 4,
        make_answer_citing("a", mentions=["X"]),
        make_answer_citing("a"),
    ]
    answers += [answer(mentions=["X"]), *[answer()] * 2]
    expect(
        queries.site_brand_lift,
        [("east", "a.example", "x", 5, 6, 6, 1.25)],
        answers=answers,
    )


def test_source_overlap_includes_platform_pairs_with_no_shared_sites(expect):
    sites_by_platform = {"A": ["x", "x", "y"], "b ": ["y", "z"], "C": ["w"], "D": []}
    answers = [
        make_answer_citing(*sites, model={"name": name})
        for name, sites in sites_by_platform.items()
    ]
    expected = [
        ("pumps", "a", "b", 2, 2, 1, 1 / 3),
        ("pumps", "a", "c", 2, 1, 0, 0.0),
        ("pumps", "b", "c", 2, 1, 0, 0.0),
    ]
    expect(queries.platform_source_overlap, expected, answers=answers)


def test_concentration_eighty_percent_threshold_is_inclusive(expect):
    answers = [
        make_answer_citing(*"aaaaaabbcd"),
        make_answer_citing(*"abc", topic={"name": "Valves"}),
        answer("no site", topic={"name": "Hoses"}),
    ]
    expected = [
        ("east", "Pumps", 10, 4, 0.6, 0.42, 2),
        ("east", "Valves", 3, 3, 1 / 3, 1 / 3, 3),
    ]
    expect(queries.source_concentration, expected, answers=answers)


def test_churn_includes_empty_weeks_but_not_weeks_after_scan_period(expect):
    weeks = {
        "2026-10-19": ["a", "b"],
        "2026-11-01": [" a", "A"],
        "2026-11-09": ["b", "c"],
    }
    expected = [
        (october(19), 2, 0, 0, 0),
        (october(26), 1, 1, 0, 1),
        (november(2), 0, 0, 0, 2),
        (november(9), 1, 0, 1, 0),
    ]
    answers = [answer(*urls, date=day) for day, urls in weeks.items()]
    expect(
        queries.citation_churn_weekly,
        [("east", "Pumps", *row) for row in expected],
        answers=answers,
    )


def test_longest_streak_breaks_ties_by_earliest_start(expect):
    days = ["09-29", "10-31", "11-01", "11-01", "11-08", "11-09", "11-10"]
    expected = [("east", "u", 5, date(2026, 9, 29), november(9), 3, 2, october(31))]
    expect(
        queries.citation_streaks,
        expected,
        answers=[answer(" u", "", date=f"2026-{day}") for day in days],
    )
