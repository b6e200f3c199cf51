"""Tests that the models beat their baselines on holdout dates, avoid data leakage and handle edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from citescope.models import categories, mentions, queries
from citescope.periods import SNAPSHOT
from citescope.sources.datasets import Dataset
from citescope.sources.storage import Location
from tests.comparison import run_sql_definition
from tests.rows import answer, make_df, values, visibility, write_tables

HOLDOUT_START = SNAPSHOT.lookback.first
EARLY_DATE = "2026-09-15"


def normalize(text):
    return (text or "").strip().lower()


def make_cited_answer(url, category, **overrides):
    return answer(
        citation_details=[{"url": url, "citation_category": category}], **overrides
    )


def test_category_model_beats_majority_class_baseline(spark, medium_tables):
    labelled = [
        row
        for row in queries.citation_category_model(spark, medium_tables).collect()
        if row.label
    ]
    baseline_accuracy = Counter(row.label for row in labelled).most_common(1)[0][
        1
    ] / len(labelled)
    assert (
        fmean(row.predicted == row.label for row in labelled) >= baseline_accuracy + 0.5
    )


def test_category_model_ignores_holdout_labels_and_saved_model_scores_new_hosts(
    spark, tmp_path
):
    train = [
        make_cited_answer(
            "https://a-journal.example/1", "earned_media", date=EARLY_DATE
        )
    ]
    train += [
        make_cited_answer("https://shop.test", "competition", date=EARLY_DATE)
    ] * 3
    holdout = [make_cited_answer("https://a-journal.example/2", "social")] * 9 + [
        make_cited_answer("no host", None),
        make_cited_answer(" ", "social"),
    ]
    input_dir = write_tables(tmp_path / "inputs", answers=train + holdout)
    predictions_df = queries.citation_category_model(
        spark, input_dir, save_to=tmp_path / "model"
    )
    confusion_counts = Counter(values(predictions_df, "label", "predicted"))
    assert confusion_counts == {("Social", "Earned Media"): 9, (None, "Competition"): 1}

    hosts_df = make_df(spark, [("www.shop.test",), ("b-journal.test",)], "host string")
    scored_df = categories.predict(
        Dataset(Location(spark, tmp_path / "model")).read(), hosts_df
    )
    assert values(scored_df, "host", "predicted") == [
        ("b-journal.test", "Earned Media"),
        ("www.shop.test", "Competition"),
    ]


def test_category_model_scores_every_edge_case_citation(
    spark, cluster_plans, odd_tables
):
    expected = [
        (row.seq, row.place)
        for row in run_sql_definition("answers_flatten", odd_tables)
        if row.date and row.date >= HOLDOUT_START and normalize(row.url)
    ]
    predictions = queries.citation_category_model(spark, odd_tables).collect()
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert all(row.predicted and 0 < row.confidence <= 1 for row in predictions)


def test_mention_model_meets_minimum_holdout_auc(spark, medium_tables, tmp_path):
    predictions = queries.owned_mention_model(
        spark, medium_tables, save_to=tmp_path / "model"
    ).collect()
    positives, negatives = (
        [row.probability for row in predictions if row.mentioned is label]
        for label in (True, False)
    )
    assert (
        fmean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        >= 0.6
    )

    unseen_df = make_df(
        spark,
        [(1, False, ["site|unseen.example"])],
        "seq bigint, mentioned boolean, traits array<string>",
    )
    assert (
        0
        < mentions.predict(PipelineModel.load(str(tmp_path / "model")), unseen_df)
        .first()
        .probability
        < 1
    )


def test_mention_model_scores_every_edge_case_answer(spark, odd_tables):
    answers = run_sql_definition("dated_answers", odd_tables)
    predictions = queries.owned_mention_model(spark, odd_tables).collect()
    expected = [
        (row.seq, row.owned)
        for row in answers
        if row.in_market and row.date >= HOLDOUT_START
    ]
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_answer_mentions_do_not_leak_into_predicted_probability(spark, tmp_path):
    answers = [
        answer(mentions=[name], date=day)
        for name in ("Acme", "Rival")
        for day in (EARLY_DATE, "2026-11-01")
    ]
    positive, negative = queries.owned_mention_model(
        spark, write_tables(tmp_path, answers=answers)
    ).collect()
    assert positive.probability == negative.probability


def test_forecasts_beat_naive_last_value_baseline(spark, medium_tables):
    observations = [
        row
        for row in run_sql_definition("visibility_latest", medium_tables)
        if row.visibility is not None
    ]
    history, holdout = defaultdict(list), {}
    for row in sorted(observations, key=lambda row: row.date):
        key = (row.market, row.country, row.topic, row.platform, row.asset)
        if row.date <= date(2026, 11, 2):
            history[key].append(row.visibility)
        else:
            holdout[*key, row.date] = row.visibility

    forecasts = queries.visibility_forecast(spark, medium_tables).collect()
    assert Counter(row[:5] for row in forecasts) == {
        key: 7 for key, series in history.items() if len(series) >= 7
    }
    assert all(row.actual == holdout.get(row[:6]) for row in forecasts)
    eval_rows = [row for row in forecasts if row.actual is not None]
    naive_mae = fmean(abs(history[row[:5]][-1] - row.actual) for row in eval_rows)
    assert fmean(abs(row.forecast - row.actual) for row in eval_rows) < 0.9 * naive_mae


def test_forecasts_ignore_holdout_and_missing_days_and_stay_in_range(spark, tmp_path):
    days = [f"2026-10-{day}" for day in range(10, 31, 3)]
    records = [
        visibility(asset, score, date=day)
        for asset, score in (("Flat", 0.25), ("Over", 7.0))
        for day in days
    ]
    records += [
        visibility("Short", None if day == days[0] else 0.5, date=day) for day in days
    ]
    records += [
        visibility("Flat", 1.0, date="2026-11-03"),
        visibility("Flat", math.nan, date="2026-11-02"),
    ]
    forecasts_df = queries.visibility_forecast(
        spark, write_tables(tmp_path, visibility_records=records)
    )
    assert dict(values(forecasts_df, "asset", "forecast")) == pytest.approx(
        {"Flat": 0.25, "Over": 1.0}
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_prompts_are_assigned_to_nearest_segment_centroid(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    answer_brands = {
        (row.seq, row.brand) for row in run_sql_definition("answer_brands", input_dir)
    }
    brand_counts = Counter(brand for _, brand in answer_brands)
    top_brands = sorted(brand_counts, key=lambda brand: (-brand_counts[brand], brand))[
        :20
    ]
    seqs_by_prompt = defaultdict(list)
    for row in run_sql_definition("dated_answers", input_dir):
        seqs_by_prompt[normalize(row.prompt)].append(row.seq)
    features = {
        prompt: tuple(
            fmean((seq, brand) in answer_brands for seq in seqs) for brand in top_brands
        )
        for prompt, seqs in seqs_by_prompt.items()
        if prompt and len(seqs) >= 5
    }

    assignments = queries.prompt_competitor_segments(spark, input_dir).collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        (prompt, len(seqs_by_prompt[prompt])) for prompt in features
    )
    vectors_by_segment = defaultdict(list)
    for row in assignments:
        vectors_by_segment[row.segment].append(features[row.prompt])
    centroids = {
        segment: [fmean(shares) for shares in zip(*vectors)]
        for segment, vectors in vectors_by_segment.items()
    }
    assert set(centroids) == set(range(min(8, len(set(features.values())))))
    nearest = {
        prompt: min(
            centroids, key=lambda segment: math.dist(centroids[segment], vector)
        )
        for prompt, vector in features.items()
    }
    assert fmean(nearest[row.prompt] == row.segment for row in assignments) >= 0.95


def test_prompts_without_any_brand_share_one_segment(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, answers=[answer(prompt=text) for text in ("One?", "Two?") * 5]
    )
    assert values(
        queries.prompt_competitor_segments(spark, input_dir), "prompt", "segment"
    ) == [("one?", 0), ("two?", 0)]


def evaluate_recommendations(spark, input_dir):
    """Assert that each topic gets 10 new sites (all, if fewer exist); return the hit rate and its random baseline."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql_definition("dated_citations", input_dir):
        if row.site and normalize(row.topic):
            (holdout if row.date >= HOLDOUT_START else train)[normalize(row.topic)].add(
                row.site
            )
    sites = set().union(*train.values())

    rows = queries.topic_source_recommendations(spark, input_dir).collect()
    expected_ranks = [
        (topic, rank + 1)
        for topic, seen in train.items()
        for rank in range(min(10, len(sites - seen)))
    ]
    assert sorted((row.topic, row.rank) for row in rows) == sorted(expected_ranks)
    assert len({(row.topic, row.site) for row in rows}) == len(rows)
    for row in rows:
        assert row.site in sites - train[row.topic] and row.cited_later == (
            row.site in holdout[row.topic]
        )
    baseline_hit_rate = fmean(
        site in holdout[topic] for topic, seen in train.items() for site in sites - seen
    )
    return fmean(row.cited_later for row in rows), baseline_hit_rate


def test_recommendation_hit_rate_beats_random_baseline(spark, medium_tables):
    hit_rate, baseline_hit_rate = evaluate_recommendations(spark, medium_tables)
    assert hit_rate >= 3 * baseline_hit_rate


def test_recommendations_cover_every_edge_case_topic(spark, cluster_plans, odd_tables):
    evaluate_recommendations(spark, odd_tables)


def test_mention_model_feature_count_is_independent_of_training_size(spark):
    def count_model_features(num_rows: int) -> int:
        train_df = spark.range(num_rows).selectExpr(
            "array(string(id % 3)) AS traits", "id % 2 = 0 AS mentioned"
        )
        return mentions.train(train_df, max_iterations=1).stages[-1].numFeatures

    assert (
        count_model_features(2) == count_model_features(5000) == 2**mentions.HASH_BITS
    )
