"""Tests that compare the graph reports with brute-force implementations that enumerate every pair."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from citescope.reports import queries
from tests.comparison import assert_same_rows, run_sql_definition
from tests.rows import answer, write_tables


def test_site_authority_matches_pagerank_on_co_citation_graph(
    spark, either_plan, odd_tables
):
    sites_by_answer = defaultdict(set)
    for row in run_sql_definition("dated_citations", odd_tables):
        sites_by_answer[row.seq].add(row.site)
    edges = Counter(
        pair
        for sites in sites_by_answer.values()
        for pair in permutations(sites - {None}, 2)
    )
    out_weights = Counter()
    degrees = Counter(site for site, _ in edges)
    for (site, _), weight in edges.items():
        out_weights[site] += weight

    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(20):
        previous_scores, scores = scores, dict.fromkeys(
            out_weights, 0.15 / len(out_weights)
        )
        for (site, neighbour), weight in edges.items():
            scores[site] += (
                0.85 * previous_scores[neighbour] * weight / out_weights[neighbour]
            )

    actual = queries.site_authority_rank(spark, odd_tables).collect()
    assert_same_rows(
        actual, [(site, degrees[site], score) for site, score in scores.items()]
    )
    assert sum(row.score for row in actual) == pytest.approx(1)


def test_brand_strengths_match_smoothed_bradley_terry_ratings(
    spark, either_plan, odd_tables
):
    brands_by_answer = defaultdict(list)
    for row in sorted(
        run_sql_definition("answer_brands", odd_tables), key=lambda row: row.place
    ):
        brands_by_answer[row.seq].append((row.market, row.brand))
    pairs = [
        pair for brands in brands_by_answer.values() for pair in combinations(brands, 2)
    ]
    wins = Counter(winner for winner, _ in pairs)
    comparisons = Counter(brand for pair in pairs for brand in pair)

    strengths = dict.fromkeys(comparisons, 1.0)
    for _ in range(20):
        denominators = {
            brand: 2 / (strength + 1) for brand, strength in strengths.items()
        }
        for pair in pairs:
            for brand in pair:
                denominators[brand] += 1 / (strengths[pair[0]] + strengths[pair[1]])
        strengths = {
            brand: (wins[brand] + 1) / denominators[brand] for brand in strengths
        }

    expected = [
        (*brand, comparisons[brand], wins[brand], strength)
        for brand, strength in strengths.items()
    ]
    assert_same_rows(
        queries.brand_strength_ratings(spark, odd_tables).collect(), expected
    )


def brute_force_clusters(input_dir):
    url_counts = defaultdict(Counter)
    for _, prompt, url in {
        (row.seq, row.prompt, row.url)
        for row in run_sql_definition("dated_citations", input_dir)
    }:
        if url and (prompt or "").strip():
            url_counts[prompt.strip().lower()][url] += 1
    top_urls = {
        prompt: set(sorted(urls, key=lambda url: (-urls[url], url))[:3])
        for prompt, urls in url_counts.items()
    }
    clusters = {prompt: {prompt} for prompt in top_urls}
    for left, right in combinations(top_urls, 2):
        if top_urls[left] & top_urls[right]:
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    return [
        (prompt, min(cluster), len(cluster)) for prompt, cluster in clusters.items()
    ]


def test_prompt_clusters_match_brute_force_on_sample_and_edge_case_tables(
    spark, medium_tables, odd_tables
):
    for input_dir in (medium_tables, odd_tables):
        assert_same_rows(
            queries.prompt_source_clusters(spark, input_dir).collect(),
            brute_force_clusters(input_dir),
        )


def test_prompt_clusters_link_transitively_through_top_urls_only(
    spark, cluster_plans, tmp_path
):
    chain = [
        answer(f"page {i}", f" page {i + 1}", prompt=f"Link {i:02}") for i in range(12)
    ]
    isolated = [
        answer("a", "b", "c", prompt="Apart"),
        answer("a", "b", "c", "page 0", "page 0", prompt=" APART"),
    ]
    input_dir = write_tables(
        tmp_path,
        answers=[
            *chain,
            *isolated,
            answer("page 0", prompt=" "),
            answer(" ", prompt="Empty"),
        ],
    )
    expected = [
        ("apart", "apart", 1),
        *((f"link {i:02}", "link 00", 12) for i in range(12)),
    ]
    assert_same_rows(
        queries.prompt_source_clusters(spark, input_dir).collect(), expected
    )
