from datetime import date

from citescope.reports import queries
from tests.rows import (
    answer,
    stored_citation,
    stored_score,
    values,
    visibility,
    write_tables,
)


def test_domain_list_usage_includes_unused_domains(spark, tmp_path):
    domains = [
        {"market": "east", "domain": name, "category": "social"}
        for name in ("Used.example.", "idle.example")
    ]
    details = [
        {"url": "https://www.used.example", "citation_category": key}
        for key in ("Social", "other", None)
    ]
    input_dir = write_tables(
        tmp_path, citation_domains=domains, answers=[answer(citation_details=details)]
    )
    assert values(
        queries.domain_list_usage(spark, input_dir),
        "domain",
        "citations",
        "overridden",
        "last_day",
    ) == [
        ("idle.example", 0, 0, None),
        ("used.example", 3, 1, date(2026, 11, 1)),
    ]
