"""Test that every named query with a SQL definition returns the same rows as that definition."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from citescope.cli import discover_queries
from citescope.session import session_settings
from citescope.sources.schemas import OPTIONAL_TABLES
from citescope.sql_definitions import build_sql_definition, find_sql_files
from tests.comparison import assert_matches_sql
from tests.conftest import CLUSTER_PLAN_CONF

QUERIES_WITH_SQL = sorted(discover_queries().keys() & find_sql_files().keys())


@contextmanager
def started(request, work: Callable[[str], object]) -> Iterator[dict[str, Future]]:
    """Run `work` concurrently for the class's selected tests, since a single small query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(work, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


def compare(spark, folder: Path, name: str) -> None:
    assert_matches_sql(
        discover_queries()[name](spark, str(folder)), build_sql_definition(name), folder
    )


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, small_tables):
        with started(request, partial(compare, spark, small_tables)) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_sql_definition(self, comparisons, name):
        comparisons[name].result()


class TestOnOddRowsWithClusterPlans:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, odd_tables):
        with session_settings(spark, CLUSTER_PLAN_CONF), started(
            request, partial(compare, spark, odd_tables)
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_sql_definition(self, comparisons, name):
        comparisons[name].result()
