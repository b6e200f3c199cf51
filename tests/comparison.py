"""Helpers for comparing a query's results with those of its SQL definition."""

import math
from collections import namedtuple
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from citescope.sources.schemas import OPTIONAL_TABLES
from citescope.sql_definitions import build_sql_definition
from tests.rows import make_arrow_table


def run_duckdb_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run the statement in DuckDB, with every table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        table_paths = {path.stem: path for path in Path(data_dir).glob("*.parquet")}
        for name, path in table_paths.items():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        for name in OPTIONAL_TABLES.keys() - table_paths.keys():
            connection.register(name, make_arrow_table([], OPTIONAL_TABLES[name]))
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_definition(name: str, data_dir: Path) -> list:
    """Run one of the library's SQL definitions and return its rows as named tuples."""
    columns, rows = run_duckdb_sql(build_sql_definition(name), data_dir)
    return list(map(namedtuple("Defined", columns)._make, rows))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _rows_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    columns, expected = run_duckdb_sql(sql, data_dir)
    assert df.columns == columns, f"got the columns {df.columns}, expected {columns}"
    assert_same_rows(df.collect(), expected)
