import json

import pytest

from citescope.cli import main, discover_queries
from citescope.jobs.streams import Stream
from citescope.sources import schemas
from citescope.sources.tables import CITATIONS
from citescope.sources.warehouse import Warehouse
from tests.rows import answer, sentiment, values, visibility, write_table, write_tables


def test_unknown_market_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    path_args = [
        "--inputs",
        str(write_tables(tmp_path)),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    assert main(["daily", *path_args, "--market", "nowhere"]) == 1
    assert capsys.readouterr().err.startswith("citescope: Unknown market: nowhere")


def test_named_query_respects_run_day(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "inputs",
        answers=[answer("kept"), answer("incomplete", date="2026-11-02")],
    )
    output_dir = str(tmp_path / "result")
    options = [
        "--inputs",
        str(input_dir),
        "--run-day",
        "2026-11-02",
        "--output",
        output_dir,
    ]
    assert main(["query", "answers_flatten", *options]) == 0
    assert values(spark.read.parquet(output_dir), "url") == ["kept"]


@pytest.mark.parametrize("stream", list(Stream))
def test_each_stream_processes_available_files(spark, tmp_path, stream):
    source_rows = {
        "answers": answer("https://photo.example/p/Code"),
        "visibility_records": visibility("Acme", 0.5),
        "sentiment_records": sentiment("Acme", 80),
    }
    for name, row in source_rows.items():
        write_table(
            tmp_path / "drops" / name / "first.parquet",
            [row],
            schemas.INPUT_TABLES[name],
        )
    path_args = [
        "--inputs",
        str(write_tables(tmp_path / "inputs")),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]

    assert (
        main(
            [
                "stream",
                stream,
                *path_args,
                "--drops",
                str(tmp_path / "drops"),
                "--run-day",
                "2026-11-10",
            ]
        )
        == 0
    )
    output_df = Warehouse(spark, tmp_path / "warehouse").stream(stream).read()
    assert output_df.count() == (7 if stream is Stream.OWNED_MENTIONS else 1)


def test_every_named_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
