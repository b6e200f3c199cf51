"""Sample inputs for a daily run and helpers for inspecting its published output."""

import csv
from datetime import datetime
from pathlib import Path

from citescope.jobs.run import Run
from citescope.sources.tables import TABLES
from tests.rows import answer, prompt, stored_citation, stored_score, visibility

LOADED_AT = datetime(2026, 11, 10, 4, 30)
LATER_LOADED_AT = datetime(2026, 11, 10, 5, 30)
WEST = {"market": "west", "region": "Corland"}


def read_csv_records(dataset, partitions=None) -> list[dict]:
    """Read the dataset's part files in order with the standard library CSV reader."""
    records = []
    for folder in dataset.folders(partitions):
        for part_path in sorted(Path(folder).glob("part-*")):
            with part_path.open(newline="", encoding="utf-8") as csv_file:
                records += csv.DictReader(csv_file)
    return records


def list_published_tables(run: Run) -> list[str]:
    return [
        table.name
        for table in TABLES
        if any(dataset.exists() for dataset in run.warehouse.datasets(table)[:3])
    ]


DAILY_TABLES = {
    "visibility_records": [
        visibility("Rival", 0.5),
        visibility("Rival", 0.25, "Corland", market="west"),
    ],
    "prompt_catalog": [prompt("East?", "Aland"), prompt("Anywhere?", market="west")],
    "answers": [
        answer("https://late.example", date="2026-09-30"),
        answer("https://again.example", date="2026-10-01"),
        answer("https://new.example", "https://new.example"),
        answer("https://today.example", date="2026-11-10"),
        answer("https://west.example", date="2026-09-02", **WEST),
    ],
    "stored_citations": [
        stored_citation(
            "https://older.example", date="2026-09-15", country=None, region="Aland"
        ),
        stored_citation("https://last-day.example"),
        stored_citation("https://abbreviated.example", country="AL"),
    ],
    "stored_scores": [
        stored_score("Replaced"),
        stored_score("Kept", country="Borland"),
    ],
}
DAILY_URLS = [
    f"https://{name}.example"
    for name in ("abbreviated", "again", "new", "new", "older", "west")
]
