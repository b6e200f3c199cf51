"""Tests for resolving authors from URLs, lookups and previous exports. All accounts and posts are synthetic."""

import logging
import time
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from citescope.functions.social import SocialSites
from citescope.operators.authors import restore_authors, with_known_author
from citescope.sources.datasets import Dataset
from citescope.sources.storage import Location
from tests.rows import make_df, values

KEYS_SCHEMA = "kind string, lookup_key string"


def test_extracts_author_or_lookup_key_from_url(spark):
    expected = {
        "https://old.forum.example/r/AskPumps/comments/1/": ("r/AskPumps", None),
        "https://forum.example.evil.test/r/AskPumps": (None, None),
        "https://www.video.example/@Maker/videos": ("@Maker", None),
        "https://video.example/user/maker": ("@maker", None),
        "https://video.example/channel/CH1": ("CH1", None),
        "https://video.example/watch?v=Id1": (None, "Id1"),
        "https://vid.example/Id1": (None, "Id1"),
        "https://photo.example/maker/": ("@maker", None),
        "https://photo.example/maker/p/Code/": ("@maker", None),
        "https://photo.example/reel/Code/": (None, "Code"),
        "https://photo.example/explore/tags": (None, None),
    }
    urls_df = make_df(
        spark, [{"url": url} for url in expected], "url string, hostname string"
    )
    actual = with_known_author(urls_df, SocialSites()).collect()
    assert {row.url: (row.author, row.lookup_key) for row in actual} == expected


def test_url_author_takes_precedence_and_stored_author_skips_lookup(spark):
    rows = [
        ("https://photo.example/new", None, "@old"),
        ("https://photo.example/p/Code", None, "@kept"),
    ]
    result_df = with_known_author(
        make_df(spark, rows, "url string, hostname string, author string"),
        SocialSites(),
    )
    assert values(result_df, "author", "lookup_key") == [
        ("@kept", None),
        ("@new", None),
    ]


def test_each_saved_author_is_restored_once(spark, either_plan):
    schema = """seq bigint, place int, market string, date date, country string, topic string, platform string,
        url string, hostname string, author string"""
    base = {
        "place": 1,
        "market": "east",
        "date": date(2026, 10, 1),
        "url": "u",
        "hostname": "photo.example",
    }
    incoming = [
        base | {"author": "@from_url"},
        base,
        base,
        base,
        base | {"market": "west"},
    ]
    saved = [
        base | {"author": "@b", "topic": ""},
        base | {"author": "@a"},
        base | {"author": "r/x", "hostname": "x"},
    ]
    restored_df = restore_authors(
        make_df(spark, incoming, schema), make_df(spark, saved, schema), SocialSites()
    )
    assert values(restored_df, "seq", "author") == [
        (1, "@from_url"),
        (2, "@a"),
        (3, "@b"),
        (4, None),
        (5, None),
    ]


class FakeTime:
    def __init__(self):
        self.pauses = []

    def now(self):
        return sum(self.pauses)


def recording_resolver(calls_dir: Path, request):
    (calls_dir / f"{request['lookup_key']}.{uuid4().hex}").touch()
    return f"@{request['kind']}"


@pytest.fixture
def saved_calls(spark, tmp_path_factory):
    return Dataset(Location(spark, tmp_path_factory.mktemp("ledger")))
