"""Generate small input tables dominated by edge cases. All text is synthetic, and much is deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.rows import market, write_tables

NO_BREAK, WIDE_SPACE = chr(0xA0), chr(0x3000)
BLANKS = [None, "", " ", "\t" + NO_BREAK]

MARKETS = ["south", "south", "south", "north", "bare", "unlisted"]
COUNTRIES = ["Aland", "Aland", "Aland", "Côte Bor", "Corland", "AL", "Twice", "Nowhere"]
TOPICS = ["Pumps", "Pumps", "Pumps", 'Élan, "valves"']
PLATFORMS = ["Bot", "Bot", "Chat-2"]
BRANDS = [
    "Acme",
    "AcMe",
    "Acme Go",
    "Rival",
    "O'Neil",
    "907",
    "3M",
    "岚砾",
    "Éclat",
    "Ghost",
]
PROMPTS = [
    "Which pump?",
    'Line\nbreak, "quoted" \\ | 🙂',
    "Return\r\nand\rmore",
    "#hash",
    "Best valve",
    "p" * 900,
]
CATEGORIES = [
    "earned_media",
    "PR_wire",
    "earned__institutions",
    "Institution",
    "b2b",
    "buyer's guide",
    "_",
    "owned",
]
EDGE_CASE_DATES = [
    "2026-02-30",
    "2026-9-1",
    "n/a",
    "10/03/2026",
    "2026-08-31",
    "2026-09-01",
    "2026-11-10",
    "2026-11-12",
]
METRICS = [
    "0.25",
    "1",
    "0",
    "3.",
    ".5",
    "+2",
    "-0.5",
    "1e-05",
    "1E-17",
    "0.12345678901234565",
    " 0.75 ",
]
BAD_METRICS = ["n/a", "0,25", "62%", "NaN", "Infinity", "1d", "1e22", "-"]
TIMESTAMPS = [
    "2026-10-05",
    "2026-11-01 01:30:00",
    "2026-11-01T05:30:00Z",
    " 2026-11-01T06:30:00.5Z ",
    "2026-03-08 02:30:00",
    "2026-10-09 06:24:39-08:00",
    "2026-10-09T06:24:39.123456+05:30",
    "2026-10-09T00:10:00-00:30",
    "2026-10-09T24:00:00",
    "2026-02-30 01:00:00",
    "2026-10-09 06:24",
    "2026-10-09Z",
    "yesterday",
]
HOSTS = [
    "news.example",
    "www.news.example",
    "a.b.shop.co.example",
    "co.example",
    "blog.pages.example",
    "x.y.zone.test",
    "www.zone.test",
    "zone.test",
    "a.mid.any.test",
    "acme.example",
    "help.Acme-Care.test.",
    "notacme.example",
    "192.0.2.1",
    "localhost",
    "bücher.example",
    "myvideo.example",
    "forum.example.evil.test",
    "sub.vid.example",
    "www.",
]
SOCIAL_PATHS = {
    "forum.example": [
        "/r/Pumps/comments/1",
        "//R/ Valves //top",
        "/r/",
        "/r/ /x",
        "/u/someone",
    ],
    "www.video.example": [
        "/@Maker/videos",
        "/@/videos",
        "/c/Maker",
        "/C/Maker",
        "/user/maker",
        "/channel/CH1",
        "/watch?v=k1",
        "/watch?app=m&v=&v=k2#t=3",
        "/watch?v=%6B3",
        "/watch?v=k+4",
        "/watch?v=k%zz+5",
        "/watch?vv=k1",
        "/SHORTS/k1",
        "/embed/K1;x",
    ],
    "vid.example": ["/k1", "/@Maker", "/?v=k2", ""],
    "photo.example": [
        "/p/k1/",
        "/REEL/k2?x=1",
        "/maker/tv/k3",
        "/@@maker",
        "/@",
        "/stories/p/k4",
        "/explore",
        "/p",
    ],
}
EDGE_CASE_URLS = [
    "mailto:desk@news.example",
    "news.example/bare",
    "www.photo.example/p/k2",
    "https://",
    "?v=k1",
    "a b|c",
]
REPLIES = [
    {"owner_username": " @@maker ", "author_name": " Maker TV "},
    {
        "owner_username": "other",
        "author_url": "https://www.video.example/@Handle/x",
        "author_name": "Name",
    },
    {
        "owner_username": "@",
        "author_url": "https://www.video.example/@ ",
        "author_name": "",
    },
    {"owner_username": 17, "author_name": ["list"], "author_url": {"nested": "/@x"}},
    {"error": {"owner_username": "nested", "author_name": "nested"}},
    [{"owner_username": "listed", "author_name": "listed"}],
]
MALFORMED_REPLIES = [
    '{"owner_username": "cut", "author_name": "cut',
    "<html>",
    '{"author_name": "a"} trailing',
]


class _Generator(random.Random):
    def odd(self, choices: list[str], noise_rate: float = 0.25) -> str | None:
        """Pick a random choice and, with probability `noise_rate`, blank it, pad it or change its case."""
        text = self.choice(choices)
        if self.random() > noise_rate:
            return text
        return self.choice(
            [*BLANKS, text.upper(), text.lower(), f" {text}", f"{WIDE_SPACE}{text}\t"]
        )

    def named(self, choices: list[str]) -> dict | None:
        return None if self.random() < 0.02 else {"name": self.odd(choices, 0.15)}

    def some(self, factory, max_size: int = 4) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def day(self, back: int = 0) -> str | None:
        if self.random() < 0.12:
            return self.odd(EDGE_CASE_DATES)
        day = date(2026, 11, 9) - timedelta(
            days=back + self.choice([*range(10), 15, 29, 30, 31])
        )
        return self.choice([str(day)] * 8 + [f"{NO_BREAK}{day}", f" {day}T00:00:00"])

    def figure(self, max_value: float = 1) -> float | None:
        if self.random() < 0.2:
            return self.choice(
                [None, 0.0, 1.0, -0.25, float("nan"), float("inf"), -float("inf")]
            )
        return self.randint(1, 16) * max_value / 16

    def url(self) -> str | None:
        if self.random() < 0.1:
            return self.odd(EDGE_CASE_URLS, 0.5)
        host = self.choice(self.choice([HOSTS, list(SOCIAL_PATHS)]))
        path = self.choice(
            SOCIAL_PATHS.get(
                host, ["", "/", "/Guide;a/b;c?q=/x#y", "//Guide//b/", "/a b"]
            )
        )
        template = self.choice(
            ["https://{}{}"] * 6
            + ["HTTP://me:a@b@{}:8080{}", " https://{}{}\t", "//{}{}"]
        )
        return template.format(
            self.choice([host] * 8 + [host.upper(), f"m.{host}"]), path
        )

    def hostname(self, url: str | None) -> str | None:
        url_host = next(
            (
                host
                for host in [*HOSTS, *SOCIAL_PATHS]
                if f"/{host}" in (url or "") and host != "www."
            ),
            "",
        )
        return self.odd([url_host] * 60 + HOSTS + list(SOCIAL_PATHS))

    def delivered(self, **overrides) -> dict:
        pulled_at = datetime(2026, 10, 30) + timedelta(hours=self.randint(0, 300))
        return {
            "market": self.choice(MARKETS),
            "date": self.day(),
            "pulled_at": pulled_at,
        } | overrides

    def detail(self) -> dict | None:
        url = self.url()
        fields = {"hostname": self.hostname(url), "path": self.odd(["/given"])}
        fields["citation_category"] = self.odd(CATEGORIES)
        return None if self.random() < 0.05 else {"url": url} | fields

    def answer(self) -> dict:
        return self.delivered(
            analysis_type=self.odd(["visibility"] * 9 + ["sentiment"], 0.05),
            model=self.named(PLATFORMS),
            topic=self.named(TOPICS),
            region=self.odd(COUNTRIES),
            tags=self.some(lambda: self.odd(["price", "b2b", "a|b"])),
            prompt=self.odd(PROMPTS),
            mentions=self.some(lambda: self.odd(BRANDS), 6),
            citations=self.some(self.url),
            citation_details=self.some(self.detail),
        )

    def visibility(self) -> dict:
        asset = {
            "name": self.odd(BRANDS[:-1]),
            "owned": self.choice([None, False] * 60 + [True]),
        }
        return self.delivered(
            model=self.named(PLATFORMS),
            topic=self.named(TOPICS),
            region=self.named(COUNTRIES),
            asset=self.choice([asset] * 40 + [None]),
            visibility_score=self.figure(),
            share_of_voice=self.figure(),
            average_position=self.figure(8),
        )

    def sentiment(self) -> dict:
        return self.delivered(
            region=self.named(COUNTRIES),
            model=self.named(PLATFORMS),
            topic=self.odd(TOPICS, 0.1),
            asset=self.odd(BRANDS),
            positive_sentiment=self.figure(self.choice([1, 100, 120])),
        )

    def prompt(self) -> dict:
        slug = self.choice(MARKETS)
        return {
            "market": slug,
            "prompt": self.odd(PROMPTS),
            "topic": self.named(TOPICS),
            "tags": self.some(lambda: self.named(["price", "b2b"])),
            "regions": self.some(
                lambda: self.named(COUNTRIES[:4] if slug == "south" else COUNTRIES), 2
            ),
            "platforms": self.some(lambda: self.named(PLATFORMS)),
            "analysis_type": self.odd(["visibility"], 0.1),
            "status": self.status(slug),
        }

    def status(self, slug: str) -> str | None:
        return self.choice(
            ["disabled", "draft", "Active"]
            + ([] if slug == "north" else ["active", None])
        )

    def stored(self, **overrides) -> dict:
        country = self.odd(COUNTRIES)
        geo_fields = {"country": country, "region": self.odd(["North", "South"], 0.6)}
        if self.random() < 0.25:
            geo_fields = {
                "country": None,
                "region": self.choice([country] * 4 + ["north"]),
            }
        dimensions = {
            "topic": self.odd(TOPICS * 9 + ["t" * 201]),
            "platform": self.odd(PLATFORMS),
        }
        return (
            {"date": self.day(back=4), "load_date": self.odd(TIMESTAMPS, 0.1)}
            | geo_fields
            | dimensions
            | overrides
        )

    def stored_score(self) -> dict:
        metrics = (
            "visibility",
            "share_of_voice",
            "average_position",
            "positive_sentiment",
        )
        return self.stored(
            asset=self.odd(BRANDS * 3 + ["🙂" * 200, "a" * 201]),
            is_owned=self.odd(["no", "0", "False", "y"] * 4 + ["True", "1", "yes"]),
            **{name: self.odd(METRICS * 9 + BAD_METRICS) for name in metrics},
        )

    def stored_citation(self, answers: list[dict]) -> dict:
        """Generate a stored citation, often derived from one of the answers so stored and pulled rows can match."""
        answer = self.choice(answers)
        url = self.url()
        shared_fields = {}
        if (
            (detail := self.choice(answer["citation_details"] or [None]))
            and answer["topic"]
            and answer["model"]
        ):
            url = detail["url"]
            shared_fields = {
                "topic": answer["topic"]["name"],
                "platform": answer["model"]["name"],
                "country": answer["region"],
            }
            shared_fields["date"] = (
                answer["date"] if "11-09" not in str(answer["date"]) else None
            )
        return self.stored(
            category=self.odd(CATEGORIES),
            mentioned=self.odd(["Acme|Rival"]),
            url=url,
            hostname=self.hostname(url),
            domain=self.odd(["news.example", "Acme.example.", ""], 0.5),
            path=self.odd(["/given"]),
            author=self.odd(["@saved", "@Also saved", "", "", "a" * 201], 0.5),
            prompt=self.odd(PROMPTS),
            tags=self.odd(["price|b2b"]),
            **shared_fields,
        )

    def reply(self) -> dict:
        payload = self.choice([*map(json.dumps, REPLIES), *MALFORMED_REPLIES, None, ""])
        key = self.choice(["k1", "K1", "k2", "k3", "k 4", "unasked"])
        return {
            "kind": self.choice(["photo", "video", "forum"]),
            "lookup_key": key,
            "payload": payload,
        }

    def rows(self, factory, count: int) -> list[dict]:
        """Generate `count` rows plus duplicates of the first five, in random order."""
        records = [factory() for _ in range(count)]
        records += self.choices(records[:5], k=count // 5)
        self.shuffle(records)
        return records


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    gen = _Generator(seed)
    answers = gen.rows(gen.answer, 500)
    catalog = [
        {"name": name, "is_owned": name == "907" or None}
        for name in [*BRANDS, "ACME GO", "Rival", " "]
    ]
    ownership = {
        "owned_aliases": ["acme go", None, " ", "Ghost", "ACME GO"],
        "owned_hosts": ["ACME-care.test.", "", None],
    }
    return write_tables(
        folder,
        markets=[
            market(
                "south",
                "Aland, Côte Bor,,Twice ",
                tracked_assets=[*catalog, None],
                owned_tokens=[" Acme"],
                **ownership,
            ),
            market(
                "north",
                "Corland,Twice",
                owned_asset=" éclat ",
                owned_tokens=["", None],
                **ownership,
            ),
            market(
                "bare",
                "Nowhere",
                owned_asset="Unseen",
                tracked_assets=None,
                owned_aliases=["3m"],
                owned_hosts=None,
            ),
            market("idle", "", owned_asset=" ", tracked_assets=[]),
        ],
        country_regions=[
            *[
                ("Aland", "North"),
                (" aland ", "North "),
                ("AL", "North"),
                ("Côte Bor", "South"),
                ("Corland", "SOUTH"),
            ],
            *[
                ("Twice", "North"),
                ("TWICE", "South"),
                ("Nowhere", " "),
                (None, "Orphan"),
                ("", None),
            ],
        ],
        suffix_rules=[
            *[
                (rule, False)
                for rule in (
                    "example",
                    "co.example",
                    "test",
                    "*.zone.test",
                    "!www.zone.test",
                )
            ],
            *[("mid.*.test", False), ("pages.example", True)],
        ],
        topic_catalog=gen.rows(
            lambda: (slug := gen.choice(MARKETS), gen.odd(TOPICS), gen.status(slug)), 40
        ),
        prompt_catalog=gen.rows(gen.prompt, 80),
        answers=answers,
        visibility_records=gen.rows(gen.visibility, 3000),
        sentiment_records=gen.rows(gen.sentiment, 1500),
        citation_domains=gen.rows(
            lambda: {
                "market": gen.choice(MARKETS),
                "domain": gen.odd(HOSTS),
                "category": gen.odd(CATEGORIES),
            },
            30,
        ),
        author_lookups=gen.rows(gen.reply, 60),
        stored_citations=gen.rows(lambda: gen.stored_citation(answers), 700),
        stored_scores=gen.rows(gen.stored_score, 900),
    )
