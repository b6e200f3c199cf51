"""Explicit schemas for the input tables. No job relies on schema inference."""

_NAME = "struct<name: string>"

MARKETS = """
    market string, countries string, owned_asset string, owned_aliases array<string>,
    owned_hosts array<string>, owned_tokens array<string>,
    tracked_assets array<struct<name: string, is_owned: boolean>>
"""

COUNTRY_REGIONS = "country string, region string"

SUFFIX_RULES = "suffix string, is_private boolean"

TOPIC_CATALOG = "market string, name string, status string"

PROMPT_CATALOG = f"""
    market string, prompt string, topic {_NAME}, tags array<{_NAME}>, regions array<{_NAME}>,
    platforms array<{_NAME}>, analysis_type string, status string
"""

ANSWERS = f"""
    seq bigint, market string, date string, analysis_type string, model {_NAME}, topic {_NAME},
    region string, tags array<string>, prompt string, mentions array<string>, citations array<string>,
    citation_details array<struct<url: string, hostname: string, path: string, citation_category: string>>,
    pulled_at timestamp_ntz
"""

VISIBILITY_RECORDS = f"""
    seq bigint, market string, date string, model {_NAME}, topic {_NAME}, region {_NAME},
    asset struct<name: string, owned: boolean>, visibility_score double, share_of_voice double,
    average_position double, pulled_at timestamp_ntz
"""

SENTIMENT_RECORDS = f"""
    seq bigint, market string, date string, region {_NAME}, model {_NAME}, topic string, asset string,
    positive_sentiment double, pulled_at timestamp_ntz
"""

CITATION_DOMAINS = "seq bigint, market string, domain string, category string"

AUTHOR_LOOKUPS = "seq bigint, kind string, lookup_key string, payload string"

STORED_CITATIONS = """
    date string, topic string, platform string, category string, mentioned string, url string,
    hostname string, domain string, path string, author string, prompt string, tags string,
    country string, region string, load_date string
"""

STORED_SCORES = """
    seq bigint, date string, country string, region string, topic string, platform string, asset string,
    is_owned string, visibility string, share_of_voice string, average_position string,
    positive_sentiment string, load_date string
"""

# These tables don't exist yet for a new client, so they are read as empty when missing.
OPTIONAL_TABLES = {
    "citation_domains": CITATION_DOMAINS,
    "author_lookups": AUTHOR_LOOKUPS,
    "stored_citations": STORED_CITATIONS,
    "stored_scores": STORED_SCORES,
}

INPUT_TABLES = {
    "markets": MARKETS,
    "country_regions": COUNTRY_REGIONS,
    "suffix_rules": SUFFIX_RULES,
    "topic_catalog": TOPIC_CATALOG,
    "prompt_catalog": PROMPT_CATALOG,
    "answers": ANSWERS,
    "visibility_records": VISIBILITY_RECORDS,
    "sentiment_records": SENTIMENT_RECORDS,
    **OPTIONAL_TABLES,
}
