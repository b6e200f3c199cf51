"""Lenient URL parsing.

URLs are trimmed and parsed as `[scheme:][//authority]path[?query][#fragment]`. Spark's `parse_url` rejects
URLs with spaces or pipes, which answer engines do cite, so components are extracted with regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citescope.functions.text import (
    ColumnOrName,
    folded,
    normalize_or_null,
    null_if_empty,
    trimmed,
)

_SCHEME_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?+"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return null_if_empty(
        F.lower(
            F.regexp_extract(
                trimmed(url), _SCHEME_PATTERN + r"//(?:[^/?#]*@)?([^:/?#]*)", 1
            )
        )
    )


def _extract_raw_path(url: ColumnOrName) -> Column:
    # Match through the last slash, then up to any `;` parameters in the final segment.
    return F.regexp_extract(
        trimmed(url), _SCHEME_PATTERN + r"(?://[^/?#]*+)?+((?:[^?#]*/)?[^;?#]*)", 1
    )


def path(url: ColumnOrName) -> Column:
    """Return the raw path without the final segment's `;` parameters, or null if it is empty."""
    return null_if_empty(_extract_raw_path(url))


def extract_path_segments(url: ColumnOrName) -> Column:
    """Split the URL path into its non-empty segments."""
    return F.array_remove(F.split(_extract_raw_path(url), "/"), "")


def extract_query_param(url: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a query parameter, URL-decoded unless it has a malformed escape."""
    raw_value = F.regexp_extract(
        trimmed(url), rf"^[^?#]*+\?(?:[^#]*?&)??\Q{name}\E=([^&#]+)", 1
    )
    is_well_formed = ~raw_value.rlike(r"%(?!\p{XDigit}{2})")
    return null_if_empty(
        F.coalesce(F.when(is_well_formed, F.try_url_decode(raw_value)), raw_value)
    )


def with_default_scheme(url: ColumnOrName) -> Column:
    """Trim the URL and prepend `https://` if it doesn't contain `://`."""
    url = trimmed(url)
    return F.when(url.contains("://"), url).otherwise(F.concat(F.lit("https://"), url))


def to_https(url: ColumnOrName, www_host: str) -> Column:
    """Set the scheme to HTTPS and lowercase the authority, prepending `www.` if it equals `www_host`."""
    url = with_default_scheme(url)
    pattern = _SCHEME_PATTERN + r"(//[^/?#]*+)?+((?s:.*))"
    authority = F.lower(F.regexp_extract(url, pattern, 1))
    authority = F.when(authority == f"//{www_host}", f"//www.{www_host}").otherwise(
        authority
    )
    return F.concat(F.lit("https:"), authority, F.regexp_extract(url, pattern, 2))


def normalize_host(host: ColumnOrName) -> Column:
    """Normalize a host or domain for comparison: trim, lowercase and strip trailing dots."""
    return F.rtrim(folded(host), F.lit("."))


def cited_host(hostname: ColumnOrName, url: ColumnOrName) -> Column:
    """Return a citation's trimmed, lowercase hostname, falling back to the URL's host if it is blank."""
    return F.coalesce(normalize_or_null(hostname), extract_host(url))


def site(hostname: ColumnOrName, url: ColumnOrName) -> Column:
    """Strip one leading `www.` from the cited host, returning null if the result is empty."""
    return null_if_empty(F.regexp_replace(cited_host(hostname, url), r"^www\.", ""))
