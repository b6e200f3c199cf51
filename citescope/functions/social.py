"""Extract author information from forum, video and photo site URLs.

The functions take a URL's path segments as a column, so that the path is split only once per row.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from citescope.functions import urls
from citescope.functions.text import null_if_empty, trimmed, trim_or_null

FORUM, VIDEO, PHOTO, OTHER = FAMILIES = ("forum", "video", "photo", "other")

# Photo site path segments: post prefixes, and reserved pages that are never account names.
POST_MARKERS = ("p", "reel", "tv")
PHOTO_SITE_PAGES = ("accounts", "direct", "explore", "reels", "stories")

# Video site path segments that precede a video ID.
VIDEO_PAGES = ("watch", "shorts", "embed", "live", "v")


@dataclass(frozen=True)
class SocialSites:
    """Hostnames of the social sites. Subdomains also match, except for the video site's short-link host."""

    forum: str = "forum.example"
    video: str = "video.example"
    video_short: str = "vid.example"
    photo: str = "photo.example"

    def family(self, site: Column) -> Column:
        dot_prefixed = F.concat(F.lit("."), site)
        return (
            F.when(dot_prefixed.endswith(f".{self.forum}"), FORUM)
            .when(
                dot_prefixed.endswith(f".{self.video}") | (site == self.video_short),
                VIDEO,
            )
            .when(dot_prefixed.endswith(f".{self.photo}"), PHOTO)
            .otherwise(OTHER)
        )

    @property
    def lookup_hosts(self) -> tuple[str, ...]:
        """Hosts whose authors may require a remote lookup."""
        return (self.photo, self.video, self.video_short)


def _add_prefix(prefix: str, name: Column) -> Column:
    return F.concat(F.lit(prefix), trim_or_null(name))


def forum_community(segments: Column) -> Column:
    return F.when(
        F.lower(F.get(segments, 0)) == "r", _add_prefix("r/", F.get(segments, 1))
    )


def video_handle(segment: Column) -> Column:
    """Extract an `@name` handle from a path segment, or return null if it isn't one."""
    return F.when(
        segment.startswith("@"), _add_prefix("@", F.substr(segment, F.lit(2)))
    )


def video_channel(segments: Column) -> Column:
    first = F.get(segments, 0)
    second = F.get(segments, 1)
    return (
        F.when(first.isin("c", "user"), _add_prefix("@", second))
        .when(first == "channel", trim_or_null(second))
        .otherwise(video_handle(first))
    )


def video_id(url: Column, segments: Column, is_short_host: Column) -> Column:
    first = F.get(segments, 0)
    return F.coalesce(
        F.when(is_short_host, first),
        urls.extract_query_param(url, "v"),
        F.when(F.lower(first).isin(*VIDEO_PAGES), F.get(segments, 1)),
    )


def _is_post_marker(segments: Column, index: int) -> Column:
    return F.lower(F.get(segments, index)).isin(*POST_MARKERS)


def photo_shortcode(segments: Column) -> Column:
    """Extract the post shortcode from `/p/CODE` or `/account/p/CODE`."""
    return F.when(_is_post_marker(segments, 0), F.get(segments, 1)).when(
        _is_post_marker(segments, 1), F.get(segments, 2)
    )


def photo_username(segments: Column) -> Column:
    """Extract the raw username from `/account` or `/account/p/CODE`."""
    first = F.get(segments, 0)
    is_account_post = _is_post_marker(segments, 1) & (F.size(segments) > 2)
    is_reserved_page = F.lower(first).isin(*PHOTO_SITE_PAGES)
    return F.when(
        ~_is_post_marker(segments, 0) & (is_account_post | ~is_reserved_page), first
    )


def photo_url_type(segments: Column) -> Column:
    return (
        F.when(photo_shortcode(segments).isNotNull(), "post")
        .when(photo_username(segments).isNotNull(), "profile")
        .otherwise("other")
    )


def photo_account(username: Column) -> Column:
    """Format the username with exactly one leading `@`, or return null if the name is empty."""
    return F.concat(F.lit("@"), null_if_empty(F.ltrim(trimmed(username), F.lit("@"))))
