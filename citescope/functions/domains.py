"""Extract public suffixes and registrable domains.

Rules with the same shape (label count and wildcard positions) can be tested with one hash lookup.
A suffix list has only a few shapes, so matching is a short `CASE` expression that needs no join or shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from citescope.functions.literals import sql_in_list

_IPV4_PATTERN = r"^\d+(?:\.\d+){3}\z"


class _RuleShape(NamedTuple):
    """Grouping key for rules, ordered by precedence: exceptions rank highest, then longer rules."""

    is_exception: bool
    length: int
    wildcards: tuple[bool, ...]


def _last_labels(host_col: str, count: Column) -> Column:
    return F.call_function("substring_index", host_col, F.lit("."), -count)


def _matches_any(host_col: str, shape: _RuleShape, patterns: set[str]) -> Column:
    """Check whether the host's trailing labels match any pattern after applying the shape's wildcards."""
    suffixes = [
        f"substring_index(`{host_col}`, '.', {-count})"
        for count in range(shape.length, -1, -1)
    ]
    if not any(shape.wildcards):
        return F.expr(f"{suffixes[0]} IN {sql_in_list(patterns)}")
    labels = (
        "'*'" if is_wildcard else f"substring_index({suffix}, '.', 1)"
        for suffix, is_wildcard in zip(suffixes, shape.wildcards)
    )
    has_enough_labels = f"{suffixes[1]} != `{host_col}`"
    return F.expr(
        f"{has_enough_labels} AND concat_ws('.', {', '.join(labels)}) IN {sql_in_list(patterns)}"
    )


class PublicSuffixes:
    """A suffix list with plain (`co.example`), wildcard (`*.zone.test`) and exception (`!www.zone.test`) rules.

    The methods take the name of a column of hosts in lower case and without trailing dots; see `urls.host_key`.
    """

    def __init__(self, rules: Iterable[str]):
        self.rules = sorted(set(rules))
        self._by_shape: dict[_RuleShape, set[str]] = defaultdict(set)
        for rule in self.rules:
            pattern = rule.removeprefix("!")
            wildcards = tuple(label == "*" for label in pattern.split("."))
            self._by_shape[
                _RuleShape(rule.startswith("!"), len(wildcards), wildcards)
            ].add(pattern)

    def _suffix_length(self, host_col: str) -> Column:
        lengths_by_precedence = [
            F.when(
                _matches_any(host_col, shape, patterns),
                shape.length - shape.is_exception,
            )
            for shape, patterns in sorted(self._by_shape.items(), reverse=True)
        ]
        return F.coalesce(*lengths_by_precedence, F.lit(None).cast("int"))

    def suffix(self, host_col: str) -> Column:
        """Return the host's public suffix, or null if no rule matches."""
        return _last_labels(host_col, self._suffix_length(host_col))

    def domain(self, host_col: str) -> Column:
        """Return the public suffix plus one label. If no rule matches, return the full IPv4 address or last label."""
        length = F.coalesce(
            self._suffix_length(host_col) + 1,
            F.when(F.col(host_col).rlike(_IPV4_PATTERN), 4).otherwise(1),
        )
        return F.when(F.col(host_col) != "", _last_labels(host_col, length))
