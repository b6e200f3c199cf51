"""Strict parsing of JSON from external sources."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from citescope.functions.text import ColumnOrName, is_true

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def string_value(variant: ColumnOrName) -> Column:
    """Return the variant's value if it is a JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(variant) == "STRING",
        F.try_variant_get(variant, "$", "string"),
    )


def is_single_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON object with no trailing content."""
    # Spark's parser stops after the first value, so wrap the text in an array and check that only a sentinel
    # follows it. The sentinel is the text's own hash, which the input can't forge.
    sentinel = F.md5(text)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        STRICT_JSON,
    )
    return is_true(
        F.regexp_like(text, F.lit(r"^\s*\{"))
        & (F.slice(elements, 2, 2) == F.array(sentinel))
    )


def parse_object_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of variants. Return null unless the text is one JSON object."""
    return F.when(
        is_single_json_object(text),
        F.from_json(
            text, ", ".join(f"{name} variant" for name in field_names), STRICT_JSON
        ),
    )
