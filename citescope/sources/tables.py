"""The eight published tables: two fact tables, the prompt snapshot and five slicer dimensions."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.errors import SchemaMismatchError
from citescope.functions import cells
from citescope.functions.text import empty_if_null, null_if_empty

LOAD_DATE = "load_date"

# The character limit of the short string columns that reporting databases index.
MAX_NAME_LENGTH = 200


class FieldKind(Enum):
    DAY = "day"
    NAME = "short text"
    TEXT = "text of any length"
    FLAG = "flag"
    METRIC = "metric"


_STORED_TYPES = {
    FieldKind.DAY: "date",
    FieldKind.FLAG: "boolean",
    FieldKind.METRIC: cells.METRIC_TYPE,
}
_CELL_PARSERS = {
    FieldKind.DAY: cells.day,
    FieldKind.FLAG: cells.reads_true,
    FieldKind.METRIC: cells.number,
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: FieldKind
    required: bool = False

    @property
    def stored_type(self) -> str:
        return _STORED_TYPES.get(self.kind, "string")

    def stored(self) -> Column:
        """Cast the column to its storage type. Nulls in required string fields become empty strings."""
        value = F.col(self.name).try_cast(self.stored_type)
        return (
            empty_if_null(value)
            if self.required and self.stored_type == "string"
            else value
        ).alias(self.name)


@dataclass(frozen=True)
class Table:
    """A table definition: its fields (excluding the trailing `load_date`), export sort order and optional key."""

    name: str
    fields: tuple[Field, ...]
    order: tuple[str, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            [
                *(f"{f.name} {f.stored_type}" for f in self.fields),
                f"{LOAD_DATE} timestamp_ntz",
            ]
        )

    def columns_of(self, kind: FieldKind) -> list[str]:
        return [field.name for field in self.fields if field.kind is kind]

    def check_columns(self, columns: list[str]) -> None:
        """Validate column names and order. A leading `seq` and a trailing `load_date` are optional."""
        actual = columns[1:] if columns[:1] == ["seq"] else columns
        if actual not in (self.columns, [*self.columns, LOAD_DATE]):
            raise SchemaMismatchError(
                f"{self.name} has the columns {self.columns}, not {columns}"
            )

    def as_text(self) -> list[Column]:
        """Return the columns cast to strings for export."""
        return [F.col(name).cast("string") for name in self.columns]

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse any date, boolean and metric columns that are still strings. Metrics are parsed as doubles."""
        dtypes = dict(df.dtypes)
        unparsed_fields = [
            field
            for field in self.fields
            if field.kind in _CELL_PARSERS and dtypes[field.name] == "string"
        ]
        return df.withColumns(
            {
                field.name: _CELL_PARSERS[field.kind](field.name)
                for field in unparsed_fields
            }
        )

    def read_cells(self, df: DataFrame) -> DataFrame:
        """Parse columns like `typed`, for legacy exports in which an empty string represents null."""
        string_columns = [
            *self.columns_of(FieldKind.NAME),
            *self.columns_of(FieldKind.TEXT),
        ]
        return self.typed(df).withColumns(
            {name: null_if_empty(name) for name in string_columns}
        )


SCORES = Table(
    "fact_scores_summarized",
    (
        Field("date", FieldKind.DAY, required=True),
        Field("country", FieldKind.NAME, required=True),
        Field("region", FieldKind.NAME, required=True),
        Field("topic", FieldKind.NAME, required=True),
        Field("platform", FieldKind.NAME, required=True),
        Field("asset", FieldKind.NAME, required=True),
        Field("is_owned", FieldKind.FLAG, required=True),
        Field("visibility", FieldKind.METRIC, required=True),
        Field("share_of_voice", FieldKind.METRIC, required=True),
        Field("average_position", FieldKind.METRIC),
        Field("positive_sentiment", FieldKind.METRIC),
    ),
    order=("date", "country", "topic", "platform", "asset"),
    key=("date", "country", "topic", "platform", "asset"),
)

CITATIONS = Table(
    "fact_raw_citations",
    (
        Field("date", FieldKind.DAY, required=True),
        Field("topic", FieldKind.NAME, required=True),
        Field("platform", FieldKind.NAME, required=True),
        Field("category", FieldKind.NAME),
        Field("mentioned", FieldKind.TEXT),
        Field("url", FieldKind.TEXT),
        Field("hostname", FieldKind.NAME),
        Field("domain", FieldKind.NAME),
        Field("path", FieldKind.TEXT),
        Field("author", FieldKind.NAME),
        Field("prompt", FieldKind.TEXT),
        Field("tags", FieldKind.TEXT),
        Field("country", FieldKind.NAME),
        Field("region", FieldKind.NAME),
    ),
    order=("date", "country", "region", "topic", "platform"),
)

PROMPTS = Table(
    "dim_prompt",
    (
        Field("prompt", FieldKind.TEXT, required=True),
        Field("topic", FieldKind.NAME, required=True),
        Field("tags", FieldKind.TEXT),
        Field("regions", FieldKind.TEXT),
        Field("platforms", FieldKind.TEXT),
    ),
    order=("topic", "prompt"),
)


def _build_dimension_table(column: str) -> Table:
    kind = FieldKind.DAY if column == "date" else FieldKind.NAME
    return Table(
        f"dim_{column}",
        (Field(column, kind, required=True),),
        order=(column,),
        key=(column,),
    )


DIMENSIONS = {
    column: _build_dimension_table(column)
    for column in ("date", "topic", "platform", "country", "region")
}
FACTS = (SCORES, CITATIONS)
TABLES = (*FACTS, PROMPTS, *DIMENSIONS.values())
