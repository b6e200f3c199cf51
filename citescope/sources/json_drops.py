"""Parse the provider's JSON Lines answer files, where a name is either a string or `{"name": ...}`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from citescope.functions.json_values import (
    STRICT_JSON,
    is_single_json_object,
    string_value,
)
from citescope.functions.text import is_not_blank
from citescope.plans.staging import with_pushdown_barrier
from citescope.sources import schemas

_NAME_FIELDS = ("model", "topic", "region")
_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def _extract_name(value: Column) -> Column:
    return F.coalesce(
        string_value(value), string_value(F.try_variant_get(value, "$.name", "variant"))
    )


def parse_answer_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a batch or stream of JSON lines into the answers schema, plus a `broken_line` column.

    If a line is not exactly one answer with a `seq`, `broken_line` holds its raw text and all other columns are null.
    """
    answers_schema = StructType.fromDDL(schemas.ANSWERS)
    json_fields = [
        StructField(field.name, VariantType()) if field.name in _NAME_FIELDS else field
        for field in answers_schema
    ]
    json_fields.append(StructField(_CORRUPT_RECORD_COLUMN, StringType()))
    parse_expr = F.from_json(
        "value",
        StructType(json_fields),
        STRICT_JSON | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    parsed = F.col("parsed")
    is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & parsed["seq"].isNotNull()
    values = {name: parsed[name] for name in answers_schema.names} | {
        "model": F.struct(_extract_name(parsed["model"]).alias("name")),
        "topic": F.struct(_extract_name(parsed["topic"]).alias("name")),
        "region": _extract_name(parsed["region"]),
    }
    return with_pushdown_barrier(
        lines_df.filter(is_not_blank("value")),
        "parsed",
        F.when(is_single_json_object("value"), parse_expr),
    ).select(
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
        F.when(~is_valid, F.col("value")).alias("broken_line"),
    )


def read_answer_lines(spark: SparkSession, path: str) -> DataFrame:
    return parse_answer_lines(spark.read.text(path, recursiveFileLookup=True))
