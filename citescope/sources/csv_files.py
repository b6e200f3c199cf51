"""Read and write CSV in the format reporting tools expect: UTF-8, a header row and RFC 4180 quoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citescope.errors import SchemaMismatchError
from citescope.functions.literals import create_literal_df
from citescope.sources import schemas
from citescope.sources.storage import Location

# By default, Spark escapes with a backslash and trims values on write; both would lose data.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A Unicode noncharacter. With this as the reader's `nullValue`, only unquoted empty fields are read as null.
_NULL_SENTINEL = chr(0xFFFF)

# Multiline CSV files are not splittable, so cap each file at roughly the size of one task's input.
_ROWS_PER_FILE = 1_000_000

# The number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
LINE_BITS = 33


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(**DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Read CSV files with all columns as strings. The scan fails if a header does not match `columns`.

    Empty fields are null. With `keep_empty`, quoted empty fields stay empty strings, matching Spark's writer.
    """
    return _read(
        spark,
        paths,
        columns,
        multiLine=True,
        nullValue=_NULL_SENTINEL if keep_empty else "",
    )


def read_large_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files of any size like `read_csv`, adding `_piece` and `_line` (see `with_positions`).

    A quick text scan first identifies the files without multiline fields, which Spark can split across tasks.
    """
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # Whitespace-only records also need multiline mode, because the line-based reader would skip them.
    needs_multiline = (quote_count % 2 == 1) | line.rlike(r"^[\x00-\x20]+\z")
    multiline_files = [
        row[0]
        for row in spark.read.text(list(paths))
        .filter(needs_multiline)
        .select(file_path)
        .distinct()
        .collect()
    ]
    splittable_df = _read(spark, paths, columns).filter(
        ~file_path.isin(multiline_files)
    )
    return with_positions(splittable_df).union(
        with_positions(
            read_csv(spark, paths, columns).filter(file_path.isin(multiline_files))
        )
    )


def with_positions(scan_df: DataFrame) -> DataFrame:
    """Add `_piece` (the file split) and `_line` (increasing within a split). Sorting by both gives read order."""
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return scan_df.select(
        "*",
        file_split.alias("_piece"),
        (F.monotonically_increasing_id() % (1 << LINE_BITS)).alias("_line"),
    )


def _read(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str], **options
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in columns])
    return (
        spark.read.options(**DIALECT, **options, enforceSchema=False)
        .schema(schema)
        .csv(list(paths))
    )


def _read_with_header(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**DIALECT, multiLine=True).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of the first file in a folder."""
    columns = (
        _read_with_header(spark, path).columns if Location(spark, path).names() else []
    )
    if not columns:
        raise SchemaMismatchError(f"{path} has no header")
    return columns


def concat_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Concatenate CSV sources. All headers must be identical, and must match `columns` if given."""
    if not paths:
        raise SchemaMismatchError("There are no exports to concatenate")
    headers = {path: read_header(spark, path) for path in paths}
    expected = list(columns or headers[paths[0]])
    for path, header in headers.items():
        if header != expected:
            raise SchemaMismatchError(
                f"{path} has the columns {header}, not {expected}"
            )
    return read_large_csv(spark, paths, expected).drop("_piece", "_line")


def read_domain_list(spark: SparkSession, path: str, market: str) -> DataFrame:
    """Read a market's manually maintained `domain,category` file as citation_domains rows (empty if missing)."""
    domains_df = (
        _read_with_header(spark, path) if Location(spark, path).exists() else None
    )
    if domains_df is None or not domains_df.columns:
        return create_literal_df(spark, [], schemas.CITATION_DOMAINS)
    if not {"domain", "category"} <= set(domains_df.columns):
        raise SchemaMismatchError(
            f"{path} needs the columns domain and category, but has {domains_df.columns}"
        )
    # A file read in multiline mode is never split, so the IDs follow line order.
    seq = F.monotonically_increasing_id().alias("seq")
    return domains_df.select(seq, F.lit(market).alias("market"), "domain", "category")
