"""Read and write Parquet files bucketed by a key, so that a join on that key shuffles only the other side."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from citescope.sources.storage import Location


def write_buckets(
    rows: DataFrame, key: str, buckets: int, location: Location, **options: str
) -> DataFrame:
    """Write the rows bucketed and sorted by `key`, then read them back. Each task writes one file per non-empty bucket."""
    writer = rows.write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table(location.spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=location.path, compression="zstd", **options
        )
        return location.spark.table(table_name)


def read_buckets(location: Location, schema: str, key: str, buckets: int) -> DataFrame:
    """Read bucketed data written by `write_buckets` in this session or an earlier one."""
    with _temporary_table(location.spark) as table_name:
        location.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
            f"INTO {buckets} BUCKETS LOCATION {json.dumps(location.path)}"
        )
        return location.spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in its catalog. Dropping an external table leaves its files in place.
    """
    table_name = f"buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
