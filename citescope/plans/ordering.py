"""Running totals, row numbers and ranks within groups that may be too large for one task.

A window function sorts each group in a single task. These helpers instead range-partition the rows evenly,
sum each partition independently, and add the group's total from preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.text import ColumnOrName
from citescope.plans.joins import join_lookup
from citescope.plans.staging import is_small, stage


def _cumulative_sum(
    weight: ColumnOrName, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row."""
    if group_cols and is_small(df):
        return df.withColumn(output_col, _cumulative_sum(weight, group_cols, order_by))

    # Break ties by input partition ID so that rows with equal sort keys can also be split across partitions.
    partitioned = df.withColumn("_range", F.spark_partition_id()).repartitionByRange(
        *group_cols, *order_by, "_range"
    )
    partitioned = stage(partitioned.withColumn("_range", F.spark_partition_id()))

    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    offset_key = F.struct(*group_cols, "_range").alias("_group_in_range")
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            offset_key,
            (_cumulative_sum("_total", group_cols, ["_range"]) - F.col("_total")).alias(
                "_carried"
            ),
        )
        .filter(F.col("_carried") != 0)
    )
    return (
        partitioned.select("*", offset_key)
        .join(F.broadcast(offsets), "_group_in_range", "left")
        .withColumn(
            output_col,
            F.coalesce("_carried", F.lit(0))
            + _cumulative_sum(weight, [*group_cols, "_range"], order_by),
        )
        .drop("_group_in_range", "_range", "_carried")
    )


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Ties are broken arbitrarily."""
    return add_running_total(df, group_cols, order_by, F.lit(1), output_col)


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending value, with gaps after ties. Keys and values must not be null."""
    if is_small(df):
        return df.withColumn(
            output_col,
            F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col))),
        )

    df = stage(df)
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    ranks = add_running_total(
        value_counts, group_cols, [F.desc(value_col)], "_ties", "_through"
    ).select(
        *group_cols,
        value_col,
        (F.col("_through") - F.col("_ties") + 1).cast("int").alias(output_col)
    )
    return join_lookup(df, ranks, [*group_cols, value_col])


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a `rank` column.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `limit` rows per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def sort_rows(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort like `orderBy`, but skip the sampling and shuffle when the input is known to be small."""
    return (
        df.coalesce(1).sortWithinPartitions(*order_by)
        if is_small(df)
        else df.orderBy(*order_by)
    )
