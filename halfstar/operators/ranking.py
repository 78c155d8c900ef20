"""Top-k selection and global row numbering without sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from halfstar.functions.columns import ColumnOrName
from halfstar.sources.workspace import materialize

LIST_LENGTH = 10


def top_k(
    df: DataFrame, k: int, *sort_cols: ColumnOrName, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*sort_cols).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_cols)).alias(rank), "*"
    )


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], *sort_cols: ColumnOrName
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to 1000 Spark applies the limit in every task before the shuffle, so a skewed group
    shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_position(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Add a 1-based global row number ``position`` and the total row count ``n_positions``.

    The sort order must have no ties. Rows are range-partitioned, numbered within each partition,
    then offset by the row count of the preceding partitions. The offset table has one row per
    shuffle partition, regardless of data size.
    """
    sorted_df = materialize(
        df.orderBy(*sort_cols).withColumns(
            {
                "_range": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("n"), F.max("_serial").alias("last")
    )
    running_window = Window.orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = sizes.select(
        "_range",
        (F.sum("n").over(running_window) - col("last")).alias("_offset"),
        F.sum("n").over(full_window).alias("n_positions"),
    )
    position = (col("_serial") + col("_offset")).alias("position")
    joined = sorted_df.join(broadcast(offsets), "_range")
    return joined.select(*df.columns, position, "n_positions")
