"""Top-k selection per group that tolerates heavily skewed group sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.relational import get_shuffle_partitions


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Salted subgroups are ranked first to mitigate skew."""
    salt = F.pmod(
        F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    for partition_keys in ([group_col, salt], [group_col]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        df = df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return df
