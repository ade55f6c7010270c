"""Compute global running totals without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.sql import array_literal
from spendloom.operators.relational import aggregate
from spendloom.sources.scratch import ScratchSpace


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], weight: str, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Add ``running_total``, the cumulative sum of an integer ``weight``, and also return the grand total.

    The rows are range-partitioned, and each partition's cumulative sum is offset by the total of the preceding
    partitions. The partitions are materialized first because their sampled boundaries would change on recomputation.
    """
    ranged = scratch.materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    partition_totals = dict(
        aggregate(ranged, ["range_no"], f"sum({weight}) AS total").collect()
    )
    offsets, grand_total = [], 0
    for partition_id in range(max(partition_totals, default=-1) + 1):
        offsets.append(grand_total)
        grand_total += int(partition_totals.get(partition_id, 0))
    cumulative_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.expr(f"{array_literal(offsets, 'decimal(37, 0)')}[range_no]")
    result = ranged.withColumn(
        "running_total", offset + F.expr(f"sum({weight})").over(cumulative_window)
    )
    return result.drop("range_no"), grand_total
