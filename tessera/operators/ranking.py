"""Top-k reports and dense row positions.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps only its own
k best rows and the driver merges ``k x tasks`` rows, so a top-k never sorts or shuffles the
whole input. Ranks are numbered after the limit, on at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (which must be a total order for a stable result),
    optionally numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # The window has no partition key on purpose: it runs over the k rows left after the limit.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns).orderBy(rank_col)


def with_row_index(df: DataFrame, order_col: str, index_col: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row under ``order_col`` (unique values), computed
    without pulling all rows into one task.

    Rows are range-partitioned on ``order_col``; each range counts its rows, the small table
    of per-range counts gives every range its starting offset, and rows are numbered within
    their range. Only one row per range is combined across ranges. There are as many ranges as
    the session's shuffles have partitions, unless ``partitions`` says otherwise.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the ranged rows are checkpointed once and both the
    # counts and the numbering below read the same assignment.
    ranged = df.repartitionByRange(n, order_col).withColumn("__range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = counts.select(
        "__range",
        (F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, ["__offset"])
    local = F.row_number().over(Window.partitionBy("__range").orderBy(order_col)) - 1
    numbered = ranged.withColumn("__local", local).join(F.broadcast(offsets), "__range")
    return numbered.withColumn(index_col, (F.col("__offset") + F.col("__local")).cast("bigint")) \
        .drop("__range", "__local", "__offset")
