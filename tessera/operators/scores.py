"""Scores by rank: how a value compares with all others, without sorting all rows in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import saved


def score_thresholds(df: DataFrame, measures: Mapping[str, Column], levels: int) -> dict[str, list]:
    """For each measure the values that a row must exceed to reach the second, third ... level.

    Measures need values that compare with each other as decimals; nulls aren't allowed. Equal
    values are counted before they are sorted, and sorted in ranges, so neither a frequent value
    nor the number of rows burdens one task. Only the thresholds reach the driver.
    """
    wide = df.select(*[c.cast("decimal(38,2)").alias(name) for name, c in measures.items()])
    counts = wide.unpivot([], list(measures), "measure", "value").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    # The bounds of ranges come from a sample, so the ranges are written once and then reread.
    ranged = saved(counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("measure", "range").agg(F.sum("n").alias("in_range")).select(
        "measure", "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("earlier"),
        F.sum("in_range").over(Window.partitionBy("measure")).alias("total"))
    up_to = F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    placed = ranged.join(F.broadcast(ranges), ["measure", "range"]).withColumn("last", F.col("earlier") + up_to)
    # A value is beyond a share of the rows once it exceeds the row at that share's upper end.
    place = lambda level: F.ceil(F.col("total") * level / F.lit(levels))
    holds = lambda level: (F.col("last") - F.col("n") < place(level)) & (place(level) <= F.col("last"))
    marks = placed.select("measure", "value", F.explode(F.filter(
        F.sequence(F.lit(1), F.lit(levels - 1)), holds)).alias("level"))
    found = {(r["measure"], r["level"]): r["value"] for r in marks.collect()}
    return {name: [found[name, level] for level in range(1, levels) if (name, level) in found] for name in measures}


def rank_scores(df: DataFrame, measures: Mapping[str, Column], levels: int = 5) -> DataFrame:
    """Append a score from 1 to ``levels`` for each measure, of which more is better:
    ``1 + floor(levels * w / n)``, where ``w`` of the ``n`` rows have less. Equal values score alike."""
    thresholds = score_thresholds(df, measures, levels)
    return df.withColumns({name: sum(
        ((measures[name].cast("decimal(38,2)") > F.lit(value)).cast("int") for value in values), F.lit(1))
        for name, values in thresholds.items()})
