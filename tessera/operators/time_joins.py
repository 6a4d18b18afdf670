"""Joins by time: the latest earlier row, and periods that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import saved


def with_latest_before(df: DataFrame, earlier: DataFrame, by: str, at: str, columns: Sequence[str], into: str) -> DataFrame:
    """Every row of ``df`` with ``into``: a record of the row of ``earlier`` that has the same ``by`` and
    the latest ``at`` strictly before its own, or null if there is none.

    The record holds ``at`` and ``columns``; of several rows at the same time, that with the largest
    columns counts, null being smallest. Rows without ``by`` or ``at`` find nothing and are never found.

    Both sides are sorted together by ``by`` and time and cut into ranges, so that a key with a large part
    of all rows goes to many tasks. Within a range the latest record is carried along. From one range to
    the next only one record per key is carried. No pairs are made.
    """
    record = F.struct(at, *columns)
    own = df.select(F.col(by).alias("by"), F.col(at).alias("at"), F.struct(*df.columns).alias("row"),
                    F.lit(None).cast(earlier.select(record.alias("r")).schema["r"].dataType).alias("record"))
    known = earlier.where(F.col(by).isNotNull() & F.col(at).isNotNull()).select(
        F.col(by).alias("by"), F.col(at).alias("at"), F.lit(None).cast(own.schema["row"].dataType).alias("row"), record.alias("record"))
    # At the same time, rows that look for a record come before the records.
    order = ["at", F.col("record").isNotNull()]
    both = own.union(known).repartitionByRange("by", *order).withColumn("range", F.spark_partition_id())
    both = saved(both)

    within = Window.partitionBy("range", "by").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranges = both.where("record is not null").groupBy("range", "by").agg(F.max("record").alias("last"))
    spread = both.groupBy("range", "by").agg(F.lit(1).alias("one")).join(ranges, ["range", "by"], "left")
    before = Window.partitionBy("by").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = spread.select("range", "by", F.max("last").over(before).alias("carried")).where("carried is not null")
    found = both.withColumn("within", F.max("record").over(within)).where("row is not null").join(carried, ["range", "by"], "left")
    return found.select("row.*", F.coalesce("within", "carried").alias(into))


def overlapping_pairs(periods: DataFrame, by: str, key: str, first: str, last: str, bin_days: int = 32) -> DataFrame:
    """Pairs of rows with the same ``by`` whose periods, from the day ``first`` to the day ``last``, share
    a day: ``by``, ``first_key``, ``second_key`` (the smaller and the larger ``key``), ``shared_from`` and
    ``shared_to``.

    Keys are unique. Rows with a null, or a last day before the first one, have no pairs. Of two periods
    that share a day, the later one begins while the earlier one is open. So a period is copied to each bin
    of days that it touches, and meets there those that begin in the bin. Bins are as wide as the mean
    period, and at least ``bin_days``: that makes two copies of a period on average, however long periods are.
    """
    placed = saved(periods.select(F.col(by).alias("by"), F.col(key).alias("key"), F.col(first).alias("first"), F.col(last).alias("last")).where(
        "by is not null and key is not null and first <= last"))
    mean_days = placed.agg(F.avg(F.datediff("last", "first") + 1)).first()[0]
    width = max(bin_days, round(mean_days or 0))
    bin_of = lambda day: F.floor(F.unix_date(day) / width)
    earlier = placed.withColumn("bin", F.explode(F.sequence(bin_of("first"), bin_of("last")))).alias("earlier")
    later = placed.alias("later")
    # Periods that begin on the same day take the order of their keys.
    met = earlier.join(later, (F.col("earlier.by") == F.col("later.by")) & (F.col("earlier.bin") == bin_of("later.first")) & (
        F.col("later.first") <= F.col("earlier.last")) & (F.col("earlier.key") != F.col("later.key")) & (
        F.struct("earlier.first", "earlier.key") < F.struct("later.first", "later.key")))
    return met.select(F.col("earlier.by").alias(by), F.least("earlier.key", "later.key").alias("first_key"),
                      F.greatest("earlier.key", "later.key").alias("second_key"),
                      F.col("later.first").alias("shared_from"), F.least("earlier.last", "later.last").alias("shared_to"))
