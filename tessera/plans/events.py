"""Reports on the events of users. Times are in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.folds import Fold, fold_groups
from tessera.operators.time_joins import with_latest_before
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

FIRST_DAY = dt.date(1970, 1, 1)


def merge_runs(runs: list[tuple[int, int]], more: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of consecutive days, as first and last day in order, that cover the days of both lists."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted([*runs, *more]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def longest_run(runs: list[tuple[int, int]]) -> tuple[int, dt.date]:
    """The length of the longest run and its first day; the earliest one of equally long runs."""
    first, last = max(runs, key=lambda run: (run[1] - run[0], -run[0]))
    return last - first + 1, FIRST_DAY + dt.timedelta(days=first)


ACTIVITY_STREAK = Fold(start=list, add=lambda runs, day: merge_runs(runs, [(day, day)]), merge=merge_runs, finish=longest_run)


def user_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's longest run of consecutive days with an event, and the day it began."""
    events = read_table(spark, folder, "events", ["user_id", "ts"]).where("user_id is not null and ts is not null")
    days = events.select("user_id", F.unix_date(F.to_date("ts")).alias("day"))
    return fold_groups(days, ["user_id"], ["day"], ACTIVITY_STREAK, "longest_streak int, streak_start date")


USER_ACTIVITY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts::DATE AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT user_id, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM d),
s AS (SELECT user_id, COUNT(*) AS n, MIN(day) AS first FROM r GROUP BY user_id, run)
SELECT user_id, CAST(n AS INTEGER) AS longest_streak, first AS streak_start FROM s
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, first) = 1
"""


def errors_with_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """Every error with the latest click that the same user made before it."""
    events = read_table(spark, folder, "events", ["event_id", "user_id", "event_type", "ts", "value"])
    of_type = lambda kind: events.where(F.col("event_type") == kind)
    errors = of_type("error").select(F.col("event_id").alias("error_id"), "user_id", "ts")
    found = with_latest_before(errors, of_type("click"), "user_id", "ts", ["event_id", "value"], "click")
    return found.select("error_id", "user_id", F.col("ts").alias("error_ts"), F.col("click.event_id").alias("click_id"),
                        F.col("click.ts").alias("click_ts"), F.col("click.value").alias("click_value"))


ERRORS_WITH_LAST_CLICK_SQL = """
WITH e AS (SELECT *, ROW_NUMBER() OVER () AS n FROM events WHERE event_type = 'error')
SELECT e.event_id AS error_id, e.user_id, e.ts AS error_ts, c.event_id AS click_id, c.ts AS click_ts, c.value AS click_value
FROM e LEFT JOIN events c ON c.event_type = 'click' AND c.user_id = e.user_id AND c.ts < e.ts
QUALIFY ROW_NUMBER() OVER (PARTITION BY n ORDER BY c.ts DESC NULLS LAST, c.event_id DESC NULLS LAST, c.value DESC NULLS LAST) = 1
"""

# Sizes of the sketches: users are off by about 0.8 %, ranks by about 0.4 % of the rows.
USER_SKETCH_BITS = 14
VALUE_SKETCH_SIZE = 800


def store_daily_summaries(events: DataFrame, table: str) -> DataFrame:
    """Write one summary per day of ``ts`` to the new folder ``table``: the number of events, and sketches
    of their users and values. Summaries of several days can be combined without the events."""
    days = events.where("ts is not null").groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
        F.kll_sketch_agg_double("value", VALUE_SKETCH_SIZE).alias("amounts"))
    days.write.parquet(table)
    return events.sparkSession.read.schema(days.schema).parquet(table)


def combined_summaries(days: DataFrame, period: str) -> DataFrame:
    """Figures of each ``period`` (day, week, month, ...) from daily summaries alone."""
    merged = days.groupBy(F.trunc("day", period).alias("period_start") if period != "day" else F.col("day").alias("period_start")).agg(
        F.sum("events").alias("events"), F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_double("amounts", VALUE_SKETCH_SIZE).alias("amounts"))
    quantile = lambda rank: F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(rank)))
    return merged.select(F.lit(period).alias("period"), "period_start", "events", F.hll_sketch_estimate("users").alias("users"),
                         quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def event_period_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users and value quantiles per day and month. Months are made from the stored days."""
    days = store_daily_summaries(read_table(spark, folder, "events", ["ts", "user_id", "value"]), fresh_dir(spark, "event_days"))
    return combined_summaries(days, "day").union(combined_summaries(days, "month"))


SQL_CHECKED_REPORTS = ["user_activity_streaks", "errors_with_last_click"]
