"""Structured Streaming reports on the events of users. Times are in UTC; rows without a user or time
don't count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.feed_streams import run_complete
from tessera.session import fresh_dir
from tessera.sources.tables import EVENTS
from tessera.streaming.runner import drain_to_table
from tessera.streaming.silence import ROCKSDB, open_alarms, silences
from tessera.streaming.sources import table_stream


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "events", EVENTS).where("user_id is not null and ts is not null")


def visits(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Events of a user grouped into visits, which end when no event comes within ``gap``. A late event
    that bridges two visits makes them one."""
    grouped = events.groupBy("user_id", F.session_window("ts", gap).alias("visit")).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("events"))
    return grouped.select("user_id", "visit_start", "visit_end", "events")


def stream_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every user over the event stream, late events and open visits included."""
    return run_complete(spark, visits(_events(spark, folder)), "visits")


STREAM_USER_VISITS_SQL = """
WITH e AS (SELECT user_id, ts, ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS opens
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts, SUM(COALESCE(opens, TRUE)::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS events FROM v GROUP BY user_id, visit
"""


def followed_by(first: DataFrame, then: DataFrame, within: str, lateness: str | None = None) -> DataFrame:
    """Pairs of a row of the stream ``first`` and one of ``then`` (``user_id``, ``id``, ``ts``) of the same user
    that comes at the same time or up to ``within`` later.

    With ``lateness``, both streams forget rows once no partner can come in time any more, and rows of
    ``first`` without a partner are in the result as well. Rows that come later than that are lost. Without
    it, all rows are remembered and only pairs are returned.
    """
    if lateness:
        first, then = first.withWatermark("ts", lateness), then.withWatermark("ts", lateness)
    a, b = first.alias("a"), then.alias("b")
    in_time = F.expr(f"a.user_id = b.user_id AND b.ts >= a.ts AND b.ts <= a.ts + INTERVAL {within}")
    return a.join(b, in_time, "left" if lateness else "inner").select(
        F.col("a.user_id"), F.col("a.id").alias("first_id"), F.col("a.ts").alias("first_ts"),
        F.col("b.id").alias("then_id"), F.col("b.ts").alias("then_ts"))


def stream_clicks_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with the errors that the same user meets within the next hour, over two event streams. Clicks
    without an error are added from the table of clicks, since an error may come however late."""
    of_type = lambda kind: _events(spark, folder).where(F.col("event_type") == kind).select("user_id", F.col("event_id").alias("id"), "ts")
    base = fresh_dir(spark, "clicks_with_errors")
    pairs = drain_to_table(followed_by(of_type("click"), of_type("error"), "1 HOUR"), f"{base}/pairs", f"{base}/pairs-checkpoint",
                           state_partitions=spark.sparkContext.defaultParallelism)
    clicks = drain_to_table(of_type("click"), f"{base}/clicks", f"{base}/clicks-checkpoint")
    # Whether a click has an error depends on its user and time alone.
    matched = pairs.select("user_id", F.col("first_ts").alias("ts")).distinct()
    alone = clicks.join(matched, ["user_id", "ts"], "left_anti").select(
        "user_id", "id", "ts", F.lit(None).cast("long"), F.lit(None).cast("timestamp"))
    return pairs.union(alone).toDF("user_id", "click_id", "click_ts", "error_id", "error_ts")


STREAM_CLICKS_WITH_ERRORS_SQL = """
SELECT c.user_id, c.event_id AS click_id, c.ts AS click_ts, e.event_id AS error_id, e.ts AS error_ts
FROM events c LEFT JOIN events e ON e.event_type = 'error' AND e.user_id = c.user_id AND e.ts >= c.ts AND e.ts <= c.ts + INTERVAL 1 HOUR
WHERE c.event_type = 'click' AND c.user_id IS NOT NULL AND c.ts IS NOT NULL
"""

def report_silences(events: DataFrame, table_dir: str, checkpoint_dir: str, lateness: str = "31 days") -> DataFrame:
    """Append users who met an error and then did nothing for an hour to a table, and return it with those
    whose hour isn't over. Run again with the same folders to go on; no silence is reported twice."""
    spark = events.sparkSession
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    try:
        found = silences(events.withColumn("is_error", F.col("event_type") == "error"), "user_id", "ts", "is_error", 3600, lateness)
        over = drain_to_table(found, table_dir, checkpoint_dir, state_partitions=spark.sparkContext.defaultParallelism)
        return over.union(open_alarms(spark, checkpoint_dir, "user_id", "ts")).withColumnRenamed("ts", "error_ts")
    finally:
        spark.conf.set(provider, before)


def stream_silent_after_error(spark: SparkSession, folder: str) -> DataFrame:
    """Users who met an error and then did nothing for an hour, each silence once. The end of the events
    counts as silence."""
    base = fresh_dir(spark, "silences")
    return report_silences(_events(spark, folder), f"{base}/table", f"{base}/checkpoint")


STREAM_SILENT_AFTER_ERROR_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT user_id, ts, LEAD(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next FROM e)
SELECT user_id, ts AS error_ts FROM n SEMI JOIN (SELECT user_id, ts FROM events WHERE event_type = 'error') x USING (user_id, ts)
WHERE next IS NULL OR next >= ts + INTERVAL 1 HOUR
"""

SQL_CHECKED_REPORTS = ["stream_silent_after_error", "stream_user_visits", "stream_clicks_with_errors"]
