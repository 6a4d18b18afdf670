"""Structured Streaming reports over the retail event feed (``retail_feed``).

Event time is ``invoice_ts`` and arrival time ``arrival_ts`` (UTC). About 3% of rows arrive
late and some are delivered twice; the windowed reports keep all window state (no
watermark) and publish in complete mode, so a late row still updates its old window and a
redelivered row counts again, as the reports require.

The library functions take a streaming (or batch) DataFrame; the ``(spark, folder)`` reports
stream the feed table's file directly from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import RETAIL_FEED, read_table
from tessera.streaming.merging import append_first_rows, merge_to_table
from tessera.streaming.runner import drain_to_table
from tessera.streaming.sources import file_stream, table_stream
from tessera.streaming.windows import price_and_events, window_agg


def hourly_price_by_country(feed: DataFrame) -> DataFrame:
    """Price sum and events per country in one-hour event-time windows."""
    return window_agg(feed, "invoice_ts", "1 hour", price_and_events(), keys=["country"])


def sliding_country(feed: DataFrame, country: str, size: str = "2 hours", slide: str = "45 minutes") -> DataFrame:
    """Price sum and events of one country in sliding event-time windows."""
    one = feed.where(F.col("country") == country)
    agg = window_agg(one, "invoice_ts", size, price_and_events(), slide=slide)
    return agg.select("window_start", "window_end", F.lit(country).alias("country"), "price_sum", "events")


def sliding_by_country(feed: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Price sum and events per country in sliding event-time windows."""
    return window_agg(feed, "invoice_ts", size, price_and_events(), keys=["country"], slide=slide)


def arrivals_by_window(feed: DataFrame, size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Rows per sliding window of arrival time."""
    return window_agg(feed, "arrival_ts", size, [F.count(F.lit(1)).alias("arrivals")], slide=slide)


def country_totals(feed: DataFrame) -> DataFrame:
    """Running events and quantity per country."""
    return feed.groupBy("country").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("quantity").cast("bigint")).alias("quantity_sum"))


def run_complete(spark: SparkSession, stream: DataFrame, name: str, trigger: dict | None = None) -> DataFrame:
    """Drain ``stream`` in complete mode into a fresh table folder with its own checkpoint,
    with one state partition per default task slot of the cluster."""
    base = fresh_dir(spark, name)
    return drain_to_table(stream, f"{base}/table", f"{base}/checkpoint", mode="complete", trigger=trigger,
                          state_partitions=spark.sparkContext.defaultParallelism)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "retail_feed", RETAIL_FEED)


def stream_hourly_price_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly price sums per country over the feed read as a stream, late rows included (complete mode)."""
    result = run_complete(spark, hourly_price_by_country(_feed(spark, folder)), "hourly_price")
    return result.orderBy("window_start", "country")


def stream_sliding_country(spark: SparkSession, folder: str, country: str = "Avalonia") -> DataFrame:
    """Two-hour windows sliding every 45 minutes for one country over the feed stream."""
    result = run_complete(spark, sliding_country(_feed(spark, folder), country), "sliding_country")
    return result.orderBy("window_start")


def stream_arrivals_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per 30-second window sliding every 10 seconds over the feed stream."""
    result = run_complete(spark, arrivals_by_window(_feed(spark, folder)), "arrivals")
    return result.orderBy("window_start")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each event of the feed once, as it was first delivered."""
    first = F.min(F.struct("arrival_ts", "invoice_ts", "country", "quantity", "unit_price")).alias("event")
    return feed.groupBy("id").agg(first).select("id", "event.*")


def stream_unique_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue per country over the feed stream, each redelivered event counted once.

    The stream appends all deliveries to a table, so no batch touches what earlier ones wrote. The windows
    are summed up over the first delivery of each event, however late it or another one comes.
    """
    base = fresh_dir(spark, "feed_deliveries")
    deliveries = _feed(spark, folder).select("id", "arrival_ts", "invoice_ts", "country", "quantity", "unit_price")
    events = first_deliveries(drain_to_table(deliveries, f"{base}/table", f"{base}/checkpoint"))
    sums = [F.count(F.lit(1)).alias("events"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")]
    return window_agg(events, "invoice_ts", "1 hour", sums, keys=["country"])


# Batch statements of the same windows, used to check the streams.
STREAM_UNIQUE_HOURLY_REVENUE_SQL = """
WITH e AS (SELECT * FROM retail_feed QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY arrival_ts) = 1)
SELECT time_bucket(INTERVAL 1 HOUR, invoice_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, invoice_ts) + INTERVAL 1 HOUR AS window_end,
       country, COUNT(*) AS events, SUM(quantity * unit_price) AS revenue
FROM e GROUP BY 1, 2, 3
"""

STREAM_HOURLY_PRICE_BY_COUNTRY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, invoice_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, invoice_ts) + INTERVAL 1 HOUR AS window_end,
       country, SUM(unit_price) AS price_sum, COUNT(*) AS events
FROM retail_feed GROUP BY 1, 2, 3
"""

STREAM_SLIDING_COUNTRY_SQL = """
WITH w AS (
  SELECT to_timestamp((floor(epoch(invoice_ts) / 2700) - k) * 2700) AS window_start, invoice_ts, unit_price
  FROM retail_feed, range(0, 3) r(k) WHERE country = 'Avalonia'
)
SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end, 'Avalonia' AS country,
       SUM(unit_price) AS price_sum, COUNT(*) AS events
FROM w WHERE invoice_ts >= window_start AND invoice_ts < window_start + INTERVAL 2 HOUR
GROUP BY 1
"""

STREAM_ARRIVALS_BY_WINDOW_SQL = """
WITH w AS (
  SELECT to_timestamp((floor(epoch(arrival_ts) / 10) - k) * 10) AS window_start, arrival_ts
  FROM retail_feed, range(0, 3) r(k)
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, COUNT(*) AS arrivals
FROM w WHERE arrival_ts >= window_start AND arrival_ts < window_start + INTERVAL 30 SECOND
GROUP BY 1
"""

SQL_CHECKED_REPORTS = [
    "stream_hourly_price_by_country", "stream_sliding_country", "stream_arrivals_by_window", "feed_lateness_profile",
    "stream_unique_hourly_revenue",
]
ORDERED = {"feed_lateness_profile": True}


# Reports over a folder of feed files, as delivered to a landing folder.

def feed_passthrough(spark: SparkSession, feed_folder: str, fmt: str = "parquet") -> DataFrame:
    """Append every feed row arriving in ``feed_folder`` (declared schema) to an output table."""
    base = fresh_dir(spark, "feed_passthrough")
    stream = file_stream(spark, feed_folder, RETAIL_FEED, fmt=fmt)
    return drain_to_table(stream, f"{base}/table", f"{base}/checkpoint", mode="append")


def backlog_windows(spark: SparkSession, feed_folder: str, files_per_batch: int = 2) -> DataFrame:
    """Drain the files present in ``feed_folder`` at most ``files_per_batch`` per micro-batch,
    then stop: hourly windows sliding every 15 minutes per country."""
    stream = file_stream(spark, feed_folder, RETAIL_FEED, max_files=files_per_batch)
    return run_complete(spark, sliding_by_country(stream), "backlog_windows").orderBy("window_start", "country")


def restartable_country_totals(spark: SparkSession, feed_folder: str, table_dir: str, checkpoint_dir: str
                               ) -> DataFrame:
    """Bring the per-country running totals up to date with the files in ``feed_folder``.

    Run again with the same ``checkpoint_dir`` after more files land: the query resumes from
    its committed offsets and state, so earlier files are neither recounted nor skipped.
    """
    stream = file_stream(spark, feed_folder, RETAIL_FEED)
    return drain_to_table(country_totals(stream), table_dir, checkpoint_dir, mode="complete",
                          state_partitions=spark.sparkContext.defaultParallelism)


def update_product_status(spark: SparkSession, feed_folder: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Bring a stored table of products up to date with the files in ``feed_folder``: events, units sold, and
    the latest price by event time. Run again with the same folders after more files land."""
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("invoice_ts", "id", "arrival_ts", "unit_price"))
    rows = file_stream(spark, feed_folder, RETAIL_FEED).select(
        "stock_code", F.lit(1).cast("long").alias("events"), F.col("quantity").cast("long").alias("units"), priced.alias("latest"))

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("stock_code").agg(F.sum("events").alias("events"), F.sum("units").alias("units"), F.max("latest").alias("latest"))

    return merge_to_table(rows, table_dir, checkpoint_dir, ["stock_code"], combine).select(
        "stock_code", "events", "units", F.col("latest.unit_price").alias("unit_price"), F.col("latest.invoice_ts").alias("priced_at"))


def append_unique_events(spark: SparkSession, feed_folder: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append the files in ``feed_folder`` to a table without events that were delivered before, which are
    remembered for 48 hours. Run again with the same folders after more files land."""
    return append_first_rows(file_stream(spark, feed_folder, RETAIL_FEED), table_dir, checkpoint_dir, "id", "arrival_ts", 48)


# Arrival delay buckets: (upper bound in seconds, label); the last bucket is open-ended.
LATENESS_BUCKETS = [(600, "under 10 minutes"), (3600, "10 to 60 minutes"), (6 * 3600, "1 to 6 hours"),
                    (36 * 3600, "6 to 36 hours"), (None, "over 36 hours")]


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Rows per arrival-delay bucket (arrival time minus event time), with their share and the
    cumulative share: the delay a watermark must allow to keep a given fraction of rows."""
    delay = F.col("arrival_ts").cast("double") - F.col("invoice_ts").cast("double")
    bucket = None
    for i, (bound, _) in enumerate(LATENESS_BUCKETS):
        if bound is None:
            bucket = bucket.otherwise(F.lit(i + 1))
        else:
            cond = delay < bound
            bucket = F.when(cond, F.lit(i + 1)) if bucket is None else bucket.when(cond, F.lit(i + 1))
    counts = feed.where(delay.isNotNull()).groupBy(bucket.alias("bucket_no")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(delay).alias("max_delay_seconds"))
    labels = feed.sparkSession.createDataFrame(
        [(i + 1, label) for i, (_, label) in enumerate(LATENESS_BUCKETS)], "bucket_no int, bucket string")
    total = F.sum("rows").over(Window.partitionBy())
    # The windows below run over at most five aggregated rows.
    running = F.sum("rows").over(Window.orderBy("bucket_no").rowsBetween(Window.unboundedPreceding, 0))
    return counts.join(F.broadcast(labels), "bucket_no").select(
        F.col("bucket_no").cast("int"), "bucket", "rows", "max_delay_seconds",
        (F.col("rows") / total).alias("share"), (running / total).alias("cumulative_share"),
    ).orderBy("bucket_no")


def feed_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay buckets of the event feed, to choose a watermark."""
    return lateness_profile(read_table(spark, folder, "retail_feed", ["invoice_ts", "arrival_ts"]))


FEED_LATENESS_PROFILE_SQL = """
WITH d AS (SELECT epoch(arrival_ts) - epoch(invoice_ts) AS delay FROM retail_feed WHERE arrival_ts IS NOT NULL AND invoice_ts IS NOT NULL),
b AS (SELECT CASE WHEN delay < 600 THEN 1 WHEN delay < 3600 THEN 2 WHEN delay < 21600 THEN 3 WHEN delay < 129600 THEN 4 ELSE 5 END AS bucket_no, delay FROM d),
c AS (SELECT bucket_no, COUNT(*) AS rows, MAX(delay) AS max_delay_seconds FROM b GROUP BY 1)
SELECT CAST(bucket_no AS INTEGER) AS bucket_no,
       ['under 10 minutes', '10 to 60 minutes', '1 to 6 hours', '6 to 36 hours', 'over 36 hours'][bucket_no] AS bucket,
       rows, max_delay_seconds, rows / SUM(rows) OVER () AS share,
       SUM(rows) OVER (ORDER BY bucket_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(rows) OVER () AS cumulative_share
FROM c ORDER BY bucket_no
"""
