"""Streams over tables that are stored as folders of part files."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import advertising, feed_streams, messages
from tessera.session import fresh_dir
from tessera.sources.tables import RETAIL_FEED
from tessera.streaming.runner import start_to_table
from tessera.streaming.sources import table_stream


@pytest.fixture(scope="module")
def split_tables(spark):
    """The streamed tables as folders of several part files."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = fresh_dir(spark, "split-tables")
    for table, parts in (("retail_feed", 3), ("kafka_messages", 3), ("ad_spend", 2)):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(parts).write.parquet(f"{folder}/{table}.parquet")
    return source, folder


@pytest.mark.parametrize("report", [
    feed_streams.stream_hourly_price_by_country, feed_streams.stream_sliding_country,
    feed_streams.stream_arrivals_by_window, messages.stream_kafka_decode, advertising.ad_sales_forecast,
])
def test_same_rows_from_one_file_and_from_a_folder(spark, split_tables, report):
    one, many = (report(spark, folder) for folder in split_tables)
    rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    one, many = rounded(one), rounded(many)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0


def test_forecast_scores_every_readable_budget_with_the_kept_model(spark, split_tables):
    source, _ = split_tables
    path = fresh_dir(spark, "forecast-model")
    for _ in range(2):  # the second run replaces the first model
        got = advertising.ad_sales_forecast(spark, source, path)
    model = advertising.ad_multiple_regression(spark, source).first()
    expected = F.lit(model.intercept) + model.b_tv * F.col("tv") + model.b_radio * F.col("radio")
    assert got.where(F.abs(F.col("prediction") - expected) > 1e-6).count() == 0


def test_a_table_arrives_in_batches_of_some_files(spark, split_tables):
    _, many = split_tables
    stream = table_stream(spark, many, "retail_feed", RETAIL_FEED, max_files=1)
    base = fresh_dir(spark, "batches")
    query = start_to_table(stream, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 3
    assert spark.read.parquet(f"{base}/table").count() == spark.read.parquet(f"{many}/retail_feed.parquet").count()
