"""Advertising figures as message-topic records: encoding, publishing, decoding and parsing.

Records carry a market id as key and ``tv,radio,newspaper,sales`` as value. Incoming values
can be null, short or non-numeric; those are set aside in a quarantine table with their
partition and offset instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.messages import decode_records, encode_records, flag_values, parse_values, publish_records
from tessera.sources.tables import KAFKA_ENVELOPE, read_table
from tessera.streaming.runner import drain_to_table
from tessera.streaming.sources import table_stream

AD_FIELDS = ["tv", "radio", "newspaper", "sales"]
AD_TOPIC = "ad-spend"


def ad_spend_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Advertising rows encoded as message records: id as key, comma-joined figures as value."""
    return encode_records(read_table(spark, folder, "ad_spend", ["id", *AD_FIELDS]), "id", AD_FIELDS)


AD_SPEND_MESSAGES_SQL = """
SELECT CAST(id AS VARCHAR) AS key,
       CAST(tv AS VARCHAR) || ',' || CAST(radio AS VARCHAR) || ',' || CAST(newspaper AS VARCHAR) || ',' || CAST(sales AS VARCHAR) AS value
FROM ad_spend
"""


def kafka_publish_ad_spend(spark: SparkSession, folder: str, servers: str | None = None,
                           topic: str = AD_TOPIC) -> DataFrame:
    """The batch of encoded records for ``topic``; published when ``servers`` is given.

    Returns the records as handed to the message sink: topic, key and value as bytes.
    """
    records = ad_spend_messages(spark, folder)
    if servers:
        publish_records(records, servers, topic)
    return records.select(F.lit(topic).alias("topic"), F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))


def parse_ad_records(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) advertising records of decoded messages."""
    return parse_values(decode_records(messages), AD_FIELDS)


def kafka_ad_values_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed advertising records, with malformed ones set aside, from one read of the topic.

    Every record is parsed once and written partitioned by ``is_good``: the ``is_good=false``
    partition is the quarantine (partition, offset and raw value of each malformed record),
    and the good partition is read back as the result. Reading the topic once matters for a
    live topic, where two reads need not see the same records.
    """
    messages = spark.read.schema(KAFKA_ENVELOPE).parquet(f"{folder.rstrip('/')}/kafka_messages.parquet")
    out = fresh_dir(spark, "ad_records")
    flagged = flag_values(decode_records(messages), AD_FIELDS)
    flagged.write.mode("overwrite").partitionBy("is_good").parquet(out)
    # The declared schema types the partition column (discovery would read it as text).
    good = spark.read.schema(flagged.schema).parquet(out).where(F.col("is_good"))
    return good.select("key", "partition", "offset", *AD_FIELDS)


KAFKA_AD_VALUES_PARSE_SQL = """
WITH d AS (
  SELECT CAST(key AS VARCHAR) AS key, partition, "offset", string_split(CAST(value AS VARCHAR), ',') AS p
  FROM kafka_messages WHERE value IS NOT NULL
)
SELECT key, partition, "offset", CAST(p[1] AS DOUBLE) AS tv, CAST(p[2] AS DOUBLE) AS radio,
       CAST(p[3] AS DOUBLE) AS newspaper, CAST(p[4] AS DOUBLE) AS sales
FROM d WHERE len(p) = 4
  AND regexp_full_match(p[1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  AND regexp_full_match(p[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  AND regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  AND regexp_full_match(p[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
"""


def stream_kafka_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the message table read as a stream, appended to a table folder."""
    stream = decode_records(table_stream(spark, folder, "kafka_messages", KAFKA_ENVELOPE))
    base = fresh_dir(spark, "decoded_messages")
    return drain_to_table(stream, f"{base}/table", f"{base}/checkpoint", mode="append")


STREAM_KAFKA_DECODE_SQL = """
SELECT CAST(key AS VARCHAR) AS key, CAST(value AS VARCHAR) AS value, topic, partition, "offset", timestamp
FROM kafka_messages
"""

SQL_CHECKED_REPORTS = ["ad_spend_messages", "kafka_ad_values_parse", "stream_kafka_decode"]
