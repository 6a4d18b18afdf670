"""Message-topic records: encoding rows as (key, value) text, decoding the binary envelope,
parsing comma-joined values with a quarantine for malformed ones, and batch publishing.

Records use Spark's fixed message envelope (key and value as bytes, topic, partition,
offset, timestamp, timestampType). Every step is a column expression, so decoding and
parsing run at scan speed on batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction, and an
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]{1,3})?$"


def plain_number(c: str) -> Column:
    """The shortest text that reads back to the same number, written without an exponent unless
    that would take more than 18 decimals or 20 digits before the point."""
    text = F.col(c).cast("string")
    exact = text.try_cast("decimal(38,18)")
    plain = F.regexp_replace(exact.cast("string"), r"([.][0-9]+?)0*$", "$1")
    return F.when(text.contains("E") & (exact.cast("double") == F.col(c)), plain).otherwise(text)


def encode_records(df: DataFrame, key: str, value_cols: Sequence[str], sep: str = ",") -> DataFrame:
    """``key`` as decimal text and the value columns joined by ``sep`` without quoting.

    Doubles take the shortest text that reads back to the same value, with at least one
    fractional digit. A null in any value column nulls the value.
    """
    parts: list[Column] = []
    for i, c in enumerate(value_cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(plain_number(c))
    return df.select(F.col(key).cast("string").alias("key"), F.concat(*parts).alias("value"))


def decode_records(df: DataFrame) -> DataFrame:
    """Binary key and value to UTF-8 text (null stays null), envelope fields kept."""
    return df.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def flag_values(decoded: DataFrame, fields: Sequence[str], sep: str = ",") -> DataFrame:
    """Split text values into typed double fields and flag each record.

    A record is good (``is_good``) when its value splits into exactly ``len(fields)`` pieces
    that are all decimal numbers; the fields are null on the others. Key, partition, offset and
    the raw value are kept on every record.
    """
    pieces = F.split(F.col("value"), sep, -1)
    ok = F.col("value").isNotNull() & (F.size(pieces) == len(fields))
    for i in range(len(fields)):
        ok = ok & F.coalesce(F.get(pieces, i).rlike(DECIMAL_NUMBER), F.lit(False))
    return decoded.select(
        "key", "partition", "offset", "value",
        *[F.when(ok, F.get(pieces, i).cast("double")).alias(name) for i, name in enumerate(fields)],
        ok.alias("is_good"),
    )


def parse_values(decoded: DataFrame, fields: Sequence[str], sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) views of :func:`flag_values`: good records with their typed fields;
    the rest with their partition, offset and raw value for inspection."""
    flagged = flag_values(decoded, fields, sep)
    good = flagged.where("is_good").select("key", "partition", "offset", *fields)
    bad = flagged.where(~F.col("is_good")).select("key", "partition", "offset", "value")
    return good, bad


def publish_records(records: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) records to ``topic`` in one batch through the Kafka sink.

    Needs Spark's Kafka connector on the classpath.
    """
    (records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def subscribe(spark, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming read of ``topic`` in the fixed envelope (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
