"""Stored tables that a stream brings up to date in place.

A table is a folder of versions, ``batch=<number>/bucket=<number>``. A micro-batch writes a new version of
just those buckets that it changes, built from the versions of earlier batches. Running a batch again after
a failure replaces its own versions with the same rows, so nothing counts twice. Versions that a later one
has replaced are never read again and may be deleted at any time that no stream is running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import saved
from tessera.streaming.runner import finish

BUCKETS = 32


def _versions(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    stored = T.StructType([*schema, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(stored).parquet(table_dir)


def _latest(versions: DataFrame) -> DataFrame:
    """The rows of each bucket's last version. There is one number for each bucket, and the filter made of
    them reaches the folders."""
    last = versions.groupBy("bucket").agg(F.max("batch").alias("batch")).collect()
    if not last:
        return versions.limit(0)
    chosen = F.lit(False)
    for number in {r.batch for r in last}:
        chosen |= (F.col("batch") == number) & F.col("bucket").isin([r.bucket for r in last if r.batch == number])
    return versions.where(chosen)


def read_merged(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """What a table that a stream merges into holds now; nothing before its first batch."""
    try:
        return _latest(_versions(spark, table_dir, schema)).select(schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str, keys: Sequence[str],
                   combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Process everything available, bringing the table up to date after every batch, and return the table.

    ``combine`` turns rows with the columns of ``stream`` into one row per ``keys`` with the same columns.
    It is applied to new rows, and again to its results together with the stored rows, so the order and
    grouping in which rows are combined must not matter. Start again with the same folders to go on.
    """
    schema = stream.schema

    def merge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        placed = lambda df: df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
        new = saved(placed(combine(batch)))
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        rows = new.select(schema.fieldNames())
        if number and touched:
            earlier = _versions(spark, table_dir, schema).where((F.col("batch") < number) & F.col("bucket").isin(touched))
            rows = combine(rows.union(_latest(earlier).select(schema.fieldNames())))
        placed(rows).repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(f"{table_dir}/batch={number}")

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_merged(stream.sparkSession, table_dir, schema)


def append_first_rows(stream: DataFrame, table_dir: str, checkpoint_dir: str, key: str, at: str, remember_hours: int) -> DataFrame:
    """Append the rows of a stream to a table without those whose ``key`` already came, at most
    ``remember_hours`` earlier by ``at``. Returns the table.

    Of the rows of one batch, the one with the earliest ``at`` stays. Later batches look up keys only among
    the stored rows of the hours remembered, so their work doesn't grow with the table.
    """
    schema = stream.schema

    def append(batch: DataFrame, number: int) -> None:
        first = F.min(F.struct(at, *[c for c in schema.fieldNames() if c != at])).alias("row")
        new = saved(batch.groupBy(key).agg(first).select("row.*").select(schema.fieldNames()))
        since = new.agg(F.min(at)).first()[0]
        if number and since is not None:
            memory = F.expr(f"INTERVAL {int(remember_hours)} HOURS")
            oldest = F.lit(since) - memory
            known = spark_rows(batch.sparkSession).where((F.col("batch") < number) & (
                F.col("day") >= F.to_date(oldest)) & (F.col(at) >= oldest)).select(F.col(key).alias("known"), F.col(at).alias("known_at"))
            new = new.join(known, (F.col(key) == F.col("known")) & (F.col(at) <= F.col("known_at") + memory), "left_anti")
        new.withColumn("day", F.to_date(at)).write.partitionBy("day").mode("overwrite").parquet(f"{table_dir}/batch={number}")

    def spark_rows(spark: SparkSession) -> DataFrame:
        stored = T.StructType([*schema, T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())])
        return spark.read.schema(stored).parquet(table_dir)

    query = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark_rows(stream.sparkSession).select(schema.fieldNames())


def append_batch_reports(stream: DataFrame, table_dir: str, checkpoint_dir: str, report: Callable[[DataFrame], DataFrame],
                         trigger: dict | None = None) -> DataFrame:
    """Append ``report`` of every micro-batch to a table and return the table, for reports whose rows can be
    combined later, such as counts.

    Nothing is kept in memory between batches, however many keys have come, and a late row simply adds to
    its key. A batch that runs again after a failure replaces its own rows.
    """
    trigger = trigger or {"availableNow": True}
    schema = report(stream).schema

    def append(batch: DataFrame, number: int) -> None:
        report(batch).write.mode("overwrite").parquet(f"{table_dir}/batch={number}")

    spark = stream.sparkSession
    finish(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start(), trigger)
    try:
        return spark.read.schema(schema).parquet(table_dir).select(schema.fieldNames())
    except AnalysisException as error:  # no batch has come yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
