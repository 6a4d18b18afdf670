"""Run a streaming query into a table folder and hand back the table.

* Append mode writes through the Parquet file sink, whose commit log makes each
  micro-batch's files visible exactly once, even when a batch is retried.
* Complete mode goes through ``foreachBatch``: each batch's whole result table is written
  over the table folder, which is idempotent when a failed batch is replayed from the
  checkpoint.

Every query gets its own checkpoint folder; restarting with the same folder resumes from the
last committed offsets, so no file is read twice or skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str, mode: str = "append",
                   trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` writing to ``table_dir``; ``trigger`` defaults to draining what is
    available now and stopping. ``mode`` is ``append`` (file sink) or ``complete`` (whole
    result per batch); update mode would need a keyed merge into the table and is refused."""
    if mode not in ("append", "complete"):
        raise ValueError(f"output mode {mode!r}: use 'append' or 'complete'")
    trigger = trigger or {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    if mode == "append":
        return writer.format("parquet").option("path", table_dir).start()

    def overwrite(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    # The per-batch overwrite may only replace a table this query wrote: an existing table is
    # accepted only when the checkpoint shows an earlier run of the same query.
    spark = stream.sparkSession
    if _table_exists(spark, table_dir):
        if not _checkpoint_exists(spark, checkpoint_dir):
            raise FileExistsError(f"{table_dir} exists and was not written by the query checkpointed at "
                                  f"{checkpoint_dir}")
    else:
        # An empty table first, so a query that sees no data still leaves a readable table.
        spark.createDataFrame([], stream.schema).write.mode("errorifexists").parquet(table_dir)

    return writer.foreachBatch(overwrite).start()


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def drain_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str, mode: str = "append",
                   trigger: dict | None = None, query_name: str | None = None,
                   state_partitions: int | None = None) -> DataFrame:
    """Process everything available, stop, and return the table folder as a batch DataFrame.

    ``state_partitions`` sets the number of state partitions of a new stateful query (Spark
    takes it from the session's shuffle setting when the query first runs and records it in
    the checkpoint; a restarted query keeps the recorded number). A query copies the settings when
    it starts, so the session gets its own back at once, not when the query has stopped.
    """
    conf = stream.sparkSession.conf
    saved = conf.get(SHUFFLE_PARTITIONS)
    if state_partitions:
        conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        query = start_to_table(stream, table_dir, checkpoint_dir, mode, trigger, query_name)
    finally:
        if state_partitions:
            conf.set(SHUFFLE_PARTITIONS, saved)
    finish(query, trigger)
    return stream.sparkSession.read.parquet(table_dir)


def finish(query: StreamingQuery, trigger: dict | None = None) -> None:
    """Wait until a query started with ``trigger`` has processed everything available, then stop it."""
    try:
        if trigger and "availableNow" not in trigger and "once" not in trigger:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _checkpoint_exists(spark: SparkSession, checkpoint_dir: str) -> bool:
    """True when a streaming query has already written its metadata file to the folder."""
    try:
        spark.read.text(f"{checkpoint_dir}/metadata")
        return True
    except AnalysisException:
        return False
