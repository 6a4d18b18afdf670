"""Keys that fall silent after an event, found with keyed state and event-time timers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE = "silence"


class SilenceWatcher(StatefulProcessor):
    """For one key: the alarms that nothing has followed yet, and the times that late alarms may need.

    Times are microseconds. A timer fires once the watermark has passed the wait after an alarm, when
    nothing can follow it in time any more.
    """

    def __init__(self, wait_seconds: int):
        self.wait = wait_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(STATE, "alarms array<long>, times array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        alarms, times = map(set, self.state.get()) if self.state.exists() else (set(), set())
        known = set(alarms)
        for part in rows:
            times |= set(part["at"].tolist())
            alarms |= set(part.loc[part["alarm"], "at"].tolist())
        alarms = unfollowed(alarms, times, self.wait)
        for alarm in alarms - known:
            self.handle.registerTimer((alarm + self.wait) // 1000 + 1)
        self.keep(alarms, times, timerValues)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        alarms, times = map(set, self.state.get()) if self.state.exists() else (set(), set())
        over = {a for a in alarms if (a + self.wait) // 1000 + 1 <= expiredTimerInfo.getExpiryTimeInMs()}
        self.keep(alarms - over, times, timerValues)
        if over:
            yield pd.DataFrame({"key": [key[0]] * len(over), "at": sorted(over)})

    def keep(self, alarms: set[int], times: set[int], timerValues) -> None:
        # An alarm that is still to come is later than the watermark, and so is whatever follows it.
        times = {t for t in times if t > timerValues.getCurrentWatermarkInMs() * 1000}
        if alarms or times:
            self.state.update((sorted(alarms), sorted(times)))
        else:
            self.state.clear()

    def close(self) -> None:
        pass


def unfollowed(alarms: set[int], times: set[int], wait: int) -> set[int]:
    """Alarms without a later time within the wait."""
    ordered, left, after = sorted(times), set(), 0
    for alarm in sorted(alarms):
        while after < len(ordered) and ordered[after] <= alarm:
            after += 1
        if after == len(ordered) or ordered[after] >= alarm + wait:
            left.add(alarm)
    return left


def silences(rows: DataFrame, key: str, at: str, alarm: str, wait_seconds: int, lateness: str) -> DataFrame:
    """``key`` and ``at`` of each row of a stream whose ``alarm`` is true and that no row of the same key
    follows within the wait, reported once the watermark has passed it. Alarms of a key at the same time
    count once. Rows may come in any order, up to ``lateness`` late. Needs the RocksDB state store."""
    seen = rows.select(F.col(key).cast("long").alias("key"), F.col(at).alias("ts"), F.unix_micros(at).alias("at"),
                       F.coalesce(alarm, F.lit(False)).alias("alarm")).withWatermark("ts", lateness)
    found = seen.groupBy("key").transformWithStateInPandas(
        statefulProcessor=SilenceWatcher(wait_seconds), outputStructType="key long, at long", outputMode="Append", timeMode="EventTime")
    return found.select(F.col("key").alias(key), F.timestamp_micros("at").alias(at))


def open_alarms(spark: SparkSession, checkpoint_dir: str, key: str, at: str) -> DataFrame:
    """Alarms that nothing has followed so far and whose wait isn't over, from the state of a stopped stream."""
    state = spark.read.format("statestore").option("stateVarName", STATE).load(checkpoint_dir)
    return state.select(F.col("key.key").alias(key), F.explode("value.alarms").alias("at")).select(key, F.timestamp_micros("at").alias(at))
