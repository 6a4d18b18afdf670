"""Streams with late rows, several batches and restarts, on events made up for the tests."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.plans.event_streams import followed_by, report_silences, visits
from tessera.plans.feed_streams import run_complete
from tessera.sources.tables import EVENTS
from tessera.streaming.merging import append_batch_reports, merge_to_table
from tessera.streaming.runner import drain_to_table
from tessera.streaming.sources import file_stream

START = dt.datetime(2024, 1, 1)


def land(spark, folder, number, rows):
    """One file of events, as minutes, user and type, that arrives after those before it."""
    df = spark.createDataFrame([(i, START + dt.timedelta(minutes=m), user, kind, 1.0, None) for i, (m, user, kind) in enumerate(rows)], EVENTS)
    df.coalesce(1).write.parquet(f"{folder}/{number}")


def stream(spark, folder):
    return file_stream(spark, f"{folder}/*", EVENTS, max_files=1)


def minutes(ts):
    return (ts - START).total_seconds() / 60


def test_a_late_event_joins_two_visits(spark, tmp_path):
    for number, rows in enumerate([[(0, 1, "a"), (60, 1, "a"), (200, 1, "a")], [(30, 1, "a")], [(231, 1, "a")]]):
        land(spark, tmp_path, number, rows)
    found = run_complete(spark, visits(stream(spark, tmp_path)), "visits").collect()
    assert sorted((minutes(r.visit_start), minutes(r.visit_end), r.events) for r in found) == [(0, 60, 3), (200, 200, 1), (231, 231, 1)]


def silent_users(rows):
    return sorted((user, m) for m, user in {(m, u) for m, u, kind in rows if kind == "error"}
                  if not any(u == user and m < other < m + 60 for other, u, _ in rows))


@pytest.mark.parametrize("lateness", ["31 days", "3 hours"])
def test_silences_are_reported_once_across_restarts(spark, tmp_path, lateness):
    rng = random.Random(5)
    rows = [(m + rng.randrange(-90, 90), rng.randrange(4), rng.choice(["error", "view", None])) for m in range(0, 3000, 15)]
    parts = [rows[i:i + 40] for i in range(0, len(rows), 40)]
    out = lambda: report_silences(stream(spark, f"{tmp_path}/in"), f"{tmp_path}/table", f"{tmp_path}/checkpoint", lateness)
    for number, part in enumerate(parts):
        land(spark, f"{tmp_path}/in", number, part)
        if number in (1, 3, len(parts) - 1):
            so_far = [row for part in parts[:number + 1] for row in part]
            assert sorted((r.user_id, minutes(r.error_ts)) for r in out().collect()) == silent_users(so_far)
    if lateness == "3 hours":  # most waits are over, and those were reported by timers
        assert spark.read.parquet(f"{tmp_path}/table").count() > len(silent_users(rows)) / 2


def test_pairs_with_bounded_memory(spark, tmp_path):
    land(spark, tmp_path, 0, [(0, 1, "click"), (10, 2, "click"), (50, 1, "error")])
    land(spark, tmp_path, 1, [(60, 1, "error"), (61, 1, "error"), (71, 2, "error")])
    land(spark, tmp_path, 2, [(900, 3, "click"), (900, 3, "error")])
    of_type = lambda kind: stream(spark, tmp_path).where(F.col("event_type") == kind).select("user_id", F.col("event_id").alias("id"), "ts")
    pairs = followed_by(of_type("click"), of_type("error"), "1 HOUR", lateness="2 hours")
    found = drain_to_table(pairs, f"{tmp_path}-table", f"{tmp_path}-checkpoint").collect()
    assert sorted((r.user_id, minutes(r.first_ts), r.then_ts and minutes(r.then_ts)) for r in found) == [
        (1, 0, 50), (1, 0, 60), (2, 10, None), (3, 900, 900)]


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    def totals():
        rows = stream(spark, f"{tmp_path}/in").select("user_id", F.lit(1).cast("long").alias("n"))
        combine = lambda df: df.groupBy("user_id").agg(F.sum("n").alias("n"))
        return sorted(map(tuple, merge_to_table(rows, f"{tmp_path}/table", f"{tmp_path}/checkpoint", ["user_id"], combine, buckets=3).collect()))

    land(spark, f"{tmp_path}/in", 0, [(0, user, "a") for user in range(9)])
    land(spark, f"{tmp_path}/in", 1, [(1, 3, "a")])
    want = [(user, 1 + (user == 3)) for user in range(9)]
    assert totals() == want
    # As if the stream had failed after it wrote its last batch, before it took note of that.
    for name in ("1", ".1.crc"):
        Path(f"{tmp_path}/checkpoint/commits/{name}").unlink()
    assert totals() == want
    written = {p.parent.name for p in Path(f"{tmp_path}/table/batch=1").rglob("*.parquet")}
    assert len(written) == 1  # the second batch touched one bucket alone
    land(spark, f"{tmp_path}/in", 2, [(2, 3, "a")])
    assert totals() == [(user, 1 + 2 * (user == 3)) for user in range(9)]


def test_reports_of_batches_add_up_after_a_batch_runs_again(spark, tmp_path):
    def totals():
        parts = append_batch_reports(stream(spark, f"{tmp_path}/in"), f"{tmp_path}/table", f"{tmp_path}/checkpoint",
                                     lambda df: df.groupBy("user_id").agg(F.count("*").alias("n")))
        return sorted(map(tuple, parts.groupBy("user_id").agg(F.sum("n")).collect()))

    land(spark, f"{tmp_path}/in", 0, [(0, 1, "a"), (1, 1, "a"), (1, 2, "a")])
    land(spark, f"{tmp_path}/in", 1, [(0, 1, "a")])
    assert totals() == [(1, 3), (2, 1)]
    # As if the stream had failed after it wrote its last batch, before it took note of that.
    for name in ("1", ".1.crc"):
        Path(f"{tmp_path}/checkpoint/commits/{name}").unlink()
    assert totals() == [(1, 3), (2, 1)]
