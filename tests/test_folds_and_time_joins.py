"""Folds, joins by time and mergeable summaries against plain Python, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import folds
from tessera.operators.folds import Fold, fold_groups
from tessera.operators.time_joins import overlapping_pairs, with_latest_before
from tessera.plans.events import ACTIVITY_STREAK, combined_summaries, store_daily_summaries

START = dt.datetime(2024, 1, 1)


def test_fold_of_a_hot_key_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(folds, "HELD_STATES", 3)
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", None, *"abcdefgh"]), rng.randrange(300)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "user string, day int").repartition(16)
    found = {r.user: (r.n, r.first) for r in fold_groups(df, ["user"], ["day"], ACTIVITY_STREAK, "n int, first date").collect()}
    days = defaultdict(set)
    for user, day in rows:
        days[user].add(day)
    for user, own in days.items():
        runs = [(sum(1 for _ in iter(lambda c=iter(range(day, 400)): next(c) in own, False)), -day) for day in own if day - 1 not in own]
        length, first = max(runs)
        assert found[user] == (length, dt.date(1970, 1, 1) + dt.timedelta(days=-first))
    assert found.keys() == days.keys()


def test_fold_with_several_keys_and_no_rows(spark):
    pairs = Fold(start=lambda: (0, 0), add=lambda s, x, y: (s[0] + x, s[1] + y), merge=lambda s, t: (s[0] + t[0], s[1] + t[1]), finish=lambda s: s)
    df = spark.createDataFrame([(1, "a", 1, 10), (1, "a", 2, 20), (1, "b", 3, 30)], "k int, l string, x int, y int")
    assert sorted(map(tuple, fold_groups(df, ["k", "l"], ["x", "y"], pairs, "xs int, ys int").collect())) == [(1, "a", 3, 30), (1, "b", 3, 30)]
    assert fold_groups(df.limit(0), ["k"], ["x", "y"], pairs, "xs int, ys int").collect() == []


def test_latest_earlier_row_of_a_hot_key(spark):
    rng = random.Random(2)
    row = lambda i: (i, rng.choice([7, 7, 7, 1, 2, None]), rng.choice([None, *[START + dt.timedelta(seconds=rng.randrange(400)) for _ in range(30)]]))
    asks, known = [row(i) for i in range(500)], [row(i) for i in range(60)]
    schema = "id int, user int, at timestamp"
    found = with_latest_before(spark.createDataFrame(asks, schema), spark.createDataFrame(known, schema), "user", "at", ["id"], "last").collect()
    assert sorted(r.id for r in found) == list(range(500))
    for r in found:
        earlier = [(at, i) for i, user, at in known if user is not None and user == r.user and at and r.at and at < r.at]
        assert (tuple(r.last) if r["last"] else None) == max(earlier, default=None)


def test_overlapping_periods_meet_once(spark):
    rng = random.Random(3)
    day = lambda n: START.date() + dt.timedelta(days=n)
    rows = [(i, rng.choice([1, 1, 2, None]), day(a := rng.randrange(-40, 200)), day(a + rng.choice([-3, 0, 1, 5, 90]))) for i in range(120)]
    df = spark.createDataFrame(rows, "id int, owner int, a date, b date")
    want = {(p[1], p[0], q[0], max(p[2], q[2]), min(p[3], q[3])) for p in rows for q in rows
            if p[0] < q[0] and p[1] and p[1] == q[1] and p[2] <= p[3] and q[2] <= q[3] and max(p[2], q[2]) <= min(p[3], q[3])}
    found = [tuple(r) for r in overlapping_pairs(df, "owner", "id", "a", "b", bin_days=7).collect()]
    assert len(found) == len(want) and set(found) == want


def test_overlapping_periods_with_repeated_keys_and_same_first_days(spark):
    rng = random.Random(5)
    day = lambda n: START.date() + dt.timedelta(days=n)
    rows = [(rng.choice([None, *range(40)]), rng.choice([1, 2, None]), day(a := rng.randrange(0, 900, 60)), rng.choice([None, *[day(a + rng.choice([-1, 0, 60, 2000]))] * 9]))
            for _ in range(90)]
    df = spark.createDataFrame(rows, "id int, owner int, a date, b date")
    usable = [p for p in rows if None not in p and p[2] <= p[3]]
    want = Counter((p[1], p[0], q[0], max(p[2], q[2]), min(p[3], q[3])) for p in usable for q in usable
                   if p[0] < q[0] and p[1] == q[1] and max(p[2], q[2]) <= min(p[3], q[3]))
    assert Counter(map(tuple, overlapping_pairs(df, "owner", "id", "a", "b").collect())) == want
    assert overlapping_pairs(df.where("a > b"), "owner", "id", "a", "b").collect() == []


def rows_made_by_explode(df) -> int:
    """Runs ``df`` and adds up the rows that come out of its explode steps."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()

    def made(node) -> int:
        own = node.metrics().apply("numOutputRows").value() if node.nodeName() == "Generate" else 0
        return own + sum(made(node.children().apply(i)) for i in range(node.children().size()))

    return made(execution.executedPlan())


def test_long_periods_are_copied_twice_on_average(spark):
    df = spark.range(200).selectExpr("id", "id % 20 as owner", "date_add(date'2024-01-01', cast(id as int)) as a",
                                     "date_add(date'2024-01-01', cast(id * 11 as int) + 500) as b")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all steps in one plan
    try:
        assert 200 <= rows_made_by_explode(overlapping_pairs(df, "owner", "id", "a", "b")) <= 2 * 200 + 20
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


@pytest.mark.parametrize("period", ["day", "month"])
def test_combined_summaries_are_near_the_exact_figures(spark, tmp_path, period):
    rng = random.Random(4)
    rows = [(START + dt.timedelta(days=rng.randrange(50)), rng.randrange(20_000), float(rng.randrange(1000))) for _ in range(60_000)]
    rows += [(dt.datetime(2023, 5, 5), None, None)]
    events = spark.createDataFrame(rows, "ts timestamp, user_id long, value double")
    found = combined_summaries(store_daily_summaries(events, f"{tmp_path}/days"), period).collect()
    groups = defaultdict(list)
    for ts, user, value in rows:
        groups[ts.date() if period == "day" else ts.date().replace(day=1)].append((user, value))
    assert {r.period_start for r in found} == groups.keys()
    for r in found:
        own = groups[r.period_start]
        users = len({u for u, _ in own if u is not None})
        assert r.events == len(own) and abs(r.users - users) <= max(1, 0.05 * users)
        values = sorted(v for _, v in own if v is not None)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            if not values:
                assert value is None
                continue
            first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
            assert first - 0.02 * len(values) - 1 <= share * len(values) <= last + 0.02 * len(values) + 1
