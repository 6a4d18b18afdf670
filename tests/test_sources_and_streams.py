"""Sources (CSV, text, JDBC, message records) and streams on rows built here. Values are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tessera.plans.feed_streams import (
    backlog_windows, country_totals, feed_passthrough, hourly_price_by_country, restartable_country_totals,
)
from tessera.session import fresh_dir
from tessera.sources.csv import read_csv, write_and_reread_csv
from tessera.sources.messages import decode_records, encode_records, parse_values
from tessera.sources.tables import KAFKA_ENVELOPE, RETAIL_FEED
from tessera.sources.text import read_delimited, read_lines, write_lines
from tessera.streaming.runner import drain_to_table
from tessera.streaming.sources import file_stream


def test_csv_round_trip_keeps_padding_nulls_and_empties(spark):
    df = spark.createDataFrame([(1, "  padded ", None), (2, "", "a,b"), (3, 'say "hi"', "İzmir")],
                               "id int, s string, t string")
    back = write_and_reread_csv(df, fresh_dir(spark, "csv_test"), "id int, s string, t string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_csv_inferred_types(spark):
    df = spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string")
    path = fresh_dir(spark, "csv_infer")
    df.write.option("header", "true").csv(path)
    assert [f.dataType.simpleString() for f in read_csv(spark, path).schema.fields] == ["int", "double", "string"]


def test_text_lines_keep_blank_lines_and_tabs(spark):
    df = spark.createDataFrame([("a b",), ("",), ("\tx  ",), ("   ",)], "value string")
    path = fresh_dir(spark, "text_test")
    write_lines(df, "value", path)
    assert sorted(r.value for r in read_lines(spark, path).collect()) == sorted(["a b", "", "\tx  ", "   "])


def test_delimited_header_is_dropped_by_position(spark):
    path = fresh_dir(spark, "delimited")
    # The second line repeats the header text on purpose: it is data and must survive.
    lines = ["a;b", "a;b", "1;", ";x y "]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    got = sorted((tuple(r) for r in read_delimited(spark, path, "a string, b string", ";").collect()), key=str)
    assert got == sorted([("a", "b"), ("1", None), (None, "x y ")], key=str)


def test_message_records_round_trip_and_quarantine(spark):
    ads = spark.createDataFrame([(1, 230.1, 0.0, 1.5, 22.1), (2, 1.0, None, 3.0, 4.0)],
                                "id long, tv double, radio double, newspaper double, sales double")
    enc = encode_records(ads, "id", ["tv", "radio", "newspaper", "sales"]).collect()
    assert [tuple(r) for r in enc] == [("1", "230.1,0.0,1.5,22.1"), ("2", None)]
    ts = dt.datetime(2024, 5, 1)
    raw = [(b"1", b"1.5,2,3.25,.5", "t", 0, 0, ts, 0), (None, b"1,2,3", "t", 0, 1, ts, 0),
           (b"2", b"1,x2,3,4", "t", 1, 2, ts, 0), (b"3", None, "t", 1, 3, ts, 0), (b"4", b"1,2,3,4,", "t", 1, 4, ts, 0)]
    good, bad = parse_values(decode_records(spark.createDataFrame(raw, KAFKA_ENVELOPE)), ["a", "b", "c", "d"])
    assert [tuple(r) for r in good.collect()] == [("1", 0, 0, 1.5, 2.0, 3.25, 0.5)]
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 3, 4]


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, RETAIL_FEED)


def feed_row(i, country, event, arrival, price=1.0, qty=1):
    return (i, 1, "S", "D", qty, event.date(), price, None, country, event, arrival)


T0 = dt.datetime(2024, 3, 4, 10, 0)


def test_late_row_updates_its_old_window(spark):
    landing = fresh_dir(spark, "late_landing")
    first = [feed_row(1, "A", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=5)),
             feed_row(2, "A", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=3))]
    # Arrives a day late for the 10:00 window.
    late = [feed_row(3, "A", T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(days=1), price=2.0)]
    feed_rows(spark, first).write.parquet(landing)
    base = fresh_dir(spark, "late_run")
    stream = hourly_price_by_country(file_stream(spark, landing, RETAIL_FEED))
    drain_to_table(stream, f"{base}/t", f"{base}/c", mode="complete")
    feed_rows(spark, late).write.mode("append").parquet(landing)
    stream = hourly_price_by_country(file_stream(spark, landing, RETAIL_FEED))
    out = drain_to_table(stream, f"{base}/t", f"{base}/c", mode="complete")
    got = {r.window_start: (r.price_sum, r.events) for r in out.collect()}
    assert got[T0] == (3.0, 2)
    assert got[T0 + dt.timedelta(hours=3)] == (1.0, 1)


def test_restart_does_not_double_count(spark):
    base = fresh_dir(spark, "restart")
    landing, table, ckpt = f"{base}/in", f"{base}/t", f"{base}/c"
    a = [feed_row(i, "A" if i % 2 else "B", T0, T0, qty=i) for i in range(1, 7)]
    b = [feed_row(i, "A", T0, T0, qty=10) for i in range(7, 9)] + [a[0]]  # a redelivered row counts again
    feed_rows(spark, a).write.parquet(landing)
    restartable_country_totals(spark, landing, table, ckpt)
    restartable_country_totals(spark, landing, table, ckpt)  # nothing new: same totals
    feed_rows(spark, b).write.mode("append").parquet(landing)
    got = {r.country: (r.events, r.quantity_sum) for r in restartable_country_totals(spark, landing, table, ckpt).collect()}
    whole = {r.country: (r.events, r.quantity_sum) for r in country_totals(feed_rows(spark, a + b)).collect()}
    assert got == whole == {"A": (6, 1 + 3 + 5 + 20 + 1), "B": (3, 2 + 4 + 6)}


def test_stream_equals_batch_over_many_micro_batches(spark):
    landing = fresh_dir(spark, "batches")
    rows = [feed_row(i, "ABC"[i % 3], T0 + dt.timedelta(minutes=7 * i), T0 + dt.timedelta(minutes=7 * i), price=i / 4)
            for i in range(60)]
    feed_rows(spark, rows).repartition(6).write.parquet(landing)
    assert len([f for f in os.listdir(landing.removeprefix("file:")) if f.endswith(".parquet")]) >= 4
    streamed = {tuple(r) for r in backlog_windows(spark, landing, files_per_batch=2).collect()}
    from tessera.plans.feed_streams import sliding_by_country
    batch = {tuple(r) for r in sliding_by_country(feed_rows(spark, rows)).collect()}
    assert streamed == batch
    passed = feed_passthrough(spark, landing)
    assert sorted(tuple(r) for r in passed.collect()) == sorted(tuple(r) for r in feed_rows(spark, rows).collect())


def test_writers_never_replace_a_folder_they_were_handed(spark):
    path = fresh_dir(spark, "existing")
    df = spark.createDataFrame([("keep",)], "value string")
    write_lines(df, "value", path)
    with pytest.raises(Exception):
        write_lines(df, "value", path)
    base = fresh_dir(spark, "foreign_table")
    df.write.parquet(f"{base}/t")
    landing = fresh_dir(spark, "foreign_landing")
    feed_rows(spark, [feed_row(1, "A", T0, T0)]).write.parquet(landing)
    with pytest.raises(FileExistsError):
        drain_to_table(country_totals(file_stream(spark, landing, RETAIL_FEED)), f"{base}/t", f"{base}/c",
                       mode="complete")
    assert [r.value for r in read_lines(spark, path).collect()] == ["keep"]


def test_csv_landing_stream_with_declared_schema(spark):
    landing = fresh_dir(spark, "csv_landing")
    whole_seconds = [feed_row(i, "AB"[i % 2], T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1),
                              price=i * 0.5) for i in range(12)]
    feed_rows(spark, whole_seconds).repartition(3).write.option("header", "true").csv(landing)
    base = fresh_dir(spark, "csv_stream")
    stream = file_stream(spark, landing, RETAIL_FEED, fmt="csv", header="true")
    out = drain_to_table(stream, f"{base}/t", f"{base}/c", mode="append")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in feed_rows(spark, whole_seconds).collect())
    with pytest.raises(ValueError):
        drain_to_table(stream, f"{base}/t2", f"{base}/c2", mode="update")


def test_watermark_finalises_windows_and_drops_rows_later_than_it(spark):
    from tessera.streaming.windows import price_and_events, window_agg

    landing = fresh_dir(spark, "watermark_landing")
    batches = [
        [feed_row(1, "A", T0 + dt.timedelta(minutes=5), T0), feed_row(2, "A", T0 + dt.timedelta(minutes=10), T0)],
        [feed_row(3, "A", T0 + dt.timedelta(hours=3), T0)],
        # Event time 10:30 arrives after the watermark (12:00) has passed its window.
        [feed_row(4, "A", T0 + dt.timedelta(minutes=30), T0), feed_row(5, "A", T0 + dt.timedelta(hours=3, minutes=10), T0)],
    ]
    base = fresh_dir(spark, "watermark_run")
    for rows in batches:
        # Each delivery is drained before the next lands; the checkpoint carries the watermark.
        feed_rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream = file_stream(spark, landing, RETAIL_FEED)
        hourly = window_agg(stream, "invoice_ts", "1 hour", price_and_events(), keys=["country"], watermark="1 hour")
        out = drain_to_table(hourly, f"{base}/t", f"{base}/c", mode="append")
    assert [(r.window_start, r.events) for r in out.collect()] == [(T0, 2)]


def test_dirty_people_csv_read_and_standardised(spark):
    from tessera.plans.people import standardise_people
    from tessera.sources.tables import PEOPLE

    path = fresh_dir(spark, "dirty_people")
    # Made-up hand-entered records: a surplus field, a thousands dot, padding, blanks.
    lines = [
        "row_no,name,age,gender,job,city,monthly_income,assets",
        "1,  ayşe yılmaz ,34,K,Mühendis, izmir ,4.800,ev|araba",
        "2,MEHMET KAYA,41,,muhendis,İzmir,7200,araba,surplus",
        "3,ali veli,,E,Doktor,,9100,",
    ]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    people = read_csv(spark, path, schema=PEOPLE)
    got = {r.row_no: r for r in standardise_people(people).collect()}
    assert (got[1].name, got[1].city, got[1].monthly_income, got[1].assets) == ("Ayşe Yılmaz", "IZMIR", 4.8, "ev|araba")
    assert (got[2].name, got[2].gender, got[2].city, got[2].assets) == ("Mehmet Kaya", "Bilinmiyor", "İZMIR", "araba")
    assert (got[3].age, got[3].city, got[3].assets) == (None, "Bilinmiyor", None)
    assert got[2].job == "muhendis"


def test_state_partitions_leave_the_session_setting_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    landing = fresh_dir(spark, "state_parts")
    rows = [feed_row(i, "AB"[i % 2], T0, T0, qty=i) for i in range(1, 9)]
    feed_rows(spark, rows).write.parquet(landing)
    base = fresh_dir(spark, "state_parts_run")
    out = drain_to_table(country_totals(file_stream(spark, landing, RETAIL_FEED)), f"{base}/t", f"{base}/c",
                         mode="complete", state_partitions=3)
    assert {r.country: r.quantity_sum for r in out.collect()} == {"B": 1 + 3 + 5 + 7, "A": 2 + 4 + 6 + 8}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
