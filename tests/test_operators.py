"""Column functions and operators on small frames built here, including odd rows: nulls,
repeated rows, repeated keys, blank text and Turkish letters. All values are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest

from pyspark.sql import functions as F

from tessera.functions import (
    capitalize_words, characters, day_first_timestamp, decimal_comma, int_div, key_unit, space_tokens, title_words,
)
from tessera.operators.cleaning import rare_value_filter, recode, strip_suffix, trim_strings
from tessera.operators.joins import cogroup_lists, join_audit, keys_absent_from, lookup
from tessera.operators.profiling import null_profile, numeric_describe, token_profile, value_frequencies
from tessera.operators.ranking import top_k, with_row_index
from tessera.operators.text import corpus_size, word_counts
from tessera.plans.retail import cancelled_total, code_comparison, month_grid_revenue


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_decimal_comma(spark):
    df = spark.createDataFrame([("2,55",), ("0,00",), (None,), ("n/a",), (" 12,5 ",), ("1,005",)], "p string")
    got = [r[0] for r in df.select(decimal_comma("p")).collect()]
    assert got == [decimal.Decimal("2.55"), decimal.Decimal("0.00"), None, None, decimal.Decimal("12.50"),
                   decimal.Decimal("1.01")]


def test_day_first_timestamp_padding_and_junk(spark):
    df = spark.createDataFrame([("3.2.2024 7:05",), ("03.02.2024 07:05",), (" 03.02.2024 07:05 ",), ("n/a",),
                                (None,), ("31.02.2024 10:00",)], "d string")
    got = [r[0] for r in df.select(day_first_timestamp("d")).collect()]
    want = dt.datetime(2024, 2, 3, 7, 5)
    assert got[:3] == [want, want, want]
    assert got[3:] == [None, None, None]


def test_word_capitalisation(spark):
    df = spark.createDataFrame([("ahmet  yılmaz ",), ("İZMİR",), ("",), (None,), ("élan vital",)], "s string")
    caps = [r[0] for r in df.select(capitalize_words("s")).collect()]
    assert caps == ["Ahmet  Yılmaz ", "İZMİR", "", None, "Élan Vital"]
    title = [r[0] for r in df.select(title_words("s")).collect()]
    assert title == ["Ahmet  Yılmaz ", "İ" + "ZMİR".lower(), "", None, "Élan Vital"]


def test_space_tokens_and_characters(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("\tx",)], "s string")
    assert [r[0] for r in df.select(space_tokens("s")).collect()] == [["a", "", "b", ""], [""], ["\tx"]]
    assert [r[0] for r in df.select(characters("s")).collect()] == [["a", " ", " ", "b", " "], [], ["\t", "x"]]


def test_key_unit_matches_python_md5(spark):
    df = spark.createDataFrame([(1,), (42,), (123456789,)], "id long")
    got = [r[0] for r in df.select(key_unit(142, "id")).collect()]
    want = [int(hashlib.md5(f"142:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in (1, 42, 123456789)]
    assert got == want


def test_int_div_truncates_and_guards_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0)], "a long, b long")
    assert [r[0] for r in df.select(int_div("a", "b")).collect()] == [3, -3, None]


def test_cogroup_lists_keeps_duplicates_and_empties(spark):
    left = spark.createDataFrame([(1, 2), (3, 4), (3, 6), (3, 4)], "k int, v int")
    right = spark.createDataFrame([(3, 9.0), (5, 1.5)], "k int, p double")
    got = sorted(rows(cogroup_lists(left, right, "k", "k", "v", "p", "key", "vs", "ps")))
    assert got == [(1, [2], []), (3, [4, 4, 6], [9.0]), (5, [], [1.5])]


def test_join_audit_and_anti_join(spark):
    left = spark.createDataFrame([(1,), (3,), (3,), (None,), (7,)], "k int")
    right = spark.createDataFrame([(3,), (3,), (1,), (None,)], "k int")
    got = join_audit(left, right, "k", "k").first()
    assert tuple(got) == (5, 4, 5, 2)
    absent = keys_absent_from(left, "k", right, "k")
    assert sorted(r[0] for r in absent.collect() if r[0] is not None) == [7]


def test_lookup_keeps_or_drops_unmatched(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (9, "c")], "id int, x string")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "id int, name string")
    assert sorted(rows(lookup(fact, dim, "id", "id", ["name"])), key=str) == [(1, "a", "one"), (2, "b", "two"),
                                                                            (9, "c", None)]
    assert len(rows(lookup(fact, dim, "id", "id", ["name"], missing="drop"))) == 2
    with pytest.raises(Exception, match="no id for id 9"):
        lookup(fact, dim, "id", "id", ["name"], missing="error").collect()
    assert len(rows(lookup(fact.where("id < 9"), dim, "id", "id", ["name"], missing="error"))) == 2


def test_top_k_ties_and_rank(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", 5)], "w string, n long")
    got = rows(top_k(df, [F.desc("n"), F.desc("w")], 3))
    assert got == [(1, "d", 5), (2, "b", 3), (3, "a", 3)]


def test_with_row_index_is_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("key"))
    got = sorted(rows(with_row_index(df, "key", partitions=7)))
    assert [g[1] for g in got] == list(range(5000))
    assert [g[0] for g in got] == sorted(g[0] for g in got)


def test_profiles(spark):
    df = spark.createDataFrame([("a", 1, None), ("?", None, "x?"), ("a", 3, "y")], "s string, n int, t string")
    assert rows(null_profile(df)) == [("s", 0), ("n", 1), ("t", 1)]
    assert rows(token_profile(df, "?")) == [("s", 1, True), ("n", 0, False), ("t", 1, True)]
    assert sorted(rows(value_frequencies(df, ["s"]))) == [("s", "?", 1), ("s", "a", 2)]
    single = spark.createDataFrame([(5,)], "n int")
    assert rows(numeric_describe(single, ["n"])) == [("n", 1, 5.0, None, 5.0, 5.0)]


def test_cleaning_rules(spark):
    df = spark.createDataFrame([(" x ", " <=50K."), ("y", ">50K"), (None, "a.b.")], "s string, o string")
    trimmed = trim_strings(df).select("s", strip_suffix("o", ".").alias("o"))
    assert rows(trimmed) == [("x", "<=50K"), ("y", ">50K"), (None, "a.b")]
    edu = spark.createDataFrame([("9th",), ("Masters",), ("Bachelors",)], "e string")
    groups = {"High-School": ["9th"], "Post-Graduate": ["Masters"]}
    assert [r[0] for r in edu.select(recode("e", groups)).collect()] == ["High-School", "Post-Graduate", "Bachelors"]


def test_rare_value_filter(spark):
    df = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", "q"), ("b", "p"), (None, "p")], "x string, y string")
    kept = rows(rare_value_filter(df, ["x", "y"], 2))
    assert sorted(kept, key=str) == sorted([("a", "p"), ("a", "p"), (None, "p")], key=str)


def test_word_counts_and_corpus_size(spark):
    df = spark.createDataFrame([("Bir bir  iki",), ("",), ("iki",)], "v string")
    assert dict(rows(word_counts(df, "v"))) == {"Bir": 1, "bir": 1, "": 2, "iki": 2}
    assert dict(rows(word_counts(df, "v", lower=True, drop=["", "bir"]))) == {"iki": 2}
    assert rows(corpus_size(df, "v")) == [(3, 6, 4)]


def test_cancelled_total_has_no_row_without_cancellations(spark):
    schema = "invoice_no string, quantity int, unit_price string"
    none = spark.createDataFrame([("1", 2, "1,00")], schema)
    assert rows(cancelled_total(none)) == []
    some = spark.createDataFrame([("C1", -2, "1,50"), ("C1", -2, "1,50"), ("c2", -1, "9,00"), ("C3", -1, None)], schema)
    assert rows(cancelled_total(some)) == [(True, decimal.Decimal("-6.00"))]


def test_code_comparison(spark):
    lines = spark.createDataFrame([("A",), ("A",), ("B",), ("b",)], "stock_code string")
    feed = spark.createDataFrame([("B",), ("C",)], "stock_code string")
    got = sorted(rows(code_comparison(lines, feed)))
    assert got == [("A", 2, 0, False, 2), ("B", 1, 1, True, 0), ("C", 0, 1, False, 0), ("b", 1, 0, False, 1)]


def test_month_grid_fills_empty_cells(spark):
    lines = spark.createDataFrame(
        [("X", "03.01.2024 10:00", 2, "1,50"), ("X", "junk", 5, "1,00"), ("Y", "5.2.2024 9:00", -1, "2,00"),
         ("Y", "5.2.2024 9:00", 1, None)],
        "country string, invoice_date string, quantity int, unit_price string")
    got = {(r.country, r.month): (r.revenue, r.lines)
           for r in month_grid_revenue(lines, dt.date(2024, 1, 1), dt.date(2024, 3, 1)).collect()}
    assert len(got) == 6
    assert got[("X", dt.date(2024, 1, 1))] == (decimal.Decimal("3.00"), 1)
    assert got[("Y", dt.date(2024, 2, 1))] == (decimal.Decimal("-2.00"), 1)
    assert got[("X", dt.date(2024, 3, 1))] == (decimal.Decimal("0.00"), 0)


def test_profiles_take_any_column_name(spark):
    df = spark.createDataFrame([(None, "a")], "`it's` string, `two words` string")
    assert rows(null_profile(df)) == [("it's", 1), ("two words", 0)]


def test_broadcast_guard_bounds_rows_and_bytes(spark):
    from tessera.operators.joins import is_small

    df = spark.range(0, 1000).selectExpr("id", "repeat('x', 100) AS pad")
    assert is_small(df, max_rows=1000, max_bytes=10**6)
    assert not is_small(df, max_rows=999, max_bytes=10**6)
    assert not is_small(df, max_rows=1000, max_bytes=50_000)


def test_scale_conf_sizes_partitions():
    from tessera.session import MB, scale_conf

    conf = scale_conf(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * MB)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * MB)
    assert scale_conf(10 * MB)["spark.sql.shuffle.partitions"] == "200"


def test_inline_bag_operations(spark):
    from tessera.operators.sets import subtract_keep_duplicates

    # Small made-up bags of numbers.
    a = spark.createDataFrame([(v,) for v in [4, 9, 9, 13, 4, 9, 30]], "v int")
    b = spark.createDataFrame([(v,) for v in [41, 58, 58, 4, 41, 30]], "v int")
    assert a.union(b).count() == 13
    assert sorted(r.v for r in a.intersect(b).collect()) == [4, 30]
    assert sorted(r.v for r in subtract_keep_duplicates(b, a).collect()) == [41, 41, 58, 58]
    assert tuple(b.agg(F.sum("v"), F.count("v")).first()) == (232, 6)
    with_null = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, s string")
    assert subtract_keep_duplicates(with_null, with_null.where("k = 1")).count() == 1


def test_inline_keyed_sums_and_integer_means(spark):
    pairs = spark.createDataFrame([("x", 12), ("y", 20), ("x", 9), ("y", 25), ("y", 4)], "k string, v long")
    got = pairs.groupBy("k").agg(F.sum("v").alias("s"), F.count("v").alias("n")) \
        .select("k", "s", int_div("s", "n").alias("mean")).orderBy("k")
    assert rows(got) == [("x", 21, 10), ("y", 49, 16)]


def test_fractional_text_to_int(spark):
    from tessera.functions import text_to_int

    df = spark.createDataFrame([("17.95",), ("0.4",), ("86000.07",), ("-7.9",), ("n/a",)], "s string")
    assert [r[0] for r in df.select(text_to_int("s")).collect()] == [17, 0, 86000, -7, None]


def test_sql_session_functions(spark):
    from tessera.functions.sql import register_sql_functions

    names = register_sql_functions(spark)
    assert set(names) == {"capitalize_words", "title_words", "decimal_comma", "day_first_ts"}
    got = spark.sql("SELECT decimal_comma(' 2,55 ') AS p, decimal_comma('n/a') AS bad, "
                    "day_first_ts('3.2.2024 7:05') AS t, day_first_ts('junk') AS none, "
                    "capitalize_words('ali  veli') AS c, title_words('İZMİR') AS ti").first()
    assert got.p == decimal.Decimal("2.55") and got.bad is None
    assert got.t == dt.datetime(2024, 2, 3, 7, 5) and got.none is None
    assert got.c == "Ali  Veli" and got.ti == "İ" + "ZMİR".lower()
