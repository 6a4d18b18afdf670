"""Backward elimination on made-up columns, and text and numbers that must survive a round trip."""

import numpy as np
import pytest

from tessera.functions import day_first_timestamp
from tessera.models.regression import backward_eliminate, least_squares_terms, two_sided_p
from tessera.session import fresh_dir
from tessera.sources.csv import write_and_reread_csv
from tessera.sources.messages import decode_records, encode_records, flag_values


def columns(spark, **values):
    rows = list(zip(*[v.tolist() for v in values.values()]))
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in values))


def test_pure_noise_leaves_the_intercept_alone(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(5, 1, 200)
    terms, removed = backward_eliminate(columns(spark, a=rng.normal(size=200), b=rng.normal(size=200), y=y), ["a", "b"], "y")
    assert [t.term for t in terms] == ["intercept"] and removed == 2
    assert terms[0].estimate == pytest.approx(y.mean()) and terms[0].p_value < 1e-6


def test_a_real_predictor_stays(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=300), rng.normal(size=300)
    terms, removed = backward_eliminate(columns(spark, a=a, b=b, y=2 * a + rng.normal(size=300)), ["a", "b"], "y")
    assert [t.term for t in terms] == ["a", "intercept"] and removed == 1


@pytest.mark.parametrize("other", ["constant", "collinear"])
def test_dependent_predictors_go_first(spark, other):
    rng = np.random.default_rng(5)
    a = rng.normal(size=100)
    b = np.ones(100) if other == "constant" else 3 * a + 1
    df = columns(spark, a=a, b=b, y=a + rng.normal(size=100) / 10)
    terms, removed = backward_eliminate(df, ["a", "b"], "y")
    assert [t.term for t in terms] == ["a", "intercept"] and removed == 1
    terms, stats = least_squares_terms(df, ["a", "b"], "y")
    assert [(t.term, t.p_value is None) for t in terms] == [("a", False), ("b", True), ("intercept", False)]
    slope, intercept = np.polyfit(a, np.array([r.y for r in df.collect()]), 1)
    assert [terms[0].estimate, terms[2].estimate] == pytest.approx([slope, intercept]) and stats.n == 100


def test_fewer_rows_than_terms(spark):
    rng = np.random.default_rng(6)
    names = [f"x{i}" for i in range(20)]
    values = {name: rng.normal(size=13) for name in names}
    df = columns(spark, **values, y=3 * values["x1"] + rng.normal(size=13) / 100)
    terms, stats = least_squares_terms(df, names, "y")
    assert len(terms) == 21 and sum(t.estimate is not None for t in terms) == 13 and all(t.p_value is None for t in terms)
    assert stats.rmse == pytest.approx(0, abs=1e-6) and stats.adj_r2 is None
    terms, removed = backward_eliminate(df, names, "y")
    assert removed == 21 - len(terms) and all(t.p_value <= 0.05 for t in terms[:-1]) and "x1" in [t.term for t in terms]
    assert backward_eliminate(df.limit(0), names, "y")[1] == 20 and len(least_squares_terms(df.limit(0), names, "y")[0]) == 21


def test_student_t_tail():
    # Values from a table of the t distribution.
    assert two_sided_p(2.228, 10) == pytest.approx(0.05, abs=1e-4)
    assert two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_line_breaks_empty_strings_and_nulls_survive_csv(spark):
    rows = [(1, "two\nlines"), (2, ""), (3, None), (4, ' a, "b" ')]
    df = spark.createDataFrame(rows, "k int, s string")
    back = write_and_reread_csv(df, fresh_dir(spark, "csv"), "k int, s string")
    assert sorted((r.k, r.s) for r in back.collect()) == rows


def test_numbers_survive_messages(spark):
    values = [12345678.5, 0.0005, 2.5, 20000000.0, 1e-30, -3e9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    records = encode_records(df, "id", ["v"])
    texts = {r.key: r.value for r in records.collect()}
    assert texts["0"] == "12345678.5" and texts["1"] == "0.0005" and texts["3"] == "20000000.0"
    envelope = records.selectExpr("cast(key as binary) key", "cast(value as binary) value", "'t' topic", "0 partition",
                                  "cast(0 as long) offset", "timestamp '2024-01-01' timestamp")
    got = {r.key: r.v for r in flag_values(decode_records(envelope), ["v"]).collect()}
    assert got == {str(i): v for i, v in enumerate(values)}


def test_single_digit_minutes(spark):
    df = spark.createDataFrame([("3.2.2024 7:5",), ("03.02.2024 07:05",)], "s string")
    assert df.select(day_first_timestamp("s").alias("t")).distinct().count() == 1
