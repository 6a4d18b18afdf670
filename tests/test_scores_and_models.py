"""Rank scores, the census income model and silhouettes against plain versions."""

import os
import random
import re
import warnings

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.functions import text_to_int
from tessera.operators.scores import rank_scores
from tessera.plans import advertising, census_models
from tessera.session import fresh_dir


@pytest.mark.parametrize("n", [0, 1, 3, 5, 97])
def test_scores_equal_counts_of_lesser_values(spark, n):
    rng = random.Random(n)
    values = [(i, rng.choice([0, 0, 0, 1, 5, 7, 90]), rng.randrange(1000)) for i in range(n)]
    df = spark.createDataFrame(values, "id int, a int, b int")
    got = rank_scores(df, {"score_a": F.col("a"), "score_b": F.col("b")}).collect()
    for r in got:
        for column, score in ((1, r.score_a), (2, r.score_b)):
            assert score == 1 + 5 * sum(v[column] < values[r.id][column] for v in values) // n
    assert len(got) == n


def test_whole_part_is_never_rounded_up(spark):
    df = spark.createDataFrame([("2." + "9" * 30,), ("-0.5",), ("9" * 25,), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(text_to_int("s")).collect()] == [2, 0, None, None, None]


def test_income_model_ranks_unseen_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    path = fresh_dir(spark, "census-model")
    got = census_models.census_income_classifier(spark, folder, path).toPandas()
    ranks, high = got["probability"].rank(), got["output"] == ">50K"
    area = (ranks[high].sum() - high.sum() * (high.sum() + 1) / 2) / (high.sum() * (~high).sum())
    assert len(got) > 500 and area >= 0.7
    assert (got["prediction"].eq(">50K") == (got["probability"] > 0.5)).all()
    # The kept model scores rows without a label, and of a class that it never saw.
    rows = spark.createDataFrame(got.drop(columns=["output", "probability", "prediction"]).head(3)).withColumn("race", F.lit("new"))
    assert PipelineModel.load(path).transform(rows).where("model_probability is not null").count() == 3


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_hourly_errors_of_the_sales_model(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    model = advertising.ad_multiple_regression(spark, folder).first()
    errors = {}
    for r in spark.read.parquet(f"{folder}/kafka_messages.parquet").collect():
        fields = (r.value or b"").decode().split(",")
        if len(fields) == 4 and all(re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", x) for x in fields):
            tv, radio, _, sales = map(float, fields)
            error = sales - (model.intercept + model.b_tv * tv + model.b_radio * radio)
            errors.setdefault(r.timestamp.replace(minute=0, second=0, microsecond=0), {})[r.topic, r.partition, r.offset] = error
    expected = [(hour, len(e), sum(e.values()) / len(e), (sum(x * x for x in e.values()) / len(e)) ** 0.5)
                for hour, e in sorted(errors.items())]
    got = sorted(map(tuple, advertising.ad_model_hourly_error(spark, folder).collect()))
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert all(g[2:] == pytest.approx(e[2:], abs=1e-6) for g, e in zip(got, expected))
