"""Sales models of advertising budgets (``ad_spend``): simple, multiple and three-channel least
squares, held-out residuals and backward elimination.

Training markets are chosen by a hash of the market id (seed 142, 80%), so the split does
not depend on partitioning and is the same on every rerun and cluster size.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import in_training
from tessera.models.regression import (
    backward_eliminate, coefficient_terms, elimination_frame, fit_least_squares, fit_stats, keep_model, terms_frame,
)
from tessera.session import fresh_dir
from tessera.sources.messages import DECIMAL_NUMBER, decode_records
from tessera.sources.tables import KAFKA_ENVELOPE, read_table
from tessera.streaming.runner import drain_to_table
from tessera.streaming.sources import table_stream

SEED = 142
CHANNELS = ["tv", "radio", "newspaper"]


def _ads(spark: SparkSession, folder: str, required: list[str]) -> DataFrame:
    ads = read_table(spark, folder, "ad_spend", ["id", *CHANNELS, "sales"]).dropna(subset=required)
    return ads.withColumn("is_train", in_training(SEED, "id"))


def _train(ads: DataFrame) -> DataFrame:
    return ads.where("is_train")


def ad_simple_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on total spend (tv + radio + newspaper) by least squares on training markets."""
    ads = _ads(spark, folder, [*CHANNELS, "sales"]).withColumn("spend", F.col("tv") + F.col("radio") + F.col("newspaper"))
    model = fit_least_squares(_train(ads), ["spend"], "sales")
    slope, intercept = coefficient_terms(model, ["spend"])
    stats = fit_stats(model)
    schema = "intercept double, slope double, n_train bigint, rmse double, r2 double"
    return spark.createDataFrame([(intercept.estimate, slope.estimate, stats.n, stats.rmse, stats.r2)], schema)


def tv_radio_model(spark: SparkSession, folder: str):
    """Advertising rows with the training flag, and the least-squares model of sales on TV and radio."""
    ads = _ads(spark, folder, ["tv", "radio", "sales"])
    return ads, fit_least_squares(_train(ads), ["tv", "radio"], "sales")


def ad_multiple_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on TV and radio spend by least squares on training markets, with RMSE, R squared and adjusted R squared."""
    _, model = tv_radio_model(spark, folder)
    b_tv, b_radio, intercept = coefficient_terms(model, ["tv", "radio"])
    s = fit_stats(model)
    schema = "intercept double, b_tv double, b_radio double, n_train bigint, rmse double, r2 double, adj_r2 double"
    return spark.createDataFrame([(intercept.estimate, b_tv.estimate, b_radio.estimate, s.n, s.rmse, s.r2, s.adj_r2)],
                                 schema)


def ad_holdout_residuals(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score held-out markets with the fitted TV-and-radio pipeline model, which is also kept
    in ``model_path`` (a fresh folder if not given) for scoring unlabelled rows later."""
    ads, model = tv_radio_model(spark, folder)
    kept = keep_model(model, model_path or fresh_dir(spark, "sales_model"))
    scored = kept.transform(ads.where(~F.col("is_train")))
    return scored.select("id", "sales", "prediction", (F.col("sales") - F.col("prediction")).alias("residual"))


def ad_sales_forecast(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Forecast sales for the budgets that arrive on the message topic.

    Fits the TV-and-radio model, keeps it in ``model_path`` (replacing an earlier one; a fresh
    folder if not given), and scores the message stream with what was kept. A message counts if
    its first two fields are finite numbers, whatever follows them.
    """
    path = model_path or fresh_dir(spark, "sales_model")
    keep_model(tv_radio_model(spark, folder)[1], path)
    pieces = F.split("value", ",")
    stream = decode_records(table_stream(spark, folder, "kafka_messages", KAFKA_ENVELOPE))
    for i, name in enumerate(["tv", "radio"]):
        piece = F.get(pieces, i)
        stream = stream.withColumn(name, F.when(piece.rlike(DECIMAL_NUMBER), piece.try_cast("double")))
    budgets = stream.where("abs(tv) < double('Infinity') and abs(radio) < double('Infinity')")
    forecast = PipelineModel.load(path).transform(budgets).select(
        "key", "topic", "partition", "offset", "tv", "radio", "prediction")
    base = fresh_dir(spark, "sales_forecast")
    return drain_to_table(forecast, f"{base}/table", f"{base}/checkpoint", mode="append")


def ad_model_hourly_error(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """How far the TV-and-radio model's forecasts are from the sales that messages report, hour by hour.

    Fits the model, keeps it in ``model_path`` (replacing an earlier one; a fresh folder if not
    given), and scores the message stream with what was kept. A message counts if its value is
    exactly four finite numbers. The stream appends its errors to a table; copies of a record are
    dropped and hours summed up over that table, so a late record counts in its hour however late.
    """
    path = model_path or fresh_dir(spark, "sales_model")
    keep_model(tv_radio_model(spark, folder)[1], path)
    pieces = F.split("value", ",", -1)
    stream = decode_records(table_stream(spark, folder, "kafka_messages", KAFKA_ENVELOPE)).where(F.size(pieces) == 4)
    figures = [*CHANNELS, "sales"]
    for i, name in enumerate(figures):
        piece = F.get(pieces, i)
        stream = stream.withColumn(name, F.when(piece.rlike(DECIMAL_NUMBER), piece.try_cast("double")))
    reported = stream.where(" AND ".join(f"abs({name}) < double('Infinity')" for name in figures))
    errors = PipelineModel.load(path).transform(reported).select(
        "topic", "partition", "offset", "timestamp", (F.col("sales") - F.col("prediction")).alias("error"))
    base = fresh_dir(spark, "forecast_errors")
    kept = drain_to_table(errors, f"{base}/table", f"{base}/checkpoint", mode="append")
    once = kept.groupBy("topic", "partition", "offset").agg(F.min(F.struct("timestamp", "error")).alias("record"))
    return once.select("record.*").groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.avg("error").alias("mean_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def ad_coefficient_table(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates, standard errors, t and p values of the three-channel model, least significant first."""
    ads = _ads(spark, folder, [*CHANNELS, "sales"])
    model = fit_least_squares(_train(ads), CHANNELS, "sales")
    return terms_frame(spark, coefficient_terms(model, CHANNELS)).orderBy(F.desc("p_value"))


def ad_backward_elimination(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """The advertising model after dropping insignificant channels one at a time (alpha 0.05)."""
    ads = _ads(spark, folder, [*CHANNELS, "sales"])
    terms, rounds = backward_eliminate(_train(ads), CHANNELS, "sales", alpha)
    return elimination_frame(spark, terms, rounds)


AD_SIMPLE_REGRESSION_SQL = """
WITH a AS (
  SELECT sales, tv + radio + newspaper AS spend FROM ad_spend
  WHERE tv IS NOT NULL AND radio IS NOT NULL AND newspaper IS NOT NULL AND sales IS NOT NULL
    AND ('0x' || substr(md5('142:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.8
), f AS (
  SELECT regr_intercept(sales, spend) AS b0, regr_slope(sales, spend) AS b1, COUNT(*) AS n, regr_r2(sales, spend) AS r2
  FROM a
)
SELECT b0 AS intercept, b1 AS slope, n AS n_train, sqrt(avg(power(sales - b0 - b1 * spend, 2))) AS rmse, r2
FROM a, f GROUP BY b0, b1, n, r2
"""

SQL_CHECKED_REPORTS = ["ad_simple_regression"]
