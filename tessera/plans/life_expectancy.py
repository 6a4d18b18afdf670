"""Life-expectancy models: least squares on year, eighteen indicators and development status;
backward elimination; cross-validated tuning.

Rows with any gap are dropped. Development status enters as one slot that is 1.0 for the
most frequent status (a string index one-hot encoded with the last level dropped). Training
rows are chosen by a hash of (country, year).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from tessera.functions import in_training, key_unit
from tessera.models.convergence import warn_at_ceiling
from tessera.models.regression import backward_eliminate, elimination_frame, least_squares_terms
from tessera.sources.tables import LIFE_INDICATORS, read_table

SEED = 142
LABEL = "life_expectancy"
PREDICTORS = ["year", *LIFE_INDICATORS, "status_slot"]


def life_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows with the status slot and the training flag."""
    rows = read_table(spark, folder, "life_expectancy").dropna()
    indexer = StringIndexer(inputCol="status", outputCol="status_index", stringOrderType="frequencyDesc")
    indexed = indexer.fit(rows).transform(rows)
    return indexed.select(
        "country", "year", LABEL, *LIFE_INDICATORS,
        (F.col("status_index") == 0).cast("double").alias("status_slot"),
        in_training(SEED, "country", "year").alias("is_train"),
    )


TERM_STATS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("adj_r2", T.DoubleType()),
])


def life_expectancy_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of life expectancy on year, eighteen indicators and status, with t and p values and
    fit statistics. Predictors that the rows can't tell from earlier ones have a term without values."""
    terms, s = least_squares_terms(life_rows(spark, folder).where("is_train"), PREDICTORS, LABEL)
    return spark.createDataFrame(
        [(t.term, t.estimate, t.t_value, t.p_value, s.rmse, s.r2, s.adj_r2) for t in terms], TERM_STATS_SCHEMA)


def life_expectancy_elimination(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """The life-expectancy model after backward elimination of insignificant indicators."""
    rows = life_rows(spark, folder)
    terms, rounds = backward_eliminate(rows.where("is_train"), PREDICTORS, LABEL, alpha)
    return elimination_frame(spark, terms, rounds)


# Penalty strengths, in label units per standard deviation of a predictor, each with mixes from
# ridge (0) to lasso (1): sixteen different models.
DEFAULT_GRID = {"regParam": [0.003, 0.03, 0.3, 1.0], "elasticNetParam": [0.0, 0.3, 0.7, 1.0]}

MAX_ITERATIONS = 100

GRID_SCHEMA = T.StructType([
    T.StructField("point", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("settings", T.StringType()),
    T.StructField("cv_rmse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("train_r2", T.DoubleType()),
    T.StructField("test_rmse", T.DoubleType()),
])


def grid_search(train: DataFrame, features: list[str], label: str, grid: dict[str, list],
                folds: int = 5, parallelism: int = 4):
    """k-fold cross-validated search over LinearRegression settings, then a refit of the best
    setting on all training rows. Folds come from a key hash (``fold`` column), so they are
    repeatable. Returns the refitted model, the settings, their mean validation RMSE and the regression.

    ``CrossValidator`` lets its concurrent fits share one set of job properties, and a fit fails when
    another clears the entry that it is about to read. Here each fit has a copy of its own.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=label, maxIter=MAX_ITERATIONS)
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(lr.getParam(name), values)
    maps = builder.build()
    pipeline = Pipeline(stages=[assembler, lr])
    evaluator = RegressionEvaluator(labelCol=label, metricName="rmse")
    missing = set(range(folds)) - {r.fold for r in train.select("fold").distinct().collect()}
    if missing:
        raise ValueError(f"No training rows fall in fold {min(missing)}.")

    def validation_rmse(fold: int, setting: dict) -> float:
        model = pipeline.fit(train.where(F.col("fold") != fold), setting)
        return evaluator.evaluate(model.transform(train.where(F.col("fold") == fold)))

    own_properties = [inheritable_thread_target(train.sparkSession)(validation_rmse) for _ in range(folds * len(maps))]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = [pool.submit(run, i % folds, maps[i // folds]) for i, run in enumerate(own_properties)]
        errors = [f.result() for f in fits]
    means = [sum(errors[i:i + folds]) / folds for i in range(0, len(errors), folds)]
    best = pipeline.fit(train, maps[means.index(min(means))])
    warn_at_ceiling("the best regression of the grid", best.stages[-1].summary.totalIterations, MAX_ITERATIONS)
    return best, maps, means, lr


def life_expectancy_grid_search(spark: SparkSession, folder: str, grid: dict[str, list] | None = None
                                ) -> DataFrame:
    """One row per searched setting: mean validation RMSE over five folds; the best setting
    is refit on all training rows and scored on training and held-out rows."""
    rows = life_rows(spark, folder)
    folds = 5
    rows = rows.withColumn("fold", F.floor(key_unit(f"{SEED}:fold", "country", "year") * folds).cast("int"))
    train = rows.where("is_train").persist()
    try:
        best, maps, cv_rmse, lr = grid_search(train, PREDICTORS, LABEL, grid or DEFAULT_GRID, folds=folds)
        best_i = cv_rmse.index(min(cv_rmse))
        evaluator = RegressionEvaluator(labelCol=LABEL, metricName="rmse")
        train_pred = best.transform(train)
        train_rmse = evaluator.evaluate(train_pred)
        train_r2 = evaluator.setMetricName("r2").evaluate(train_pred)
        test_rmse = evaluator.setMetricName("rmse").evaluate(best.transform(rows.where(~F.col("is_train"))))
    finally:
        train.unpersist()
    out = []
    for i, pm in enumerate(maps):
        is_best = i == best_i
        settings = ", ".join(f"{p.name}={v}" for p, v in sorted(pm.items(), key=lambda kv: kv[0].name))
        out.append((i, float(pm.get(lr.regParam, lr.getRegParam())),
                    float(pm.get(lr.elasticNetParam, lr.getElasticNetParam())), settings,
                    float(cv_rmse[i]), is_best,
                    train_rmse if is_best else None, train_r2 if is_best else None, test_rmse if is_best else None))
    return spark.createDataFrame(out, GRID_SCHEMA)
