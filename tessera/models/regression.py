"""Ordinary least squares with inference, on Spark ML.

``LinearRegression(solver="normal")`` accumulates the normal equations (X'X and X'y) in one
distributed pass with a tree aggregate; only the p x p system reaches the driver, so the
cost grows with rows only through that single scan. The training summary supplies standard
errors, t and p values (intercept last in Spark's arrays), RMSE with divisor n, R squared
and adjusted R squared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "intercept"


def least_squares_pipeline(features: Sequence[str], label: str, **params) -> Pipeline:
    """Assembler plus unregularised normal-equation LinearRegression."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0, **params)
    return Pipeline(stages=[assembler, lr])


def fit_least_squares(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Fit ``label = intercept + sum(b_i * feature_i)`` by unregularised least squares."""
    return least_squares_pipeline(features, label).fit(train)


def keep_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline to ``path``, replacing an earlier one (load it with
    ``PipelineModel.load`` to score new rows in any later job), and return it for scoring in this one."""
    model.write().overwrite().save(path)
    return model


def linear_stage(model: PipelineModel) -> LinearRegressionModel:
    """The fitted LinearRegressionModel at the end of a pipeline."""
    return model.stages[-1]


@dataclass
class Term:
    term: str
    estimate: float | None
    std_error: float | None
    t_value: float | None
    p_value: float | None


def coefficient_terms(model: PipelineModel, features: Sequence[str]) -> list[Term]:
    """Estimates with standard errors, t and p values; the intercept comes last."""
    lr = linear_stage(model)
    s = lr.summary
    names = list(features) + [INTERCEPT]
    estimates = list(lr.coefficients.toArray()) + [lr.intercept]
    se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    return [Term(n, float(e), _f(a), _f(b), _f(c)) for n, e, a, b, c in zip(names, estimates, se, tv, pv)]


def _f(x):
    return None if x is None else float(x)


@dataclass
class FitStats:
    n: int
    rmse: float | None
    r2: float | None
    adj_r2: float | None


def fit_stats(model: PipelineModel) -> FitStats:
    """Training row count, RMSE (divisor n), R squared and adjusted R squared."""
    s = linear_stage(model).summary
    return FitStats(int(s.numInstances), float(s.rootMeanSquaredError), float(s.r2), float(s.r2adj))


@dataclass
class Moments:
    """Row count, means and centred sums of products of columns: all that least squares needs."""
    n: int
    means: np.ndarray
    products: np.ndarray


def centred_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Two passes over the rows: means, then sums of products of distances from them. Only these
    numbers reach the driver."""
    first = df.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns]).first()
    means = [float(m or 0.0) for m in first[1:]]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    away = [F.col(c) - F.lit(m) for c, m in zip(columns, means)]
    sums = df.agg(*[F.sum(away[i] * away[j]) for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    return Moments(first[0], np.array(means), products)


def dependent_columns(products: np.ndarray, columns: Sequence[str]) -> list[str]:
    """Columns that are constant or a linear combination of those before them."""
    scale = np.sqrt(np.diag(products))
    found, kept = [], []
    for i, name in enumerate(columns):
        left = 1.0
        if scale[i] > 0 and kept:
            unit = products / np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
            left = 1.0 - unit[i, kept] @ np.linalg.solve(unit[np.ix_(kept, kept)], unit[kept, i])
        if scale[i] == 0 or left < 1e-10:
            found.append(name)
        else:
            kept.append(i)
    return found


def two_sided_p(t: float, freedom: int) -> float:
    """Chance that a Student t value is at least this far from zero: one less the density's area
    between, by Simpson's rule."""
    x = np.linspace(0.0, min(abs(t), 60.0), 20_001)
    density = np.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)
                     - (freedom + 1) / 2 * np.log1p(x * x / freedom)) / math.sqrt(freedom * math.pi)
    area = (density[0] + density[-1] + 4 * density[1:-1:2].sum() + 2 * density[2:-1:2].sum()) * x[1] / 3
    return max(0.0, 1.0 - 2.0 * float(area))


def terms_from_moments(moments: Moments, features: Sequence[str], kept: Sequence[int]) -> tuple[list[Term], FitStats]:
    """Least squares on the ``kept`` columns (by position; the label comes last). The others get terms
    without values. With as many terms as rows, errors, t and p values don't exist and are null."""
    kept = list(kept)
    inverse = np.linalg.inv(moments.products[np.ix_(kept, kept)])
    with_label = moments.products[kept, -1]
    slopes = inverse @ with_label
    total, freedom = float(moments.products[-1, -1]), moments.n - len(kept) - 1
    unexplained = max(0.0, total - float(slopes @ with_label))
    means = moments.means[kept]

    def term(name: str, estimate: float, factor: float) -> Term:
        if freedom <= 0:
            return Term(name, estimate, None, None, None)
        error = math.sqrt(unexplained / freedom * factor)
        t = estimate / error if error else math.copysign(math.inf, estimate)
        return Term(name, estimate, error, t, two_sided_p(t, freedom))

    found = {features[i]: term(features[i], float(slope), float(inverse[j, j])) for j, (i, slope) in enumerate(zip(kept, slopes))}
    terms = [found.get(name, Term(name, None, None, None, None)) for name in features]
    terms.append(term(INTERCEPT, float(moments.means[-1] - slopes @ means), 1 / moments.n + float(means @ inverse @ means)))
    r2 = 1 - unexplained / total if total else None
    adjusted = 1 - (1 - r2) * (moments.n - 1) / freedom if r2 is not None and freedom > 0 else None
    return terms, FitStats(moments.n, math.sqrt(unexplained / moments.n), r2, adjusted)


def independent_columns(moments: Moments, features: Sequence[str]) -> list[int]:
    """Positions of the predictors that are neither constant nor a combination of earlier ones."""
    dependent = set(dependent_columns(moments.products[:-1, :-1], features))
    return [i for i, name in enumerate(features) if name not in dependent]


def least_squares_terms(train: DataFrame, features: Sequence[str], label: str) -> tuple[list[Term], FitStats]:
    """Coefficients and fit statistics of the label on all features.

    Constant predictors, and those that are a combination of earlier ones, as any are beyond one fewer
    than the rows, keep their terms but have no values; the fit leaves them out. Without rows, no term
    has values.
    """
    moments = centred_moments(train, [*features, label])
    if not moments.n:
        return [Term(name, None, None, None, None) for name in [*features, INTERCEPT]], FitStats(0, None, None, None)
    kept = independent_columns(moments, features)
    if len(kept) == len(features) and moments.n > len(features) + 1:
        model = fit_least_squares(train, features, label)
        return coefficient_terms(model, features), fit_stats(model)
    return terms_from_moments(moments, features, kept)


def backward_eliminate(train: DataFrame, features: Sequence[str], label: str, alpha: float = 0.05
                       ) -> tuple[list[Term], int]:
    """Drop the predictor with the largest p value, one at a time, while it exceeds ``alpha``.

    Predictors that are constant or a combination of earlier ones go first, and then the last ones
    while there are too few rows for p values; all count as removals. The intercept is never dropped
    and may be all that stays. The rows are read for their moments once, and every round is worked out
    from these. Returns the terms that stay and the number of removals.
    """
    moments = centred_moments(train, [*features, label])
    if not moments.n:
        return [Term(INTERCEPT, None, None, None, None)], len(features)
    kept = independent_columns(moments, features)[:max(0, moments.n - 2)]
    while kept:
        terms, _ = terms_from_moments(moments, features, kept)
        worst = min(kept, key=lambda i: abs(terms[i].t_value))  # all share their degrees of freedom, so also the largest p
        if terms[worst].p_value <= alpha:
            break
        kept.remove(worst)
    left = terms_from_moments(moments, features, kept)[0]
    return [t for t in left if t.estimate is not None], len(features) - len(kept)


TERM_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def terms_frame(spark: SparkSession, terms: Sequence[Term]) -> DataFrame:
    """The (small) coefficient table as a DataFrame."""
    return spark.createDataFrame([(t.term, t.estimate, t.std_error, t.t_value, t.p_value) for t in terms], TERM_SCHEMA)


ELIMINATION_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("rounds", T.IntegerType()),
])


def elimination_frame(spark: SparkSession, terms: Sequence[Term], rounds: int) -> DataFrame:
    """The terms left after backward elimination with their estimates and p values."""
    return spark.createDataFrame([(t.term, t.estimate, t.p_value, rounds) for t in terms], ELIMINATION_SCHEMA)
