"""An income-class model on the cleaned census rows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.convergence import warn_at_ceiling
from tessera.models.regression import keep_model
from tessera.plans.census import CLEAN_COLUMNS, clean_rows
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

HIGH, LOW = ">50K", "<=50K"
CATEGORIES = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
# Gains and losses are mostly zero with a few large amounts; age counts less beyond middle age.
NUMBERS = {
    "age": "age", "age_squared": "age * age / 100.0", "schooling": "education_num", "hours": "hours_per_week",
    "gain": "ln(1 + greatest(capital_gain, 0))", "loss": "ln(1 + greatest(capital_loss, 0))",
}


def income_pipeline() -> Pipeline:
    """Preparation and model as one pipeline. Categories that training never saw get a place of
    their own, so every row can be scored."""
    numbers = ", ".join(f"cast({e} as double) as model_{name}" for name, e in NUMBERS.items())
    indexes, slots = [f"model_{c}_index" for c in CATEGORIES], [f"model_{c}_slot" for c in CATEGORIES]
    return Pipeline(stages=[
        SQLTransformer(statement=f"select *, {numbers} from __THIS__"),
        StringIndexer(inputCols=CATEGORIES, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=slots, dropLast=False),
        VectorAssembler(inputCols=slots + [f"model_{name}" for name in NUMBERS], outputCol="model_features"),
        LogisticRegression(featuresCol="model_features", labelCol="model_label", probabilityCol="model_probability",
                           predictionCol="model_class", rawPredictionCol="model_raw", regParam=0.001, family="binomial"),
    ])


def fit_income_model(train: DataFrame) -> PipelineModel:
    """Fit preparation and model on cleaned training rows, which are kept at hand for its passes."""
    rows = train.withColumn("model_label", (F.col("output") == HIGH).cast("double")).persist()
    try:
        model = income_pipeline().fit(rows)
    finally:
        rows.unpersist()
    fitted = model.stages[-1]
    warn_at_ceiling("the census income model", fitted.summary.totalIterations, fitted.getMaxIter())
    return model


def census_income_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Learn the income class from the training part and score the test part.

    The fitted pipeline is kept in ``model_path`` (replacing an earlier one; a fresh folder if not
    given) for scoring new rows.
    """
    rows = clean_rows([read_table(spark, folder, "census_rows")], keep=["split"])
    model = keep_model(fit_income_model(rows.where("split = 'train'")), model_path or fresh_dir(spark, "census_income"))
    scored = model.transform(rows.where("split = 'test'"))
    return scored.select(*CLEAN_COLUMNS, vector_to_array("model_probability")[1].alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, HIGH).otherwise(LOW))
