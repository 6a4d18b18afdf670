"""Income-class features and a logistic-regression classifier for the people records.

Feature preparation is one Spark ML pipeline: string indexes of job and city by frequency
(ties by value), one-hot vectors with the last level dropped, age and income appended, and
every slot divided by its sample standard deviation (no centring). Fitting the pipeline on
training rows only keeps held-out rows out of every index, layout and scale.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.models.convergence import warn_at_ceiling

HIGH, LOW = "iyi", "kötü"  # income class names: "good" above the threshold, "bad" otherwise
INCOME_THRESHOLD = 7000.0
CATEGORICAL = ["job", "city"]
NUMERIC = ["age", "monthly_income"]
MAX_ITERATIONS = 30


def income_class(income: str = "monthly_income", threshold: float = INCOME_THRESHOLD) -> Column:
    """'iyi' when income is strictly above the threshold, otherwise (null included) 'kötü'."""
    return F.when(F.col(income) > threshold, F.lit(HIGH)).otherwise(F.lit(LOW))


def model_rows(people: DataFrame) -> DataFrame:
    """Rows usable for modelling (age, income and city present) with their class text."""
    return people.dropna(subset=["age", "monthly_income", "city"]).withColumn("label_text", income_class())


def feature_pipeline(invalid: str = "error") -> Pipeline:
    """Index, encode, assemble and scale; ``invalid='skip'`` drops rows with unseen levels."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_index" for c in CATEGORICAL],
                            stringOrderType="frequencyDesc", handleInvalid=invalid)
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL],
                            outputCols=[f"{c}_onehot" for c in CATEGORICAL], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_onehot" for c in CATEGORICAL] + NUMERIC, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    return Pipeline(stages=[indexer, encoder, assembler, scaler])


def label_indexer() -> StringIndexer:
    """Index of the income class by frequency (ties by name)."""
    return StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="frequencyDesc")


def positive_class(train: DataFrame) -> str:
    """The class that is less frequent in training (the high class on a tie)."""
    counts = {r["label_text"]: r["n"] for r in train.groupBy("label_text").agg(F.count(F.lit(1)).alias("n")).collect()}
    high, low = counts.get(HIGH, 0), counts.get(LOW, 0)
    return HIGH if high <= low else LOW


def fit_income_classifier(train: DataFrame) -> tuple[PipelineModel, str]:
    """Fit features and an unregularised binary logistic regression on training rows.

    Returns the whole fitted pipeline (reusable on new rows) and the class coded as 1.0.
    """
    positive = positive_class(train)
    labelled = train.withColumn("label", (F.col("label_text") == positive).cast("double"))
    stages = feature_pipeline(invalid="skip").getStages() + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                           family="binomial", maxIter=MAX_ITERATIONS)
    ]
    model = Pipeline(stages=stages).fit(labelled)
    warn_at_ceiling("the income classifier", model.stages[-1].summary.totalIterations, MAX_ITERATIONS)
    return model, positive
