"""Model-ready features and an income-class classifier for the people records."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import in_training
from tessera.models.classification import feature_pipeline, fit_income_classifier, label_indexer, model_rows
from tessera.models.regression import keep_model
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

SPLIT_SEED = 142


def people_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled one-hot job and city plus age and income for every usable person, with the
    frequency-indexed income class as the label."""
    rows = model_rows(read_table(spark, folder, "people", ["row_no", "age", "job", "city", "monthly_income"]))
    prepared = feature_pipeline().fit(rows).transform(rows)
    labelled = label_indexer().fit(prepared).transform(prepared)
    return labelled.select("row_no", "label_text", "label", vector_to_array("features").alias("features"))


def people_income_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit on the training part of the keyed split; keep the fitted pipeline in ``model_path``
    (replacing an earlier one; a fresh folder if not given) and score the held-out people with it."""
    rows = model_rows(read_table(spark, folder, "people", ["row_no", "age", "job", "city", "monthly_income"]))
    rows = rows.withColumn("is_train", in_training(SPLIT_SEED, "row_no"))
    model, positive = fit_income_classifier(rows.where("is_train"))
    kept = keep_model(model, model_path or fresh_dir(spark, "income_classifier"))
    scored = kept.transform(rows.where(~F.col("is_train")))
    return scored.select(
        "row_no", "label_text",
        (F.col("label_text") == positive).cast("double").alias("label"),
        "prediction",
        vector_to_array("probability")[1].alias("probability"),
    )
