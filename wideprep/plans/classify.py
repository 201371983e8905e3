"""Training and applying a classifier on prepared samples.

The classifier is a ``pyspark.ml`` random forest: it needs no scaling,
handles indexed categories and mild interactions, and trains with
distributed tree aggregation. Rows are split by key parity so exact repeats
of a row land on the same side. The trained model is saved in one
``PipelineModel`` together with the fitted preparation stages, so scoring new
rows needs only that folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideprep.functions.cells import col
from wideprep.plans.preprocess import Prepared, assembled_columns, invalid_feature, preprocess
from wideprep.plans.workspace import stored


@dataclass
class Trained:
    """A trained model, its saved folder and the held-out report (one row:
    train_rows, test_rows, majority_share, accuracy)."""

    model: PipelineModel
    path: str
    report: DataFrame


def _classifier(seed: int = 7) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=60, maxDepth=8, seed=seed, subsamplingRate=0.8
    )


def train_and_save(prepared: Prepared, points: DataFrame, path: str) -> PipelineModel:
    """A classifier trained on ``points``, saved under ``path`` behind the fitted stages
    that prepared them."""
    stages = list(prepared.stages.vector.stages)
    if prepared.stages.features is not None:
        stages += list(prepared.stages.features.stages)
    full = PipelineModel(stages=[*stages, _classifier().fit(points)])
    full.write().overwrite().save(path)
    return full


def train_and_evaluate(prepared: Prepared, key: str, path: str) -> Trained:
    """Train on rows with an even key, evaluate on rows with an odd key, and
    save preparation stages plus classifier under ``path``."""
    points = prepared.points
    even = (col(key) % 2) == 0
    train = points.filter(even)
    test = points.filter(~even)
    full = train_and_save(prepared, train, path)
    forest = full.stages[-1]
    predicted = forest.transform(test).select("label", "prediction")
    per_label = predicted.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("hits")
    )
    totals = per_label.agg(
        F.sum("n").alias("test_rows"), F.max("n").alias("majority"), F.sum("hits").alias("hits")
    )
    train_rows = train.agg(F.count(F.lit(1)).alias("train_rows"))
    report = train_rows.crossJoin(totals).select(
        F.col("train_rows").cast("long"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        F.try_divide(F.col("majority").cast("double"), F.col("test_rows").cast("double")).alias("majority_share"),
        F.try_divide(F.col("hits").cast("double"), F.col("test_rows").cast("double")).alias("accuracy"),
    )
    return Trained(full, path, report)


def classify(path: str, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Label new rows with the saved stages and classifier:
    ``(key, predicted_label, probability of that label)``, and the rows set aside
    for a null or NaN feature."""
    model = PipelineModel.load(path)
    set_aside = df.filter(invalid_feature(df, assembled_columns(model)))
    out = model.transform(df)
    from pyspark.ml.functions import vector_to_array

    prob = vector_to_array("probability")
    labelled = out.select(
        col(key),
        F.col("prediction").alias("predicted_label"),
        F.element_at(prob, F.col("prediction").cast("int") + 1).alias("probability"),
    )
    return labelled, set_aside


#: The column that names a result's file, and so the folder that holds it.
RESULT = "export"


def classify_exports(rows: DataFrame, path: str, file: str, key: str, results: str) -> tuple[DataFrame, DataFrame]:
    """Classify rows of CSV exports with the saved stages and classifier, and write one
    result per export under ``results``.

    ``file`` is the column with each row's export. Its result is the folder
    ``export=<its name, .cla in place of .csv>`` of CSV files with a header. Exports
    classified again replace their own result and leave all others as they are.
    Returns ``(file, key, predicted_label, probability)`` and the rows set aside for a null
    or NaN feature.
    """
    record = rows.withColumn(RECORD, F.struct(col(file).alias("file"), col(key).alias("key")))
    labelled, set_aside = classify(path, record, RECORD)
    found = stored(
        labelled.select(
            F.col(f"{RECORD}.file").alias(file), F.col(f"{RECORD}.key").alias(key), "predicted_label", "probability"
        )
    )
    named = found.withColumn(RESULT, F.regexp_replace(col(file), r"\.csv$", ".cla")).drop(file)
    writer = named.repartition(RESULT).write.partitionBy(RESULT).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").option("header", "true").csv(results)
    return found, set_aside.drop(RECORD)


#: File and key of a row, carried through the stages as one column.
RECORD = "record_of_export"


def train_on_exports(rows: DataFrame, label: str, file: str, key: str, path: str) -> PipelineModel:
    """Prepare labelled rows of CSV exports, train a classifier on them and save it with the
    fitted stages. Neither ``file`` nor ``key`` is a feature."""
    record = rows.withColumn(RECORD, F.struct(col(file).alias("file"), col(key).alias("key"))).drop(file, key)
    prepared = preprocess(record, label, RECORD, remove_null_columns=True, scale=True, max_categories=10)
    return train_and_save(prepared, prepared.points, path)
