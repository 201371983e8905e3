"""The preparation job: from a wide labelled table to LIBSVM training data.

Two fitted stage sets, saved and reloaded as ``PipelineModel`` folders:

* the *vector* stages drop the columns holding nulls (the label and key are
  kept) and assemble the remaining numeric and boolean columns, in table
  order, into ``features``; rows with a null or NaN feature are left out;
* the *feature* stages index slots with at most ``max_categories`` distinct
  values (0 first, then ascending) and min-max scale every slot to [0, 1].

The table is read once for the null columns and once to assemble its vectors,
which are stored in the shared folder. The learning stages (indexer, scaler),
the LIBSVM write and the result read them from there. Every stage is a JVM
stage or a single ``select``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions.cells import col
from wideprep.operators import features as V
from wideprep.operators.columns import ColumnMapper, ColumnSelector, NullColumnsRemover
from wideprep.plans.workspace import stored
from wideprep.sources import sinks


@dataclass
class PreparedStages:
    """The two fitted stage sets; ``features`` is None when indexing and
    scaling are both off."""

    vector: PipelineModel
    features: PipelineModel | None

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.vector.transform(df)
        return self.features.transform(out) if self.features is not None else out

    def input_columns(self) -> list[str]:
        """Feature columns learned by the assembler, in vector order."""
        return assembled_columns(self.vector)


def assembled_columns(model: PipelineModel) -> list[str]:
    """The feature columns that a fitted pipeline, or one inside it, assembles."""
    for stage in model.stages:
        if isinstance(stage, V.AssemblerModel):
            return stage.getInputCols()
        if isinstance(stage, PipelineModel):
            return assembled_columns(stage)
    raise ValueError("no assembler among the stages")


def vector_pipeline(label: str = "y", keys: Sequence[str] = (), remove_null_columns: bool = True) -> Pipeline:
    """Unfitted vector stages: optional null-column removal (label and keys
    kept), then an assembler that finds its inputs at fit time."""
    stages = []
    if remove_null_columns:
        stages.append(NullColumnsRemover(keepColumns=[label, *keys]))
    stages.append(V.AssemblerEstimator(labelCol=label, excludeCols=list(keys), handleInvalid="skip"))
    return Pipeline(stages=stages)


def fit_vector_stages(df: DataFrame, label: str = "y", keys: Sequence[str] = (), remove_null_columns: bool = True) -> PipelineModel:
    """The fitted vector stages, asking later tables for the features alone."""
    model = vector_pipeline(label, keys, remove_null_columns).fit(df)
    used = {label, *keys, *PreparedStages(model, None).input_columns()}
    for stage in model.stages:
        if isinstance(stage, ColumnSelector):
            stage.setOutputColumns([c for c in stage.getOutputColumns() if c in used])
    return model


def feature_pipeline(max_categories: int = 1, scale: bool = False, handle_invalid: str = "keep") -> Pipeline:
    """Unfitted feature stages: indexing when ``max_categories > 1``, then
    scaling when ``scale``. With neither it is the identity.
    ``handle_invalid`` decides what the indexer does with a value unseen at
    fit: ``keep`` gives it the index n, ``error`` raises."""
    stages = V.indexer_stages(max_categories, handle_invalid=handle_invalid)
    if scale:
        stages += V.scaler_stages()
    return Pipeline(stages=stages)


def fit_stages(
    df: DataFrame,
    label: str = "y",
    keys: Sequence[str] = (),
    remove_null_columns: bool = True,
    scale: bool = True,
    max_categories: int = 1,
    handle_invalid: str = "keep",
    drop_unlabeled: bool = True,
) -> PreparedStages:
    """Fit the vector stages on ``df`` and the feature stages on its
    assembled rows (without null labels when ``drop_unlabeled``)."""
    vector = fit_vector_stages(df, label, keys, remove_null_columns)
    if max_categories <= 1 and not scale:
        return PreparedStages(vector, None)
    if drop_unlabeled and label in df.columns:
        df = df.filter(col(label).isNotNull())
    assembled = stored(vector.transform(df).select("features"))
    return PreparedStages(vector, fit_feature_stages(assembled, scale, max_categories, handle_invalid))


def fit_feature_stages(assembled: DataFrame, scale: bool, max_categories: int, handle_invalid: str = "keep") -> PipelineModel | None:
    """The feature stages fitted on assembled rows; None when both are off."""
    if max_categories <= 1 and not scale:
        return None
    V.require_rows(assembled, "category maps and ranges")
    return feature_pipeline(max_categories, scale, handle_invalid).fit(assembled)


def save_prepared(stages: PreparedStages, name: str) -> list[str]:
    """Save as ``<name>-vector`` and ``<name>-scaled`` (the latter only when
    there are feature stages), replacing earlier saves."""
    saved = [sinks.save_stages(stages.vector, f"{name}-vector")]
    if stages.features is not None:
        saved.append(sinks.save_stages(stages.features, f"{name}-scaled"))
    parts = SparkSession.active().createDataFrame([(len(saved) > 1,)], "scaled boolean")
    parts.write.mode("overwrite").parquet(f"{name}-vector/parts")
    return saved


def load_prepared(name: str) -> PreparedStages:
    """Load stages saved with :func:`save_prepared`. The first set says whether there is
    a second; one left over from an earlier save isn't read."""
    vector = sinks.load_stages(f"{name}-vector")
    scaled = SparkSession.active().read.parquet(f"{name}-vector/parts").first()["scaled"]
    return PreparedStages(vector, sinks.load_stages(f"{name}-scaled") if scaled else None)


def invalid_feature(df: DataFrame, inputs: Sequence[str]) -> Column:
    """True when a row holds a null or NaN in any of ``inputs``."""
    return cells.any_true([cells.invalid_number(col(name)) for name in inputs])


@dataclass
class Prepared:
    """Output of :func:`preprocess`. ``lines_set_aside``: malformed lines of CSV exports."""

    points: DataFrame
    set_aside: DataFrame
    stages: PreparedStages
    output: str | None
    lines_set_aside: DataFrame | None = None


def preprocess(
    df: DataFrame,
    label: str = "y",
    key: str | None = None,
    remove_null_columns: bool = True,
    scale: bool = True,
    max_categories: int = 1,
    output_path: str | None = None,
    stages_name: str | None = None,
) -> Prepared:
    """Prepare ``df`` for learning and optionally write LIBSVM to
    ``<output_path>.libsvm`` and save the fitted stages under
    ``stages_name``.

    Rows with a null label or a null/NaN in a kept feature are set aside
    (``set_aside``); the others become ``(key, label double, features)``.
    Writes use overwrite mode, so a rerun after a stop leaves only the new
    output.
    """
    keys = [key] if key else []
    vector = fit_vector_stages(df, label, keys, remove_null_columns)
    assembled = stored(vector.transform(df.filter(col(label).isNotNull())))
    stages = PreparedStages(vector, fit_feature_stages(assembled, scale, max_categories))
    set_aside = df.filter(col(label).isNull() | invalid_feature(df, stages.input_columns()))
    prepared = stages.features.transform(assembled) if stages.features is not None else assembled
    points, _ = V.labeled_points(prepared, label, keep=keys)
    written = None
    if output_path is not None:
        written = sinks.save(points.select("label", "features"), output_path, "libsvm")
    if stages_name is not None:
        save_prepared(stages, stages_name)
    return Prepared(points, set_aside, stages, written)


def score(stages: PreparedStages, df: DataFrame, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply fitted stages to new rows: ``(key, features)`` and the rows set
    aside for a null or NaN in a used feature. Columns are matched by name,
    whatever their order; no label is needed."""
    inputs = stages.input_columns()
    missing = [c for c in inputs if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns not in table: {missing}")
    keys = [key] if key else []
    set_aside = df.filter(invalid_feature(df, inputs))
    out = stages.transform(df)
    return out.select(*[col(k) for k in keys], "features"), set_aside


def one_hot_stages(
    assembled: DataFrame, names: Sequence[str], max_categories: int, features: str = "features"
) -> PipelineModel:
    """Fit stages that one-hot encode the slots with more than 2 and at most
    ``max_categories`` distinct values (categories ordered 0 first, then
    ascending; n categories give n - 1 slots) and min-max scale the others,
    keeping slot order: an encoded slot's block sits in its place."""
    indexer = VectorIndexer(inputCol=features, outputCol="__idx", maxCategories=max_categories).fit(assembled)
    maps = indexer.categoryMaps
    encoded = [i for i in range(len(names)) if i in maps and len(maps[i]) > 2]
    plain = [i for i in range(len(names)) if i not in encoded]
    slot_inputs = []
    for i in range(len(names)):
        slot_inputs.append(f"__enc{i}" if i in encoded else f"__sc{i}")
    temps = {"__idx": None, "__scaled": None, "__onehot": None, features: None}
    temps.update({f"__cat{i}": None for i in encoded})
    temps.update({f"__enc{i}": None for i in encoded})
    temps.update({f"__sc{i}": None for i in plain})
    stages = [
        indexer,
        MinMaxScaler(inputCol=features, outputCol="__scaled"),
        V.VectorSlots(
            inputCol="__idx",
            slots=encoded,
            outputCols=[f"__cat{i}" for i in encoded],
            categoryCounts=[len(maps[i]) for i in encoded],
        ),
        V.VectorSlots(inputCol="__scaled", slots=plain, outputCols=[f"__sc{i}" for i in plain]),
    ]
    if encoded:
        stages.append(
            OneHotEncoder(
                inputCols=[f"__cat{i}" for i in encoded], outputCols=[f"__enc{i}" for i in encoded], dropLast=True
            )
        )
    stages += [
        VectorAssembler(inputCols=slot_inputs, outputCol="__onehot", handleInvalid="error"),
        ColumnMapper(columnMapping={**temps, "__onehot": features}),
    ]
    return Pipeline(stages=stages).fit(assembled)


def preprocess_one_hot(
    df: DataFrame,
    label: str = "y",
    key: str | None = None,
    remove_null_columns: bool = True,
    max_categories: int = 10,
    output_path: str | None = None,
    stages_name: str | None = None,
) -> Prepared:
    """Like :func:`preprocess`, but categorical slots (more than 2 and at
    most ``max_categories`` values) are one-hot encoded and the others
    scaled, for linear models."""
    keys = [key] if key else []
    vector = fit_vector_stages(df, label, keys, remove_null_columns)
    assembled = stored(vector.transform(df.filter(col(label).isNotNull())))
    names = [s for s in vector.stages if isinstance(s, V.AssemblerModel)][0].getInputCols()
    features = one_hot_stages(assembled, names, max_categories)
    stages = PreparedStages(vector, features)
    set_aside = df.filter(col(label).isNull() | invalid_feature(df, names))
    points, _ = V.labeled_points(features.transform(assembled), label, keep=keys)
    written = None
    if output_path is not None:
        written = sinks.save(points.select("label", "features"), output_path, "libsvm")
    if stages_name is not None:
        save_prepared(stages, stages_name)
    return Prepared(points, set_aside, stages, written)


def preprocess_csv(
    spark,
    path: str,
    staging: str,
    label: str = "y",
    key: str | None = None,
    sep: str = ",",
    **options,
) -> Prepared:
    """:func:`preprocess` over a folder of CSV exports: lines with fewer
    fields than the header are set aside, the typed table is written once to
    ``staging`` and the fits read it from there."""
    from wideprep.sources import csv as CSV

    parsed = CSV.csv_scan(spark, path, sep=sep, whole_lines=True)
    table = CSV.materialize(parsed.table.drop("file_path"), staging)
    return replace(preprocess(table, label, key, **options), lines_set_aside=parsed.quarantine)
