"""Feature-vector operators: assemble, scale, index, one-hot encode, label.

Vectors are ``pyspark.ml`` vectors (``VectorUDT``) inside the library, so the
JVM stages of ``pyspark.ml.feature`` do the heavy work: ``VectorAssembler``
(per-row, no shuffle), ``MinMaxScaler`` (one summarizer aggregate),
``VectorIndexer`` (one tree aggregate that tracks at most ``k + 1`` distinct
values per feature, so its memory is bounded whatever the data) and
``OneHotEncoder``. :func:`vector_to_array` turns vectors into plain arrays for
reporting.

Stages that learn something from data are Estimators whose fitted Models save
and reload, alone or inside a ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array as _vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions.cells import col
from wideprep.operators.columns import ColumnMapper


def feature_columns(df: DataFrame, label: str | None = "y", exclude: Sequence[str] = ()) -> list[str]:
    """Numeric and boolean columns other than the label and ``exclude``, in
    table order."""
    skip = set(exclude) | ({label} if label else set())
    return [f.name for f in df.schema.fields if f.name not in skip and cells.is_feature_type(f.dataType)]


def vector_to_array(c: Column | str) -> Column:
    """A vector as ``array<double>``."""
    return _vector_to_array(c if isinstance(c, Column) else col(c), "float64")


def _assemble(
    df: DataFrame, inputs: Sequence[str], output: str, carry: Sequence[str], handle_invalid: str
) -> DataFrame:
    """``carry`` columns then ``output``, a vector of ``inputs`` as doubles.

    Inputs are aliased to positional names first, so names holding dots or
    spaces are safe, and cast to double (booleans as 0/1, decimals to the
    nearest double, -0.0 as 0.0). ``handle_invalid='skip'`` leaves out rows
    with a null or NaN input; ``'error'`` raises on them.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    temps = [f"__in{i}" for i in range(len(inputs))]
    bad = [n for n in inputs if n not in fields]
    if bad:
        raise ValueError(f"feature columns not in table: {bad}")
    not_numeric = [n for n in inputs if not cells.is_feature_type(fields[n])]
    if not_numeric:
        raise ValueError(f"feature columns must be numeric or boolean: {not_numeric}")
    staged = df.select(
        *[col(c) for c in carry],
        *[cells.normalized_double(col(n)).alias(t) for n, t in zip(inputs, temps)],
    )
    # Invalid cells are kept as NaN and the rows holding one are dropped with a
    # single predicate on the vector: a per-column filter over hundreds of
    # inputs makes Catalyst's constraint inference grow without bound.
    keep = "keep" if handle_invalid == "skip" else handle_invalid
    assembler = VectorAssembler(inputCols=temps, outputCol="__vec", handleInvalid=keep)
    out = assembler.transform(staged)
    if handle_invalid == "skip":
        out = out.filter(~F.exists(vector_to_array(F.col("__vec")), lambda x: F.isnan(x)))
    return out.select(*[col(c) for c in carry], F.col("__vec").alias(output))


def assemble_columns(
    df: DataFrame,
    inputs: Sequence[str],
    output: str = "features",
    label: str | None = "y",
    keep: Sequence[str] = (),
    remove_sources: bool = True,
    handle_invalid: str = "skip",
) -> DataFrame:
    """Packs ``inputs``, in the order given, into vector column ``output``.

    With ``remove_sources`` the result holds ``keep``, the label (unless it is
    an input) and the vector; otherwise every column plus the vector.
    """
    if remove_sources:
        carry = [c for c in keep if c in df.columns and c not in inputs]
        if label and label in df.columns and label not in inputs and label not in carry:
            carry.append(label)
    else:
        carry = list(df.columns)
    return _assemble(df, inputs, output, carry, handle_invalid)


def assemble_features(
    df: DataFrame, label: str | None = "y", keep: Sequence[str] = (), handle_invalid: str = "skip"
) -> DataFrame:
    """Packs every numeric or boolean column except the label and ``keep`` into
    ``features``; returns ``keep``, the label when present, and ``features``."""
    inputs = feature_columns(df, label, keep)
    return assemble_columns(df, inputs, "features", label, keep, True, handle_invalid)


class AssemblerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles the columns learned at fit time, by name and in the learned
    order, on any table holding them. Carried columns (key, label) are kept
    when present and skipped when absent."""

    inputCols = Param(Params._dummy(), "inputCols", "learned feature columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)
    carryCols = Param(Params._dummy(), "carryCols", "columns kept when present", TypeConverters.toListString)
    handleInvalid = Param(Params._dummy(), "handleInvalid", "skip or error on null/NaN", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, carryCols=None, handleInvalid=None):
        super().__init__()
        self._setDefault(inputCols=[], outputCol="features", carryCols=[], handleInvalid="skip")
        self._set(**self._input_kwargs)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = self.getInputCols()
        missing = [c for c in inputs if c not in dataset.columns]
        if missing:
            raise ValueError(f"learned feature columns not in table: {missing}")
        carry = [c for c in self.getOrDefault(self.carryCols) if c in dataset.columns]
        return _assemble(
            dataset, inputs, self.getOrDefault(self.outputCol), carry, self.getOrDefault(self.handleInvalid)
        )


class AssemblerEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Finds its input columns at fit time - every numeric or boolean column
    except the label and ``excludeCols`` - after earlier stages have dropped
    columns, and returns an :class:`AssemblerModel` that reuses that list."""

    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    excludeCols = Param(Params._dummy(), "excludeCols", "columns that are not features", TypeConverters.toListString)
    inputCols = Param(Params._dummy(), "inputCols", "explicit feature columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)
    handleInvalid = Param(Params._dummy(), "handleInvalid", "skip or error on null/NaN", TypeConverters.toString)

    @keyword_only
    def __init__(self, labelCol=None, excludeCols=None, inputCols=None, outputCol=None, handleInvalid=None):
        super().__init__()
        self._setDefault(labelCol="y", excludeCols=[], inputCols=[], outputCol="features", handleInvalid="skip")
        self._set(**self._input_kwargs)

    def setInputColumns(self, value: Sequence[str]) -> "AssemblerEstimator":
        return self._set(inputCols=list(value))

    def _fit(self, dataset: DataFrame) -> AssemblerModel:
        label = self.getOrDefault(self.labelCol)
        exclude = list(self.getOrDefault(self.excludeCols))
        inputs = list(self.getOrDefault(self.inputCols)) or feature_columns(dataset, label, exclude)
        if not inputs:
            raise ValueError("no feature column to assemble: none is numeric, or all were dropped for holding nulls")
        return AssemblerModel(
            inputCols=inputs,
            outputCol=self.getOrDefault(self.outputCol),
            carryCols=[c for c in dataset.columns if c in exclude or c == label],
            handleInvalid=self.getOrDefault(self.handleInvalid),
        )


def scaler_stages(features: str = "features") -> list:
    """Stages that min-max scale ``features`` to [0, 1] and put the result
    back under the same name, at the end of the columns. A constant slot
    becomes 0.5; values outside the fitted range are not clipped."""
    tmp = f"__scaled_{features}"
    return [
        MinMaxScaler(inputCol=features, outputCol=tmp),
        ColumnMapper(columnMapping={features: None, tmp: features}),
    ]


def indexer_stages(max_categories: int, features: str = "features", handle_invalid: str = "error") -> list:
    """Stages that replace each slot with at most ``max_categories`` distinct
    values by its category index (0 for value 0, then the others ascending)
    and pass other slots through. Nothing to do for ``max_categories <= 1``.
    ``handle_invalid='keep'`` gives unseen values the index n."""
    if max_categories <= 1:
        return []
    tmp = f"__indexed_{features}"
    return [
        VectorIndexer(
            inputCol=features, outputCol=tmp, maxCategories=max_categories, handleInvalid=handle_invalid
        ),
        ColumnMapper(columnMapping={features: None, tmp: features}),
    ]


def _in_place(df: DataFrame, fitted: PipelineModel, features: str) -> DataFrame:
    """Apply a fitted stage list and restore the original column order."""
    return fitted.transform(df).select(*[col(c) for c in df.columns])


def require_rows(df: DataFrame, what: str) -> None:
    """Raise a clear error when ``df`` has no row to learn ``what`` from."""
    if df.isEmpty():
        raise ValueError(f"no usable rows to learn {what} from (every row has a null or NaN feature?)")


def scale_features(df: DataFrame, features: str = "features") -> DataFrame:
    """Min-max scales every slot of ``features`` in place, keeping the other
    columns and their order. A table without rows stays empty."""
    if df.isEmpty():
        return df
    fitted = Pipeline(stages=scaler_stages(features)).fit(df)
    return _in_place(df, fitted, features)


def index_categories(df: DataFrame, max_categories: int, features: str = "features") -> DataFrame:
    """Replaces low-cardinality slots by category indices in place."""
    fitted = Pipeline(stages=indexer_stages(max_categories, features)).fit(df)
    return _in_place(df, fitted, features)


def category_maps(df: DataFrame, max_categories: int, features: str = "features") -> dict[int, dict[float, int]]:
    """Slot index to (value to category index) for slots with at most
    ``max_categories`` distinct values. Bounded by slots x k entries."""
    model = VectorIndexer(inputCol=features, outputCol="__unused", maxCategories=max_categories).fit(df)
    return {int(k): {float(v): int(i) for v, i in m.items()} for k, m in model.categoryMaps.items()}


def detect_categoricals(
    df: DataFrame, names: Sequence[str], max_categories: int, features: str = "features", min_categories: int = 3
) -> DataFrame:
    """One row per slot with more than ``min_categories - 1`` and at most
    ``max_categories`` distinct values: column_name (from ``names``, the
    assembler's input list), category_count, categories (values in index
    order: 0 first if present, then ascending)."""
    maps = category_maps(df, max_categories, features)
    rows = []
    for slot in sorted(maps):
        m = maps[slot]
        if len(m) >= min_categories:
            ordered = [v for v, _ in sorted(m.items(), key=lambda kv: kv[1])]
            rows.append((names[slot], len(m), ordered))
    schema = "column_name string, category_count bigint, categories array<double>"
    return df.sparkSession.createDataFrame(rows, schema)


class VectorSlots(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Splits chosen slots of a vector column into scalar double columns. With
    ``categoryCounts`` the slots hold category indices, and the columns say how many
    categories each has, so that an encoder needn't read them to find out."""

    inputCol = Param(Params._dummy(), "inputCol", "vector column", TypeConverters.toString)
    slots = Param(Params._dummy(), "slots", "slot indices", TypeConverters.toListInt)
    outputCols = Param(Params._dummy(), "outputCols", "one name per slot", TypeConverters.toListString)
    categoryCounts = Param(Params._dummy(), "categoryCounts", "categories per slot, if known", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCol=None, slots=None, outputCols=None, categoryCounts=None):
        super().__init__()
        self._setDefault(categoryCounts=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = vector_to_array(self.getOrDefault(self.inputCol))
        slots = self.getOrDefault(self.slots)
        names = self.getOrDefault(self.outputCols)
        counts = self.getOrDefault(self.categoryCounts)
        if not counts:
            return dataset.select("*", *[arr[i].alias(n) for i, n in zip(slots, names)])
        kinds = [{"ml_attr": {"type": "nominal", "num_vals": count}} for count in counts]
        return dataset.select("*", *[arr[i].alias(n, metadata=kind) for i, n, kind in zip(slots, names, kinds, strict=True)])


def vector_to_columns(df: DataFrame, names: Sequence[str], features: str = "features", suffix: str = "") -> DataFrame:
    """Adds one scalar column per slot, named ``<name><suffix>``."""
    return VectorSlots(
        inputCol=features, slots=list(range(len(names))), outputCols=[f"{n}{suffix}" for n in names]
    ).transform(df)


#: Categories of a chosen column aren't limited.
ANY_NUMBER = 1 << 30


def one_hot_stages(
    categorical: Sequence[str], max_categories: int = ANY_NUMBER, handle_invalid: str = "error"
) -> list:
    """Stages that index each column of ``categorical`` (0 first, then
    ascending) and encode it as ``<column>Encoded``: n categories give n - 1
    slots, the last category all zeros. Other columns are kept."""
    names = list(categorical)
    return [
        VectorAssembler(inputCols=names, outputCol="__cats", handleInvalid="skip"),
        VectorIndexer(
            inputCol="__cats", outputCol="__catidx", maxCategories=max_categories, handleInvalid=handle_invalid
        ),
        VectorSlots(inputCol="__catidx", slots=list(range(len(names))), outputCols=[f"{n}Indexed" for n in names]),
        OneHotEncoder(
            inputCols=[f"{n}Indexed" for n in names], outputCols=[f"{n}Encoded" for n in names], dropLast=True
        ),
        ColumnMapper(columnMapping={"__cats": None, "__catidx": None, **{f"{n}Indexed": None for n in names}}),
    ]


def one_hot_encode(df: DataFrame, categorical: Sequence[str], max_categories: int = ANY_NUMBER) -> PipelineModel:
    """Fits :func:`one_hot_stages` on ``df``. A chosen column with more
    than ``max_categories`` distinct values is an error."""
    names = list(categorical)
    model = Pipeline(stages=one_hot_stages(names, max_categories)).fit(df)
    indexed = model.stages[1].categoryMaps
    too_many = [names[i] for i in range(len(names)) if i not in indexed]
    if too_many:
        raise ValueError(f"more than {max_categories} distinct values in {too_many}")
    return model


def labeled_points(
    df: DataFrame, label: str = "y", features: str = "features", keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Training points ``(*keep, label double, features)`` and the rows set
    aside because their label is null (never turned into 0).

    Any numeric label is accepted. Each vector is stored in the smaller of its
    dense and sparse forms (a one-input assembler re-packs it in the JVM).
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if label not in fields:
        raise ValueError(f"label column {label!r} not in table")
    if cells.family(fields[label]) not in cells.NUMERIC_FAMILIES:
        raise ValueError(f"label column {label!r} must be numeric")
    labelled = df.filter(col(label).isNotNull())
    unlabelled = df.filter(col(label).isNull())
    packed = VectorAssembler(inputCols=["__v"], outputCol="__packed", handleInvalid="keep").transform(
        labelled.select(*[col(k) for k in keep], col(label).cast("double").alias("label"), col(features).alias("__v"))
    )
    points = packed.select(*[col(k) for k in keep], "label", F.col("__packed").alias(features))
    return points, unlabelled
