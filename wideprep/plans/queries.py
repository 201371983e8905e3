"""Named queries over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``samples``, ``unlabeled_samples``, ``mixed_records``, ``csv_lines``,
``column_mapping``) and returns a DataFrame. They are thin compositions of the
operators and jobs; vectors are returned as ``array<double>`` for reporting.
Queries that write (sinks, saved stages) put their files under the session's
shared folder (see :mod:`wideprep.plans.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions.cells import col
from wideprep.operators import columns as C
from wideprep.operators import distinct as D
from wideprep.operators import drift as DR
from wideprep.operators import features as V
from wideprep.operators import grouped as G
from wideprep.operators import moments as M
from wideprep.operators import profile as P
from wideprep.operators import split as S
from wideprep.plans import bins as B
from wideprep.plans import classify as K
from wideprep.plans import explore as E
from wideprep.plans import preprocess as PP
from wideprep.plans import workspace as W
from wideprep.sources import csv as CSV
from wideprep.sources import sinks

LABEL = "y"
KEY = "sample_id"
MAX_CATEGORIES = 10
CSV_FIELDS = 25


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return W.table(spark, folder, "samples")


def _unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    return W.table(spark, folder, "unlabeled_samples")


def _mixed(spark: SparkSession, folder: str) -> DataFrame:
    return W.table(spark, folder, "mixed_records")


def sample_features(df: DataFrame) -> list[str]:
    """Numeric and boolean columns of a samples table except key and label."""
    return V.feature_columns(df, LABEL, [KEY])


def measured_columns(df: DataFrame) -> list[str]:
    """Numeric measurement columns (indicators, codes, values, counters)."""
    return [c for c in sample_features(df) if c[0] in "fkvn" and c[1:].isdigit()]


def _arrays(df: DataFrame, *vector_cols: str) -> DataFrame:
    return df.select(*[V.vector_to_array(c).alias(c) if c in vector_cols else col(c) for c in df.columns])


def _batch(df: DataFrame):
    return cells.normalized_key(F.col("batch"))


def _month(df: DataFrame):
    return cells.utc_month(F.col("recorded_at"))


def _positions(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(names)), "position int, column_name string")


# Profiling -----------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the mixed-type table."""
    return P.column_profile(_mixed(spark, folder))


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes of every column of samples, as numbers and text."""
    return P.column_ranges(_samples(spark, folder))


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of samples by kind B, I, R, O."""
    return P.column_kinds(_samples(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of samples, most first."""
    return P.null_counts(_samples(spark, folder))


def zero_count(spark: SparkSession, folder: str) -> DataFrame:
    """Zero cells in samples, label included."""
    return P.zero_count(_samples(spark, folder))


def zero_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Sparsity of samples."""
    return P.zero_fraction(_samples(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and column names of samples."""
    return P.table_shape(_samples(spark, folder))


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the samples rows holding a null or an empty text."""
    return P.incomplete_rows(_samples(spark, folder)).select(KEY)


def class_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label of samples, null label included."""
    return P.class_sizes(_samples(spark, folder), LABEL)


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and unlabelled rows of the mixed table (64-bit label)."""
    return P.label_coverage(_mixed(spark, folder), LABEL)


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of samples."""
    return P.table_summary(_samples(spark, folder), LABEL)


def profile_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile per production lot."""
    df = _samples(spark, folder)
    return G.grouped_profile(df, _batch(df), "batch").drop("position")


def summary_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Table summary per production lot."""
    df = _samples(spark, folder)
    return G.grouped_summary(df, _batch(df), "batch", LABEL)


def class_sizes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Class balance per production lot."""
    df = _samples(spark, folder)
    return G.grouped_class_sizes(df, _batch(df), "batch", LABEL)


def profile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, zeros and ranges of the feature columns per UTC month."""
    df = _samples(spark, folder)
    prof = G.grouped_profile(df, _month(df), "month", sample_features(df))
    return prof.select("month", "column_name", "row_count", "min_value", "max_value", "null_count", "zero_count")


def class_sizes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Class balance per UTC month of measurement."""
    df = _samples(spark, folder)
    return G.grouped_class_sizes(df, _month(df), "month", LABEL)


def explore_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration job over samples; returns the column profile."""
    W.ensure_checkpoint_dir(spark)
    result = E.explore(_samples(spark, folder), LABEL, order_by=[KEY])
    E.write_exploration(result, W.output_path(spark, "explore", "samples"))
    return result.profile


def explore_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration job over the scoring table (no label)."""
    W.ensure_checkpoint_dir(spark)
    result = E.explore(_unlabeled(spark, folder), None, order_by=[KEY])
    E.write_exploration(result, W.output_path(spark, "explore", "unlabeled_samples"))
    return result.profile


def export_profile_json(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of samples written as JSON lines and read back."""
    profile = P.column_profile(_samples(spark, folder))
    out = sinks.save(profile, W.output_path(spark, "profile", "samples"), "json")
    return sinks.read_json(spark, out, profile.schema)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every column of samples."""
    return D.approx_distinct_counts(_samples(spark, folder))


def category_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical features and one-hot slots for thresholds 2 to 32."""
    df = _samples(spark, folder)
    return D.category_threshold_sweep(df, sample_features(df), list(range(2, 33)))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every pair of features of samples, to find columns that repeat
    what others say."""
    df = _samples(spark, folder)
    return M.feature_correlations(df, sample_features(df))


def feature_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each feature of samples separates the classes."""
    df = _samples(spark, folder)
    return M.feature_relevance(df, LABEL, sample_features(df))


def feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The value ranges of each feature of samples that best tell the classes apart."""
    df = _samples(spark, folder)
    return B.feature_bins(df, LABEL, sample_features(df))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """First rows of samples by key, label in front, 20 columns."""
    return C.preview(_samples(spark, folder), LABEL, order_by=[KEY])


def preview_text(spark: SparkSession, folder: str) -> DataFrame:
    """The preview of samples as short text cells, also printed as a table."""
    shown = C.text_cells(preview(spark, folder))
    print(C.show_preview(shown))
    return shown


# Column stages --------------------------------------------------------------


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Samples reduced to four named columns, in the order given."""
    stage = C.ColumnSelector(outputColumns=["v02", "y", "sample_id", "k03"])
    return stage.transform(_samples(spark, folder))


def drop_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving columns of the mixed table after dropping those with nulls."""
    kept = C.drop_null_columns(_mixed(spark, folder))
    return _positions(spark, kept.columns)


def null_column_remover(spark: SparkSession, folder: str) -> DataFrame:
    """Columns chosen on samples (null-free, plus the label) applied to the
    scoring table."""
    selector = C.NullColumnsRemover(keepColumns=[LABEL]).fit(_samples(spark, folder))
    chosen = selector.transform(_unlabeled(spark, folder))
    return _positions(spark, chosen.columns)


# Feature vectors -------------------------------------------------------------


def _assembled_samples(spark: SparkSession, folder: str) -> DataFrame:
    return V.assemble_features(_samples(spark, folder), LABEL, keep=[KEY])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Samples as (sample_id, y, features)."""
    return _arrays(_assembled_samples(spark, folder), "features")


def assemble_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Four columns of the mixed table packed into ``vec``."""
    out = V.assemble_columns(_mixed(spark, folder), ["ratio_pct", "score_raw", "level", "half"], "vec", LABEL)
    return _arrays(out, "vec")


def assembler_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Assembler fitted on samples, saved, reloaded, applied to scoring rows."""
    model = V.AssemblerEstimator(labelCol=LABEL, excludeCols=[KEY]).fit(_samples(spark, folder))
    path = W.output_path(spark, "stages", "assembler")
    model.write().overwrite().save(path)
    loaded = V.AssemblerModel.load(path)
    return _arrays(loaded.transform(_unlabeled(spark, folder)).select(KEY, "features"), "features")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled samples with every slot min-max scaled in place."""
    return _arrays(V.scale_features(_assembled_samples(spark, folder)), "features")


def scaler_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges learned on samples applied to the scoring rows, unclipped."""
    from pyspark.ml import Pipeline, PipelineModel

    assembler = V.AssemblerEstimator(labelCol=LABEL, excludeCols=[KEY]).fit(_samples(spark, folder))
    assembled = assembler.transform(_samples(spark, folder))
    V.require_rows(assembled, "feature ranges")
    fitted = Pipeline(stages=V.scaler_stages()).fit(assembled)
    path = W.output_path(spark, "stages", "scaler")
    fitted.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(assembler.transform(_unlabeled(spark, folder)))
    return _arrays(scored.select(KEY, "features"), "features")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled samples with slots of at most 10 values indexed."""
    return _arrays(V.index_categories(_assembled_samples(spark, folder), MAX_CATEGORIES), "features")


def detect_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Feature columns of samples with 3 to 10 distinct values."""
    df = _samples(spark, folder)
    return V.detect_categoricals(V.assemble_features(df, LABEL, keep=[KEY]), sample_features(df), MAX_CATEGORIES)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Five categorical columns of samples one-hot encoded."""
    names = ["k01", "k02", "k03", "k04", "v12"]
    df = _samples(spark, folder)
    model = V.one_hot_encode(df, names)
    out = model.transform(df).select(KEY, LABEL, *[f"{n}Encoded" for n in names])
    return _arrays(out, *[f"{n}Encoded" for n in names])


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled samples as (label, features), null labels set aside."""
    points, unlabeled = V.labeled_points(_assembled_samples(spark, folder), LABEL, keep=[KEY])
    _quarantine(spark, _arrays(unlabeled, "features"), "labeled_points")
    return _arrays(points.drop(KEY), "features")


def labeled_points_long_label(spark: SparkSession, folder: str) -> DataFrame:
    """Training points from the mixed table's 64-bit label."""
    df = _mixed(spark, folder)
    assembled = V.assemble_columns(
        df, ["ratio_pct", "level", "half", "zeros", "amount"], "features", LABEL, keep=["record_id"]
    )
    points, unlabeled = V.labeled_points(assembled, LABEL, keep=["record_id"])
    _quarantine(spark, _arrays(unlabeled, "features"), "labeled_points_long_label")
    return _arrays(points, "features")


# Preparation jobs --------------------------------------------------------------


def vector_prep(spark: SparkSession, folder: str) -> DataFrame:
    """First preparation stage on samples: drop null columns, assemble."""
    df = _samples(spark, folder)
    fitted = PP.fit_vector_stages(df, LABEL, [KEY])
    return _arrays(fitted.transform(df).select(KEY, LABEL, "features"), "features")


def feature_prep(spark: SparkSession, folder: str) -> DataFrame:
    """Second preparation stage: index (k = 10), then scale, on the vectors
    of the first stage, null labels included."""
    df = _samples(spark, folder)
    vectors = PP.vector_pipeline(LABEL, [KEY]).fit(df).transform(df).select(KEY, LABEL, "features")
    fitted = PP.feature_pipeline(MAX_CATEGORIES, scale=True, handle_invalid="error").fit(vectors)
    return _arrays(fitted.transform(vectors).select(KEY, LABEL, "features"), "features")


def persist_fitted_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Both fitted stage sets saved under a name, reloaded and applied."""
    df = _samples(spark, folder)
    stages = PP.fit_stages(df, LABEL, [KEY], True, True, MAX_CATEGORIES, drop_unlabeled=False)
    name = W.output_path(spark, "stages", "samples")
    PP.save_prepared(stages, name)
    loaded = PP.load_prepared(name)
    return _arrays(loaded.transform(df).select(KEY, LABEL, "features"), "features")


def _prepare_samples(spark: SparkSession, folder: str) -> PP.Prepared:
    return PP.preprocess(
        _samples(spark, folder),
        LABEL,
        KEY,
        remove_null_columns=True,
        scale=True,
        max_categories=MAX_CATEGORIES,
        output_path=W.output_path(spark, "libsvm", "samples"),
        stages_name=W.output_path(spark, "stages", "preprocess-samples"),
    )


def _fit_samples_stages(spark: SparkSession, folder: str, name: str) -> PP.PreparedStages:
    """The stages of :func:`preprocess_samples`, fitted on samples and saved
    under ``name`` (no LIBSVM output)."""
    stages = PP.fit_stages(_samples(spark, folder), LABEL, [KEY], True, True, MAX_CATEGORIES)
    PP.save_prepared(stages, name)
    return stages


def preprocess_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples prepared for learning and written as LIBSVM; rows with a null
    label or a NaN feature go to quarantine."""
    prepared = _prepare_samples(spark, folder)
    _quarantine(spark, prepared.set_aside, "preprocess_samples")
    return _arrays(prepared.points, "features")


def preprocess_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Samples prepared for linear models (one-hot categoricals)."""
    prepared = PP.preprocess_one_hot(
        _samples(spark, folder),
        LABEL,
        KEY,
        max_categories=MAX_CATEGORIES,
        output_path=W.output_path(spark, "libsvm", "samples-one-hot"),
        stages_name=W.output_path(spark, "stages", "samples-one-hot"),
    )
    _quarantine(spark, prepared.set_aside, "preprocess_one_hot")
    return _arrays(prepared.points, "features")


def libsvm_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared samples written as LIBSVM and read back."""
    prepared = _prepare_samples(spark, folder)
    width = len(prepared.stages.input_columns())
    back = sinks.read_libsvm(spark, prepared.output, width)
    return _arrays(back, "features")


def json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed table written as JSON lines and read back with its schema."""
    df = _mixed(spark, folder)
    out = sinks.save(df, W.output_path(spark, "json", "mixed_records"), "json")
    return sinks.read_json(spark, out, df.schema)


def apply_saved_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Stages fitted on samples, saved, reloaded, applied to scoring rows."""
    name = W.output_path(spark, "stages", "scoring")
    _fit_samples_stages(spark, folder, name)
    loaded = PP.load_prepared(name)
    scored, set_aside = PP.score(loaded, _unlabeled(spark, folder), KEY)
    _quarantine(spark, set_aside, "apply_saved_stages")
    return _arrays(scored, "features")


def scoring_range_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows outside the ranges of samples, per feature."""
    train = _samples(spark, folder)
    return DR.scoring_range_drift(train, _unlabeled(spark, folder), measured_columns(train))


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's distribution in the scoring rows is from that in samples."""
    train = _samples(spark, folder)
    return DR.distribution_drift(train, _unlabeled(spark, folder), measured_columns(train))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled samples in training, validation and test parts of equal class balance."""
    return S.stratified_split(_samples(spark, folder), LABEL, KEY)


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category values in scoring rows that samples never held."""
    train = _samples(spark, folder)
    return DR.unseen_categories(train, _unlabeled(spark, folder), measured_columns(train), MAX_CATEGORIES)


def _prepared_points(spark: SparkSession, folder: str) -> PP.Prepared:
    return PP.preprocess(_samples(spark, folder), LABEL, KEY, True, True, MAX_CATEGORIES)


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier trained on even keys of prepared samples, held-out accuracy."""
    prepared = _prepared_points(spark, folder)
    result = K.train_and_evaluate(prepared, KEY, W.output_path(spark, "models", "samples"))
    return result.report


def classify_new_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows labelled by a model trained on samples through the saved
    stages."""
    prepared = _prepared_points(spark, folder)
    path = W.output_path(spark, "models", "samples")
    K.train_and_evaluate(prepared, KEY, path)
    labelled, set_aside = K.classify(path, _unlabeled(spark, folder), KEY)
    _quarantine(spark, set_aside, "classify_new_samples")
    return labelled


# CSV lines -------------------------------------------------------------------


def _quarantine(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Write rows set aside by a query to ``quarantine/<name>`` under the
    shared folder (replacing an earlier run's) so they can be inspected."""
    path = W.output_path(spark, "quarantine", name)
    rows.write.mode("overwrite").parquet(path)
    return path


def _header(lines: DataFrame) -> str:
    """Header text: the first line of the first file (one row read)."""
    first = lines.filter(F.col("line_no") == 1).orderBy("file_name").select("line").first()
    return first[0]


def csv_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line column of the CSV exports parsed into a typed table."""
    lines = W.table(spark, folder, "csv_lines")
    parsed = CSV.parse_lines(lines.select("line"), "line", header_line=_header(lines))
    return parsed.table


def _whole_lines(spark: SparkSession, folder: str) -> CSV.ParsedCsv:
    lines = W.table(spark, folder, "csv_lines")
    return CSV.parse_lines(lines, "line", header_line=_header(lines), carry=["file_name", "line_no"], whole_lines=True)


def csv_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV exports as a typed table; short lines quarantined."""
    parsed = _whole_lines(spark, folder)
    _quarantine(spark, parsed.quarantine, "csv_to_table")
    return parsed.table.drop("file_name", "line_no")


def classify_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the CSV exports, classified by a model trained on the labelled ones and
    saved with its stages; one result is written per export."""
    parsed = _whole_lines(spark, folder)
    _quarantine(spark, parsed.quarantine, "classify_job/lines")
    rows = W.stored(parsed.table.drop("line_no"))
    path = W.output_path(spark, "models", "exports")
    K.train_on_exports(rows, LABEL, "file_name", "id", path)
    found, set_aside = K.classify_exports(rows, path, "file_name", "id", W.output_path(spark, "classified"))
    _quarantine(spark, set_aside, "classify_job/rows")
    return found


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the CSV exports set aside as malformed, with file and line."""
    return _whole_lines(spark, folder).quarantine


def relabel_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Samples renamed and reduced by the ``export_v2`` mapping rules."""
    mapping = C.mapping_from_rules(W.table(spark, folder, "column_mapping"), "export_v2")
    return C.ColumnMapper(columnMapping=mapping).transform(_samples(spark, folder))


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Samples through the ``short_names`` rules: indicator columns renamed,
    two value columns swapped, a name holding ':' and two columns dropped."""
    mapping = C.mapping_from_rules(W.table(spark, folder, "column_mapping"), "short_names")
    return C.ColumnMapper(columnMapping=mapping).transform(_samples(spark, folder))


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Four columns of samples written as CSV with a header, replacing the
    folder, and read back with inferred types."""
    df = C.ColumnSelector(outputColumns=["v02", "y", "sample_id", "k03"]).transform(_samples(spark, folder))
    out = sinks.save(df, W.output_path(spark, "csv", "samples"), "csv")
    return CSV.csv_scan(spark, out).table.drop("file_path")


def pipeline_persist(spark: SparkSession, folder: str) -> DataFrame:
    """Vector stages only (no null removal, indexing or scaling) fitted on
    samples, saved alone, reloaded and applied to the scoring table."""
    stages = PP.fit_stages(_samples(spark, folder), LABEL, [KEY], False, False, 1)
    name = W.output_path(spark, "stages", "vector-only")
    saved = PP.save_prepared(stages, name)
    loaded = PP.load_prepared(name)
    scored, _ = PP.score(loaded, _unlabeled(spark, folder), KEY)
    return _arrays(scored, "features")


def vector_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """First preparation stage without null-column removal: every feature
    column is kept and rows with a null or NaN feature are left out."""
    df = _samples(spark, folder)
    fitted = PP.vector_pipeline(LABEL, [KEY], remove_null_columns=False).fit(df)
    return _arrays(fitted.transform(df).select(KEY, LABEL, "features"), "features")


def feature_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Second preparation stage with scaling only (no indexing) on the
    vectors of :func:`vector_pipeline`."""
    df = _samples(spark, folder)
    vectors = PP.vector_pipeline(LABEL, [KEY], remove_null_columns=False).fit(df).transform(df)
    fitted = PP.feature_pipeline(max_categories=1, scale=True).fit(vectors)
    return _arrays(fitted.transform(vectors).select(KEY, LABEL, "features"), "features")


def vector_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed feature vectors of samples split back into one scalar column
    per feature, named ``<column>Indexed``."""
    df = _samples(spark, folder)
    indexed = V.index_categories(V.assemble_features(df, LABEL, keep=[KEY]), MAX_CATEGORIES)
    names = sample_features(df)
    return V.vector_to_columns(indexed, names, suffix="Indexed").drop("features")


def column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of every feature column of samples."""
    df = _samples(spark, folder)
    return P.column_quantiles(df, sample_features(df))
