"""Feature vectors: assembly, scaling, indexing, one-hot, labelled points,
and stages that save, reload and apply to other tables."""

from __future__ import annotations

import math
import os

import pytest
from conftest import csv_frame
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from wideprep.operators import columns as C
from wideprep.operators import features as V
from wideprep.plans import preprocess as PP

F4 = "A,B,C,y\n0,1,2,1\n3,0.0,4,2\n4,0,6,1,\n1,0.0,0,2\n"
F5 = "A,B,C,y\n0,1,2,1\n3,0,4,2\n4,0,6,3,\n1,0,0,4\n"
F6 = "A,B,C,D,y\n0,1,2,3,1\n5,0,4,0,2\n2,0,6,2,3,\n10,0,0,1,4\n"
F7 = (
    "A,B,C,D,y\n0,1,2,4,1\n5,0,4,0,2\n2,0,6,5,3,\n10,0,0,8,4\n"
    "1,1,2,8,5\n7,0,4,4,6\n2,0,6,5,7\n10,0,5,0,8\n"
)


def vectors(df, column="features", order="y"):
    return [list(r[0]) for r in df.orderBy(order).select(V.vector_to_array(column)).collect()]


def test_assemble_features_keeps_label(spark):
    out = V.assemble_features(csv_frame(spark, F4))
    assert out.columns == ["y", "features"]
    assert sorted(vectors(out)) == [[0.0, 1.0, 2.0], [1.0, 0.0, 0.0], [3.0, 0.0, 4.0], [4.0, 0.0, 6.0]]


def test_select_columns_stage(spark, scratch):
    stage = C.ColumnSelector(outputColumns=["B", "y"])
    assert stage.transform(csv_frame(spark, F4)).columns == ["B", "y"]
    stage.write().overwrite().save(os.path.join(scratch, "sel"))
    again = C.ColumnSelector.load(os.path.join(scratch, "sel"))
    assert again.transform(csv_frame(spark, F4)).columns == ["B", "y"]
    with pytest.raises(ValueError, match="not in table"):
        C.ColumnSelector(outputColumns=["b"]).transform(csv_frame(spark, F4))


def test_scale_features_values(spark):
    out = V.scale_features(V.assemble_features(csv_frame(spark, F5)))
    assert out.columns == ["y", "features"]
    got = vectors(out)
    want = [[0, 1, 1 / 3], [0.75, 0, 2 / 3], [1, 0, 1], [0.25, 0, 0]]
    for g, w in zip(got, want):
        assert g == pytest.approx(w)


def test_index_then_scale(spark):
    df = V.assemble_features(csv_frame(spark, F6))
    fitted = PP.feature_pipeline(max_categories=4, scale=True).fit(df)
    got = vectors(fitted.transform(df))
    want = [[0, 1, 1 / 3, 1], [2 / 3, 0, 2 / 3, 0], [1 / 3, 0, 1, 2 / 3], [1, 0, 0, 1 / 3]]
    for g, w in zip(got, want):
        assert g == pytest.approx(w)


def test_category_maps_and_one_hot(spark):
    df = csv_frame(spark, F7)
    assembled = V.assemble_features(df)
    maps = V.category_maps(assembled, 4)
    assert maps == {1: {0.0: 0, 1.0: 1}, 3: {0.0: 0, 4.0: 1, 5.0: 2, 8.0: 3}}
    indexed = vectors(V.index_categories(assembled, 4))
    assert indexed[0][3] == 1.0 and indexed[0][0] == 0.0
    cats = V.detect_categoricals(assembled, ["A", "B", "C", "D"], 4).collect()
    assert [(r.column_name, r.category_count, r.categories) for r in cats] == [("D", 4, [0.0, 4.0, 5.0, 8.0])]
    model = V.one_hot_encode(df, ["D"])
    out = model.transform(df)
    assert "DEncoded" in out.columns and "A" in out.columns
    enc = {r.D: list(r.e) for r in out.select("D", V.vector_to_array("DEncoded").alias("e")).collect()}
    assert enc == {0: [1.0, 0.0, 0.0], 4: [0.0, 1.0, 0.0], 5: [0.0, 0.0, 1.0], 8: [0.0, 0.0, 0.0]}


def test_negative_category_ordering(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (2.0,), (0.0,)], "x double")
    maps = V.category_maps(V.assemble_features(df, label=None), 10)
    assert maps == {0: {0.0: 0, -1.0: 1, 2.0: 2}}


def test_constant_feature_and_unclipped_apply(spark):
    train = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0)], "a double, b double")
    fitted = Pipeline(stages=V.scaler_stages()).fit(V.assemble_features(train, label=None))
    test = V.assemble_features(spark.createDataFrame([(20.0, 5.0)], "a double, b double"), label=None)
    assert vectors(fitted.transform(test), order="features") == [[2.0, 0.5]]


def test_labeled_points_set_aside_null_labels(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 2.0), (3, 0.0)], "y bigint, a double")
    points, aside = V.labeled_points(V.assemble_features(df))
    assert sorted(r.label for r in points.collect()) == [1.0, 3.0]
    assert aside.count() == 1


def test_labeled_points_compress_vectors(spark):
    from pyspark.ml.linalg import DenseVector, SparseVector

    df = spark.createDataFrame(
        [(1, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0), (2, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0)],
        "y int, a double, b double, c double, d double, e double, f double",
    )
    points, _ = V.labeled_points(V.assemble_features(df))
    kinds = {r.label: type(r.features) for r in points.collect()}
    assert kinds == {1.0: SparseVector, 2.0: DenseVector}


def test_dotted_names_and_order_given(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7)], "`a.b` double, c double, y int")
    out = V.assemble_columns(df, ["c", "a.b"], "vec")
    assert out.columns == ["y", "vec"]
    assert vectors(out, "vec") == [[2.0, 1.0]]


def test_column_mapper_swap_drop_and_colon(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    out = C.ColumnMapper(columnMapping={"a": "b", "b": "a", "c": "x:y", "d": ""}).transform(df)
    assert out.columns == ["b", "a", "x:y"]
    assert out.first() == (1, 2, 3)
    with pytest.raises(ValueError):
        C.ColumnMapper(columnMapping={"a": "b"}).transform(df)


def test_null_remover_fits_on_one_table_applies_to_another(spark, scratch):
    train = spark.createDataFrame([(1, None, 3, None), (2, 5, 6, 1)], "k int, a int, b int, y int")
    selector = C.NullColumnsRemover(keepColumns=["y"]).fit(train)
    other = spark.createDataFrame([(None, 9, 9)], "b int, k int, a int")
    assert selector.transform(other).columns == ["k", "b"]
    path = os.path.join(scratch, "remover")
    PipelineModel(stages=[selector]).write().overwrite().save(path)
    assert PipelineModel.load(path).transform(other).columns == ["k", "b"]


def test_saved_stages_apply_to_reordered_unlabelled_rows(spark, scratch):
    train = csv_frame(spark, F6)
    stages = PP.fit_stages(train, "y", [], True, True, 4)
    name = os.path.join(scratch, "prep")
    PP.save_prepared(stages, name)
    loaded = PP.load_prepared(name)
    reordered = train.select("D", "C", "B", "A")
    a = vectors(stages.transform(train), order="features")
    b = vectors(loaded.transform(reordered), order="features")
    assert a == b


def test_feature_prep_identity_without_index_or_scale(spark):
    df = V.assemble_features(csv_frame(spark, F6))
    fitted = PP.feature_pipeline(max_categories=1, scale=False).fit(df)
    assert vectors(fitted.transform(df)) == vectors(df)


def test_one_hot_preparation_keeps_slot_order(spark):
    df = csv_frame(spark, F7).withColumn("y", F.col("y") % 2)
    prepared = PP.preprocess_one_hot(df, "y", None, max_categories=4)
    rows = prepared.points.collect()
    assert len(rows) == 8
    # A and C scaled, B binary scaled, D one-hot (3 slots) in its place.
    assert all(len(r.features) == 6 for r in rows)


def test_one_hot_preparation_of_odd_rows(spark, scratch):
    """Rows without a label or with a NaN are set aside; repeated rows stay."""
    rows = [(i, i % 2, float(i % 4), float(i + i // 7), None) for i in range(8)] * 2 + [(8, None, 1.0, 1.0, 1), (9, 1, 2.0, math.nan, 1)]
    df = spark.createDataFrame(rows, "id long, y int, c double, x double, gap int")
    prepared = PP.preprocess_one_hot(df, "y", "id", max_categories=4, output_path=f"{scratch}/points", stages_name=f"{scratch}/stages")
    want = [(i, float(i % 2), [*(float(i % 4 == k) for k in range(3)), (i + i // 7) / 8]) for i in range(8) for _ in "ab"]
    assert sorted((r.id, r.label, [*r.features.toArray()]) for r in prepared.points.collect()) == want
    assert spark.read.text(prepared.output).count() == 16
    assert sorted(r.id for r in prepared.set_aside.collect()) == [8, 9]
    again, _ = PP.score(PP.load_prepared(f"{scratch}/stages"), df, "id")
    assert sorted((r.id, [*r.features.toArray()]) for r in again.where("id < 8").collect()) == [(i, x) for i, _, x in want]


def test_encoder_is_told_the_number_of_categories(spark):
    """The column holds two of the four categories, yet gets the slots of four."""
    df = VectorAssembler(inputCols=["c"], outputCol="v").transform(spark.createDataFrame([(0.0,), (1.0,)], "c double"))
    slots = V.VectorSlots(inputCol="v", slots=[0], outputCols=["k"], categoryCounts=[4]).transform(df)
    assert OneHotEncoder(inputCols=["k"], outputCols=["e"]).fit(slots).categorySizes == [4]


def test_stages_saved_again_without_scaling_load_unscaled(spark, scratch):
    df = spark.range(1, 5).select("id", (F.col("id") % 2).alias("y"), (F.col("id") * 10).alias("v"), F.lit("lot").alias("unused"))
    name = f"{scratch}/stages"
    PP.save_prepared(PP.fit_stages(df, keys=["id"], scale=True), name)
    PP.save_prepared(PP.fit_stages(df, keys=["id"], scale=False), name)
    found, _ = PP.score(PP.load_prepared(name), df.select("id", "v"), key="id")
    assert [r.features[0] for r in found.orderBy("id").collect()] == [10.0, 20.0, 30.0, 40.0]


def test_one_hot_of_sixty_five_categories(spark):
    df = spark.range(65).select(F.col("id").alias("c"))
    rows = V.one_hot_encode(df, ["c"]).transform(df).collect()
    assert {r.cEncoded.size for r in rows} == {64} and sum(r.cEncoded.numNonzeros() for r in rows) == 64
