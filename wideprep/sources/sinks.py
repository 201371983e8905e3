"""Writers for CSV, JSON lines and LIBSVM, and storage of fitted stages.

Each writer replaces ``<path>.<format>`` (the format is appended as an
extension) in overwrite mode, so a rerun after a stopped job leaves only the
new output. Writes are plain parallel ``DataFrameWriter`` jobs: no shuffle,
one part file per task.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "json", "libsvm")

# Timestamps in JSON keep microseconds (the writer's default keeps only
# milliseconds, which would change values on a round trip).
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def target(path: str, fmt: str) -> str:
    """The folder written for ``path`` in format ``fmt``."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return f"{path}.{fmt}"


def save(df: DataFrame, path: str, fmt: str, header: bool = True) -> str:
    """Write ``df`` to ``<path>.<fmt>``, replacing what was there; returns the
    folder. CSV gets a header by default and cannot hold vectors or nested
    values; LIBSVM needs ``label`` (double) and ``features`` (vector)."""
    out = target(path, fmt)
    if fmt == "csv":
        nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, VectorUDT))]
        if nested:
            raise ValueError(f"CSV cannot hold nested or vector columns: {nested}")
        df.write.mode("overwrite").option("header", str(header).lower()).csv(out)
    elif fmt == "json":
        df.write.mode("overwrite").options(**JSON_TIME_OPTIONS).json(out)
    else:
        write_libsvm(df, out)
    return out


def libsvm_lines(df: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """One ``value`` line per row: the label, then ``index:value`` for each
    non-zero entry in ascending index, indices from 1. Built from array
    functions in the JVM; dense and sparse vectors give the same line."""
    from pyspark.ml.functions import vector_to_array

    values = vector_to_array(F.col(features), "float64")
    entries = F.filter(
        F.transform(values, lambda x, i: F.struct((i + 1).alias("i"), x.alias("x"))), lambda e: e["x"] != 0.0
    )
    items = F.transform(entries, lambda e: F.concat(e["i"].cast("string"), F.lit(":"), e["x"].cast("string")))
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.array_join(items, " "))
    return df.select(line.alias("value"))


def write_libsvm(df: DataFrame, folder: str, label: str = "label", features: str = "features") -> None:
    """LIBSVM text: the label, then ``index:value`` for each non-zero entry in
    ascending index, indices from 1; zeros are never written."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if not isinstance(fields.get(features), VectorUDT):
        raise ValueError(f"{features!r} must be a vector column")
    libsvm_lines(df, label, features).write.mode("overwrite").text(folder)


def read_libsvm(spark: SparkSession, folder: str, num_features: int) -> DataFrame:
    """Read LIBSVM back with a fixed vector length, so trailing zeros return."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(folder)


def read_json(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a schema: absent fields read back as null."""
    return spark.read.schema(schema).options(**JSON_TIME_OPTIONS).json(folder)


def save_stages(model: PipelineModel, path: str) -> str:
    """Save fitted stages under ``path``, replacing an earlier save."""
    model.write().overwrite().save(path)
    return path


def load_stages(path: str) -> PipelineModel:
    """Load stages saved with :func:`save_stages`."""
    return PipelineModel.load(path)
