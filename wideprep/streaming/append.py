"""Exactly-once appends of transformed stream rows, with a quarantine.

Each micro-batch writes its good rows to ``<output>/batch=<id>`` and its
unusable rows to ``<quarantine>/batch=<id>``, each in overwrite mode. A
replayed micro-batch has the same id and rows, so it replaces its own folder
instead of appending twice; reading ``<output>`` gives every row once. The
file source's checkpoint records which input files were consumed, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wideprep.plans.preprocess import PreparedStages, invalid_feature
from wideprep.sources import csv as CSV


def _batch_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch={batch_id}")


def split_writer(
    transform: Callable[[DataFrame], tuple[DataFrame, DataFrame]], output: str, quarantine: str
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform``'s two frames."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = transform(batch)
        good.write.mode("overwrite").parquet(_batch_folder(output, batch_id))
        bad.write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))

    return handle


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_scoring(
    stream: DataFrame,
    stages: PreparedStages,
    key: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Transform arriving rows with stages loaded before the stream started
    (fitted ranges and category maps never change); rows with a null or NaN
    in a used feature go to the quarantine."""
    inputs = stages.input_columns()

    def transform(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        bad: Column = invalid_feature(batch, inputs)
        usable = batch.filter(~bad)
        scored = stages.transform(usable).select(key, "features")
        from wideprep.operators.features import vector_to_array

        return scored.select(key, vector_to_array("features").alias("features")), batch.filter(bad)

    return _start(stream, split_writer(transform, output, quarantine), checkpoint, available_now)


def start_csv_ingest(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    header_line: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    min_fields: int | None = None,
    sep: str = ",",
    files_per_trigger: int | None = None,
    available_now: bool = True,
    bytes_per_trigger: int = 1 << 30,
) -> StreamingQuery:
    """Ingest CSV files landing in ``folder`` into a typed table with a fixed
    schema; lines with fewer than ``min_fields`` fields go to quarantine with
    their file. Each file is picked up once. A micro-batch takes files up to
    ``bytes_per_trigger``, so many small ones share its fixed costs, or
    ``files_per_trigger`` files if that is given."""
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    lines = (
        spark.readStream.option(*limit)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .selectExpr("value", "_metadata.file_path AS file_path")
    )

    def transform(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        parsed = CSV.parse_lines(
            batch, "value", sep, True, header_line=header_line, schema=schema, min_fields=min_fields, carry=["file_path"]
        )
        return parsed.table.drop("file_path"), parsed.quarantine

    return _start(lines, split_writer(transform, output, quarantine), checkpoint, available_now)


def read_appended(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows written by a stream of this module, without the batch column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder).drop("batch")
