"""Running profiles, summaries and class sizes over a stream of rows.

Column statistics are monoids: counts add, extremes take min and max. Each
micro-batch is reduced in one pass to per-column partials (one row per
column, plus the row-level entry) and one row per label, merged with the
state of the previous micro-batch, and written as the state of this one under
``<state>/batch=<id>``. A replayed micro-batch (after a crash or restart) has
the same id and the same rows, so it rewrites the same state: every row is
counted exactly once. The state is sized by columns and labels, never by
rows. After each micro-batch the current profile, summary and class sizes
are written to tables, so they are always readable.

Class sizes alone can use Spark's own stateful aggregation instead; see
:func:`start_class_sizes`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wideprep.operators import profile as P


@dataclass
class ProfileTables:
    """Folders of a running profile: state versions and current results."""

    root: str

    @property
    def state(self) -> str:
        return posixpath.join(self.root, "state")

    @property
    def profile(self) -> str:
        return posixpath.join(self.root, "profile")

    @property
    def summary(self) -> str:
        return posixpath.join(self.root, "summary")

    @property
    def class_sizes(self) -> str:
        return posixpath.join(self.root, "class_sizes")

    def state_version(self, kind: str, batch_id: int) -> str:
        return posixpath.join(self.state, kind, f"batch={batch_id}")


def _batch_partials(batch: DataFrame, label: str | None) -> tuple[DataFrame, DataFrame]:
    cols = P.partials_in_one_pass(batch)
    if label and label in batch.columns:
        classes = P.class_counts(batch, label)
    else:
        classes = batch.sparkSession.createDataFrame([], "label int, row_count bigint").limit(0)
    return cols, classes


def _merge_cols(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pos").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_count").alias("null_count"),
        F.sum("zero_count").alias("zero_count"),
        F.min("min_num").alias("min_num"),
        F.max("max_num").alias("max_num"),
        F.min("min_lng").alias("min_lng"),
        F.max("max_lng").alias("max_lng"),
        F.min("min_str").alias("min_str"),
        F.max("max_str").alias("max_str"),
    )


def _merge_classes(parts: DataFrame) -> DataFrame:
    return parts.groupBy("label").agg(F.sum("row_count").alias("row_count"))


def profile_batch_handler(
    schema: T.StructType, tables: ProfileTables, label: str | None = "y"
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function maintaining profile, summary and class
    sizes for rows of ``schema``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols, classes = _batch_partials(batch, label)
        if batch_id > 0:
            prev_cols = spark.read.parquet(tables.state_version("cols", batch_id - 1))
            prev_classes = spark.read.parquet(tables.state_version("classes", batch_id - 1))
            cols = cols.unionByName(prev_cols)
            classes = classes.unionByName(prev_classes.select(classes.columns))
        merged_cols = _merge_cols(cols).coalesce(1)
        merged_cols.write.mode("overwrite").parquet(tables.state_version("cols", batch_id))
        _merge_classes(classes).write.mode("overwrite").parquet(tables.state_version("classes", batch_id))
        state_cols = spark.read.parquet(tables.state_version("cols", batch_id))
        state_classes = spark.read.parquet(tables.state_version("classes", batch_id))
        write_results(spark, schema, state_cols, state_classes, tables)

    return handle


def write_results(
    spark: SparkSession,
    schema: T.StructType,
    state_cols: DataFrame,
    state_classes: DataFrame,
    tables: ProfileTables,
) -> None:
    """Render state into the profile, summary and class-size tables."""
    empty = spark.createDataFrame([], schema)
    n = len(schema.fields)
    infos = P.column_infos(empty)
    positions = spark.range(n).select(F.col("id").cast("int").alias("pos"))
    merged = positions.join(F.broadcast(state_cols.filter(F.col("pos") < n)), "pos", "left")
    rendered = P._render(merged, infos)
    profile = rendered.select(
        "position",
        "column_name",
        "kind",
        "min_value",
        "max_value",
        "min_text",
        "max_text",
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("zero_count", F.lit(0)).cast("long").alias("zero_count"),
    )
    profile.coalesce(1).write.mode("overwrite").parquet(tables.profile)
    labels = P.label_statistics_from_counts(state_classes)
    P.summary_from_partials(state_cols, infos, labels).coalesce(1).write.mode("overwrite").parquet(tables.summary)
    P.rank_classes(state_classes).write.mode("overwrite").parquet(tables.class_sizes)


def start_profile(
    stream: DataFrame,
    tables: ProfileTables,
    checkpoint: str,
    label: str | None = "y",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running profile of ``stream``; resumes from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(profile_batch_handler(stream.schema, tables, label)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_class_sizes(stream: DataFrame, output: str, checkpoint: str, label: str = "y", available_now: bool = True) -> StreamingQuery:
    """Running class sizes with Spark's stateful aggregation (the state store
    lives in ``checkpoint``); after each micro-batch the ranked sizes replace
    the table at ``output``."""
    counts = stream.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        P.rank_classes(batch).write.mode("overwrite").parquet(output)
        batch.unpersist()

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
