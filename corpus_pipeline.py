"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the one before it kept, and the
folder of the tables. ``run`` stores every stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideprep.llm import language, mixing, near_copies, packing, secrets
from wideprep.llm.positions import numbered, stored
from wideprep.plans.workspace import table


def short_batches(spark: SparkSession) -> None:
    """Hand Python workers few rows at a time in this session, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to what the text says; texts in no language go."""
    short_batches(spark)
    found = docs.withColumn("_p", language.predicted(docs, language.fit(docs)))
    found = found.where(F.col("_p.lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("_p.lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of copies and near copies: the first row."""
    short_batches(spark)
    rows = numbered(docs, "_row")
    classes = near_copies.near_copy_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    return rows.join(classes.where("doc_id = class_id"), F.col("_row") == classes["doc_id"], "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts; every document stays."""
    short_batches(spark)
    return secrets.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take words of each source up to its target, some of them twice."""
    short_batches(spark)
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of a fixed length."""
    short_batches(spark)
    return packing.packed_documents(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
