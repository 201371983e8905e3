"""Named queries over the ``documents`` table; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideprep.llm import (
    fill_middle,
    language,
    mixing,
    near_copies,
    packing,
    quality,
    ranking,
    repeated_passages,
    secrets,
    spot_signatures,
    token_counts,
    wavelet,
)
from wideprep.plans.workspace import table


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text and of an edited version, and how alike they are."""
    return spot_signatures.edited_texts(table(spark, folder, "documents"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All texts as token ids in compressed shards, and where each document lies there."""
    return wavelet.encoded_documents(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, from a model that never saw the held-out quarter."""
    return language.identified(table(spark, folder, "documents"))


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every text, and whether it passes its group's thresholds."""
    return quality.judged(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every text holds something that looks like a secret."""
    return secrets.secret_spans(table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of copies and near copies that it belongs to."""
    return near_copies.near_copy_classes(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources to target weights takes."""
    return mixing.taken_words(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every text."""
    return token_counts.token_counts(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in token sequences of a fixed length."""
    return packing.packed_documents(table(spark, folder, "documents"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every text goes with passages that occur elsewhere too, and what stays."""
    found = repeated_passages.without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, to find texts that give answers away."""
    return ranking.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def middles_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every text reordered for fill-in-middle training, and proof that it can be restored."""
    found = fill_middle.reordered(table(spark, folder, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((F.col("output"), "output_sha256"), (back, "restored_sha256"))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
