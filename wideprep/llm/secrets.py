"""Secret scans over an incremental ledger of text versions.

Every version of a text is addressed by the hash of its content. The ledger holds
the findings of each pair of content and rule set that was ever scanned, so a
later run scans only new contents, or all again under new rules, and copies are
scanned once. Findings are then joined back to every document with that content.

A null text is an empty one. Equal rows are rows like any others.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideprep.llm.texts import content_key
from wideprep.plans.workspace import output_path

#: Part of each ledger entry; change it whenever a rule changes.
RULES_VERSION = "4"

# A private key up to its END line, whatever stands between, but not past the next BEGIN
# line. Without an END line: header lines, key characters and line feeds that follow,
# the latter also as escapes.
KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\+[nrt])*(?:Proc-Type|DEK-Info|Comment):[^\n\\]*)*(?:[A-Za-z0-9+/=]|[\r\n]\s*|\\+[nrt/]|[ \t]+(?=[A-Za-z0-9+/=]{16}|[\r\n]))*)"
)

# Kind, pattern, and how long the value (group "v", else the match) must be. Kinds
# stand in the order in which findings at one place are listed.
RULES = (
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<v>[A-Za-z0-9+/_.=-]+)"""), 12),
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}"), 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 16),
    # Public formats of credentials beside the general ones above.
    ("key_block", KEY_BLOCK, 0),
    ("web_token", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), 0),
    ("host_token", re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bglpat-[A-Za-z0-9_-]{20,}"), 0),
    ("chat_token", re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}"), 0),
    ("url_login", re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,80}:(?P<v>[^\s/:@]{1,200})@"), 3),
)
KINDS = tuple(kind for kind, _, _ in RULES)
FINDINGS = "array<struct<first:int,kind:int,last:int>>"
LEDGER = f"content binary, rules string, found {FINDINGS}"


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(first, kind, last)`` of each finding, in code points, end exclusive, in order."""
    found = []
    for kind, (_, pattern, least) in enumerate(RULES):
        for m in pattern.finditer(text or ""):
            if len(m["v"] if "v" in pattern.groupindex else m[0]) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def entries(spark: SparkSession, ledger: str) -> DataFrame:
    """``(content, found)`` under these rules, once each, though runs at the same time may
    have added a content twice. A folder that a failed run left without files is empty."""
    rows = spark.read.schema(LEDGER).parquet(ledger)
    return rows.where(F.col("rules") == RULES_VERSION).select("content", "found").distinct()


def scan_new(docs: DataFrame, ledger: str) -> DataFrame:
    """Scan the contents of ``docs`` that the ledger at ``ledger`` lacks under these
    rules, add them to it, and return the entries of this rule set."""
    spark = docs.sparkSession

    @F.pandas_udf(FINDINGS)
    def findings(texts: pd.Series) -> pd.Series:
        return pd.Series([find_secrets(t) for t in texts], dtype=object)

    contents = docs.select(content_key(F.col("text")).alias("content"), "text")
    try:
        contents = contents.join(entries(spark, ledger).select("content"), "content", "left_anti")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
    new = contents.groupBy("content").agg(F.first("text").alias("text"))
    new = new.select("content", F.lit(RULES_VERSION).alias("rules"), findings("text").alias("found"))
    new.write.mode("append").parquet(ledger)
    return entries(spark, ledger)


def with_findings(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Adds ``found`` to every row: the findings in its text. Without a ``ledger`` the one
    in the shared folder serves, so runs after the first scan only contents new to it."""
    known = scan_new(docs, ledger or output_path(docs.sparkSession, "secret_ledger"))
    return joined_back(docs, content_key(F.col("text")), known)


def joined_back(rows: DataFrame, content: Column, known: DataFrame) -> DataFrame:
    """Adds ``found`` to every row: what the ledger's entries ``known`` have for its ``content``."""
    known = known.where(F.size("found") > 0).withColumnsRenamed({"content": "_content", "found": "_found"})
    joined = rows.join(known, content == F.col("_content"), "left")
    return joined.select(rows["*"], F.coalesce("_found", F.array().cast(FINDINGS)).alias("found"))


def spans_text(found: Column) -> Column:
    """Findings as ``kind:first:last``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", kinds[x.kind], x.first, x.last)), ",")


def secret_spans(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``: counts of the three
    general kinds, a digest of their spans, and all spans."""
    known = scan_new(docs, ledger or output_path(docs.sparkSession, "secret_ledger"))
    # Addresses are joined, not texts.
    addressed = docs.select("doc_id", content_key(F.col("text")).alias("content"))
    found = joined_back(addressed, F.col("content"), known).select("doc_id", "found")
    base = F.filter("found", lambda x: x.kind < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def masked_documents(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask`` and ``n_chars`` to match; texts
    without one stay as they are. Overlapping findings get one mask."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([mask_spans(t, f, mask) for t, f in zip(texts, found, strict=True)], dtype=object)

    found = with_findings(docs.withColumnRenamed("found", "_own") if "found" in docs.columns else docs)
    text = F.when(F.size("found") > 0, masked("text", "found")).otherwise(F.col("text"))
    found = found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).drop("found")
    return found.withColumnRenamed("_own", "found").select(docs.columns)


def mask_spans(text: str | None, found: list[dict], mask: str) -> str | None:
    """``text`` with the spans replaced."""
    if text is None:
        return None
    parts, end = [], 0
    for span in found:
        if span["first"] >= end:
            parts += [text[end : span["first"]], mask]
        end = max(end, span["last"])
    return "".join(parts) + text[end:]
