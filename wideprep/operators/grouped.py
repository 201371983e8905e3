"""Profiles, summaries and class balance per group (production lot, month).

Each is the whole-table computation of :mod:`wideprep.operators.profile` with
one grouping key added to the same aggregates. The map side combines partially,
so a lot holding a third of all rows adds at most one row per task and set of
columns to the shuffle, like any other lot; no group is ever gathered into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideprep.operators import profile as P


def _null_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two per-group frames on a key that may be null (a null month)."""
    r = right.withColumnRenamed(key, "_rkey")
    return left.join(r, left[key].eqNullSafe(r["_rkey"]), "left").drop("_rkey")


def grouped_profile(
    df: DataFrame, key: Column, key_name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per group and column: key, position, column_name, row_count,
    kind, min_value, max_value, null_count, zero_count (kinds from the group's
    own extremes)."""
    infos = P.column_infos(df, columns)
    partials = P.column_partials(df, columns, group_by=[key]).filter(F.col("pos") < len(infos))
    partials = partials.withColumn("min_str", F.lit(None).cast("string")).withColumn(
        "max_str", F.lit(None).cast("string")
    )
    rendered = P._render(partials, infos)
    return rendered.select(
        F.col("_g0").alias(key_name),
        "position",
        "column_name",
        F.col("rows").cast("long").alias("row_count"),
        "kind",
        "min_value",
        "max_value",
        F.col("null_count").cast("long"),
        F.col("zero_count").cast("long"),
    )


def grouped_summary(
    df: DataFrame, key: Column, key_name: str, label: str = "y", columns: Sequence[str] | None = None
) -> DataFrame:
    """The one-row table summary computed for every group: the key, then the
    fields of :func:`wideprep.operators.profile.table_summary`."""
    infos = P.column_infos(df, columns)
    partials = P.column_partials(df, columns, group_by=[key])
    found = P.summary_fields(partials, infos, ["_g0"]).withColumnRenamed("_g0", key_name)
    if P._label_type(df, label) is not None:
        counts = P.class_counts(df, label, group_by=[key])
        has_label = F.col("label").isNotNull()
        labels = counts.groupBy(F.col("_g0").alias(key_name)).agg(
            F.count_if(has_label).alias("class_count"),
            F.coalesce(F.sum(F.when(has_label, F.col("row_count"))), F.lit(0)).cast("long").alias("labeled_rows"),
        )
        found = _null_safe_join(found, labels, key_name)
    else:
        found = found.withColumns({c: F.lit(0).cast("long") for c in ("class_count", "labeled_rows")})
    return found.select(key_name, *P.SUMMARY_COLUMNS)


def grouped_class_sizes(df: DataFrame, key: Column, key_name: str, label: str = "y") -> DataFrame:
    """One row per group and label value (null included): key, label,
    row_count and share of the group's rows. Shares of a group sum to 1."""
    counts = P.class_counts(df, label, group_by=[key]).withColumnRenamed("_g0", key_name)
    # The window runs over the aggregated counts (groups x classes rows).
    total = F.sum("row_count").over(Window.partitionBy(key_name))
    return counts.select(
        key_name, "label", "row_count", (F.col("row_count").cast("double") / total).alias("share")
    )
