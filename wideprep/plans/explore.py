"""The exploration job: preview and profile of a wide labelled table.

Three scans instead of one per statistic: the long-form column aggregate
(which also yields the row and incomplete-row counts), the key-less text
extremes aggregate over the text columns only, and the class counts over the
label only. The per-column partials are checkpointed - they are tiny - so the
profile and the summary reuse them without scanning again and without a long
lineage.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wideprep.operators import columns as C
from wideprep.operators import profile as P
from wideprep.plans import workspace as W
from wideprep.sources import csv as CSV


@dataclass
class Exploration:
    """Results of :func:`explore`. All are small but the class sizes, which have a
    row for each value of the label."""

    preview: DataFrame
    profile: DataFrame
    summary: DataFrame
    class_sizes: DataFrame


def explore(
    df: DataFrame,
    label: str | None = "y",
    order_by: Sequence[str] = (),
    preview_rows: int = 10,
    preview_width: int = 20,
) -> Exploration:
    """Preview, column profile, table summary and class sizes of ``df``.

    The preview holds ``preview_rows`` rows (the first by ``order_by`` when
    given) of the first ``preview_width`` columns with the label in front.
    """
    W.shared_dir(df.sparkSession)
    infos = P.column_infos(df)
    partials = P.column_partials(df).checkpoint(eager=True)
    profile = P.profile_from_partials(df, partials).checkpoint(eager=True)
    if label and label in df.columns:
        counts = P.class_counts(df, label).checkpoint(eager=True)
        labels = P.label_statistics_from_counts(counts)
        classes = P.rank_classes(counts)
    else:
        labels = P.label_statistics(df, "")
        classes = P.class_sizes(df, "")
    summary = P.summary_from_partials(partials, infos, labels)
    shown = C.preview(df, label, order_by, preview_rows, preview_width)
    return Exploration(shown, profile, summary, classes)


def write_exploration(result: Exploration, folder: str) -> dict[str, str]:
    """Write the four results as Parquet tables under ``folder`` (replacing
    earlier ones); returns their paths. All but the class sizes are small and
    go to one file each."""
    paths = {}
    for name in ("preview", "profile", "summary", "class_sizes"):
        path = posixpath.join(folder, name)
        found = getattr(result, name)
        found = found if name == "class_sizes" else found.coalesce(1)
        found.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def explore_csv(
    spark: SparkSession,
    path: str,
    staging: str,
    label: str = "y",
    sep: str = ",",
    header: bool = True,
    preview_rows: int = 10,
) -> Exploration:
    """The exploration job over a folder of CSV exports with a header and
    inferred types; repeated header lines and blank lines are skipped. The
    parsed table is written once to ``staging`` (Parquet) so the profile's
    passes read columns instead of parsing text again. The preview holds the first rows by
    file and line."""
    parsed = CSV.csv_scan(spark, path, sep=sep, header=header, with_place=True)
    table = CSV.materialize(parsed.table, staging)
    first = table.orderBy(*CSV.PLACE).limit(preview_rows).drop(*CSV.PLACE)
    return replace(explore(table.drop(*CSV.PLACE), label), preview=C.preview(first, label, rows=preview_rows))
