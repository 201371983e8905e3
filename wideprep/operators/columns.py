"""Column selection, renaming and null-column removal, as reusable ML stages.

Each stage is a ``pyspark.ml`` Transformer, Model or Estimator with default
params persistence, so it saves and reloads on its own or inside a
``PipelineModel`` next to JVM stages. Every transform is a single ``select``;
no stage reads data except :class:`NullColumnsRemover` at fit time, whose
scan is one long-form aggregate (see :mod:`wideprep.operators.profile`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.functions.cells import col, utc_text
from wideprep.operators import profile as P


class ColumnSelector(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the named columns, in the order given.

    A missing name is an error raised before any row is read; names match
    exactly, case included. Names listed in ``optionalColumns`` are skipped
    when absent (a label at scoring time, for instance).
    """

    outputColumns = Param(Params._dummy(), "outputColumns", "columns to keep, in order", TypeConverters.toListString)
    optionalColumns = Param(
        Params._dummy(), "optionalColumns", "kept columns that may be absent", TypeConverters.toListString
    )

    @keyword_only
    def __init__(self, outputColumns: Sequence[str] | None = None, optionalColumns: Sequence[str] | None = None):
        super().__init__()
        self._setDefault(outputColumns=[], optionalColumns=[])
        self._set(**self._input_kwargs)

    def setOutputColumns(self, value: Sequence[str]) -> "ColumnSelector":
        return self._set(outputColumns=list(value))

    def getOutputColumns(self) -> list[str]:
        return self.getOrDefault(self.outputColumns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        present = set(dataset.columns)
        optional = set(self.getOrDefault(self.optionalColumns))
        wanted = self.getOutputColumns()
        missing = [c for c in wanted if c not in present and c not in optional]
        if missing:
            raise ValueError(f"columns not in table: {missing}")
        return dataset.select(*[col(c) for c in wanted if c in present])


class ColumnMapper(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops and renames columns in one ``select``.

    ``columnMapping`` maps old names to new ones; a target of ``None`` or ``""``
    drops the column. Renames apply all at once, so two names can swap.
    Unmapped columns stay where they are. Sources missing from the table and
    two columns ending under one name are errors.
    """

    columnMapping = Param(Params._dummy(), "columnMapping", "old name to new name; empty drops")

    @keyword_only
    def __init__(self, columnMapping: Mapping[str, str | None] | None = None):
        super().__init__()
        self._setDefault(columnMapping={})
        self._set(**self._input_kwargs)

    def setColumnMapping(self, value: Mapping[str, str | None]) -> "ColumnMapper":
        return self._set(columnMapping=dict(value))

    def getColumnMapping(self) -> dict[str, str | None]:
        return dict(self.getOrDefault(self.columnMapping))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mapping = self.getColumnMapping()
        missing = [s for s in mapping if s not in dataset.columns]
        if missing:
            raise ValueError(f"mapped columns not in table: {missing}")
        out = []
        for name in dataset.columns:
            target = mapping.get(name, name)
            if target is None or target == "":
                continue
            out.append((name, target))
        targets = [t for _, t in out]
        dupes = sorted({t for t in targets if targets.count(t) > 1})
        if dupes:
            raise ValueError(f"mapping gives several columns the names {dupes}")
        return dataset.select(*[col(s).alias(t) for s, t in out])


def mapping_from_rules(rules: DataFrame, mapping_name: str) -> dict[str, str | None]:
    """A column mapping from a rules table ``(mapping_name, source_name,
    target_name)``. Rules are few (one per column of the mapped table), so they
    are read to the driver; a source given two different targets is an error."""
    rows = (
        rules.filter(F.col("mapping_name") == mapping_name)
        .select("source_name", "target_name")
        .distinct()
        .collect()
    )
    mapping: dict[str, str | None] = {}
    for r in rows:
        target = r["target_name"] if r["target_name"] not in ("",) else None
        if r["source_name"] in mapping and mapping[r["source_name"]] != target:
            raise ValueError(f"column {r['source_name']!r} has two targets in {mapping_name!r}")
        mapping[r["source_name"]] = target
    return mapping


def null_free_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Names of the columns without a null, in table order, from one long-form
    aggregate; only one row per column reaches the driver."""
    infos = P.column_infos(df, columns)
    partials = P.null_partials(df, columns)
    with_nulls = {r["pos"] for r in partials.filter(F.col("null_count") > 0).select("pos").collect()}
    return [i.name for i in infos if i.position not in with_nulls]


class NullColumnsRemover(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns which columns hold no null and returns a :class:`ColumnSelector`
    that keeps them (plus ``keepColumns``, even with nulls) on any table.

    ``keepColumns`` that are absent at transform time are skipped, so a label
    can be kept at fit time and be missing when scoring. With no surviving
    column, fitting fails with a clear error.
    """

    keepColumns = Param(
        Params._dummy(), "keepColumns", "columns kept even when they hold nulls", TypeConverters.toListString
    )

    @keyword_only
    def __init__(self, keepColumns: Sequence[str] | None = None):
        super().__init__()
        self._setDefault(keepColumns=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnSelector:
        keep = list(self.getOrDefault(self.keepColumns))
        free = set(null_free_columns(dataset))
        chosen = [c for c in dataset.columns if c in free or c in keep]
        if not chosen:
            raise ValueError("every column holds a null: no column survives")
        return ColumnSelector(outputColumns=chosen, optionalColumns=keep)


def drop_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The table without the columns holding a null (NaN, '', empty arrays and
    structs of nulls are not null). Columns in ``keep`` stay regardless."""
    return NullColumnsRemover(keepColumns=list(keep)).fit(df).transform(df)


def preview_columns(columns: Sequence[str], label: str | None = "y", width: int = 20) -> list[str]:
    """The label first when present, then the first ``width`` columns, the
    label not repeated."""
    first = list(columns)[:width]
    if label is not None and label in columns:
        return [label] + [c for c in first if c != label]
    return first


def preview(
    df: DataFrame, label: str | None = "y", order_by: Sequence[str] = (), rows: int = 10, width: int = 20
) -> DataFrame:
    """A small preview of a wide table: ``rows`` rows of the first ``width``
    columns with the label in front. With ``order_by`` the rows are the first
    in that order (a top-k, not a sort of the table)."""
    shown = df.select(*[col(c) for c in preview_columns(df.columns, label, width)])
    if order_by:
        keyed = df.select(*[col(c) for c in preview_columns(df.columns, label, width)], *[
            col(k).alias(f"__order{i}") for i, k in enumerate(order_by)
        ])
        keys = [F.col(f"__order{i}").asc_nulls_last() for i in range(len(order_by))]
        return keyed.orderBy(*keys).limit(rows).drop(*[f"__order{i}" for i in range(len(order_by))])
    return shown.limit(rows)


def text_cells(preview_df: DataFrame, width: int = 10) -> DataFrame:
    """Every cell as text of at most ``width`` characters: longer text ends in '...'.
    Timestamps are written in UTC; a null stays null."""

    def shown(name: str, kind: str) -> Column:
        text = utc_text(F.unix_micros(col(name))) if kind == "timestamp" else col(name).cast("string")
        return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text).alias(name)

    return preview_df.select(*[shown(name, kind) for name, kind in preview_df.dtypes])


def show_preview(preview_df: DataFrame, truncate: int = 10) -> str:
    """The preview as a printed grid, each cell cut to ``truncate`` characters
    the way ``DataFrame.show`` cuts them. Only the preview's few rows are read."""

    def cut(value: object) -> str:
        text = "null" if value is None else str(value)
        if len(text) <= truncate:
            return text
        return text[:truncate] if truncate < 4 else text[: truncate - 3] + "..."

    header = preview_df.columns
    body = [[cut(v) for v in row] for row in preview_df.collect()]
    widths = [max([len(cut(h))] + [len(r[i]) for r in body]) for i, h in enumerate(header)]
    rule = "+" + "+".join("-" * w for w in widths) + "+"
    lines = [rule, "|" + "|".join(cut(h).rjust(w) for h, w in zip(header, widths)) + "|", rule]
    lines += ["|" + "|".join(c.rjust(w) for c, w in zip(r, widths)) + "|" for r in body]
    lines.append(rule)
    return "\n".join(lines)
