"""Columns whose value follows from one or two others, found level by level.

First come constant columns, then what single columns determine, then pairs. A set of
columns that determines another has as many distinct rows with it as without. Estimates of
both numbers, from bounded sketches of all sets in one pass, rule out most cases. An exact
grouping of a few groups, taken whole, finds most contradictions among the rest; one of
all groups decides what is left. Sets that hold a smaller answer are never looked at, and of
columns that determine each other, as a number and its name do, only the first is paired.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions import longform as LF
from wideprep.functions.cells import col
from wideprep.plans.workspace import stored

#: Relative error of an estimate. Two estimates of one number lie within ``SLACK`` of each
#: other, at seven times their common error.
ERROR, SLACK = 0.01, 1.1
#: Groupings that are checked exactly at a time.
TOGETHER = 12
#: One in so many groups is looked at first: a contradiction there is final.
FIRST = 32


def _code(df: DataFrame, name: str) -> Column:
    """A hash of a cell: null agrees with null, NaN with NaN, -0.0 with 0.0."""
    kind = df.schema[name].dataType
    value = cells.normalized_double(col(name)) if cells.family(kind) == cells.FRACTIONAL else col(name)
    return F.when(col(name).isNull(), F.lit(0)).otherwise(F.xxhash64(value))


def _estimates(coded: DataFrame, sets: Iterable[frozenset[int]]) -> dict[frozenset[int], int]:
    """About how many distinct rows each set of columns has."""
    sets = sorted(set(sets), key=sorted)
    if not sets:
        return {}
    hashes = [F.xxhash64(*[F.col(f"c{i}") for i in sorted(s)]) for s in sets]
    found = LF.long_form(coded, hashes, value_name="h").groupBy("pos").agg(F.approx_count_distinct("h", ERROR).alias("n"))
    return {sets[r.pos]: r.n for r in found.collect()}


def _contradicted(table: DataFrame, asked: dict[frozenset[int], list[int]], numbers: Sequence[int], one_in: int) -> DataFrame:
    """``(number, denied)``: for the sets of ``asked`` with these numbers, the columns asked
    about that differ within one of the set's groups. One in ``one_in`` groups is compared."""
    sets, rows, number, shared = list(asked), table, F.lit(numbers[0]), []
    if one_in > 1:
        hashes = [F.xxhash64(*[F.col(f"c{i}") for i in sorted(sets[k])]) for k in numbers]
        looked_at = [F.when(F.pmod(h, F.lit(one_in)) == 0, F.lit(k)) for k, h in zip(numbers, hashes, strict=True)]
        rows = table.withColumn("number", F.explode(F.array_compact(F.array(*looked_at))))
        number, shared = F.col("number"), ["number"]
    by = {i: [k for k in numbers if i in sets[k]] for i in sorted({i for k in numbers for i in sets[k]})}
    others = {i: [k for k in numbers if i in asked[sets[k]]] for i in sorted({i for k in numbers for i in asked[sets[k]]})}
    keys = [F.when(number.isin(ks), F.col(f"v{i}")).alias(f"k{i}") for i, ks in by.items()]
    codes = [F.when(number.isin(ks), F.col(f"c{i}")).alias(f"c{i}") for i, ks in others.items()]
    groups = rows.select(*shared, *keys, *codes).groupBy(*shared, *[f"k{i}" for i in by])
    agree = groups.agg(*[(F.min(f"c{i}") == F.max(f"c{i}")).alias(f"c{i}") for i in others])
    denied = F.array(*[F.when(~F.bool_and(f"c{i}"), F.lit(i)) for i in others])
    return agree.groupBy(number.alias("number")).agg(F.array_compact(denied).alias("denied"))


def _determined(table: DataFrame, asked: dict[frozenset[int], list[int]], one_in: int = 1) -> set[tuple[frozenset[int], int]]:
    """Of the columns asked about, those that a set determines in one of ``one_in`` groups,
    all rows of which are compared; in every group by default. Half as many sets share a scan:
    their rows have room for the keys of all, and still take less than the whole table's."""
    sets, together = list(asked), max(1, one_in // 2)
    found = {(s, i) for s, others in asked.items() for i in others}
    shared = [range(len(sets))[k : k + together] for k in range(0, len(sets), together)]
    for start in range(0, len(shared), TOGETHER):
        parts = [_contradicted(table, asked, numbers, one_in) for numbers in shared[start : start + TOGETHER]]
        found -= {(sets[r.number], i) for r in reduce(DataFrame.union, parts).collect() for i in r.denied}
    return found


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(determinant, column_name)`` for every column that at most two others determine: all
    rows that agree in these agree in it. No smaller part of a determinant suffices; its
    names are joined by '+' in the order of ``columns``. A constant column has determinant ''.
    """
    places = range(len(columns))
    both = [col(c).alias(f"v{i}") for i, c in enumerate(columns)] + [_code(df, c).alias(f"c{i}") for i, c in enumerate(columns)]
    table = stored(df.select(*both))
    ends = table.agg(*[(F.min(f"c{i}") == F.max(f"c{i}")).alias(f"c{i}") for i in places]).first()
    constant = {i for i in places if ends[i] in (True, None)}
    found = {(frozenset(), i) for i in constant}
    varying = [i for i in places if i not in constant]

    def answered(by: frozenset[int], i: int) -> bool:
        return any((frozenset(part), i) in found for part in combinations(by, len(by) - 1))

    def bare(by: frozenset[int]) -> frozenset[int]:
        """Without the columns that another one determines: as many distinct rows as ``by``."""
        return frozenset(i for i in by if not any((frozenset({k}), i) in found for k in by - {i}))

    for size in (1, 2):
        # Of columns that determine each other the first speaks for all.
        alike = {i: [k for k in varying if k == i or {(frozenset({i}), k), (frozenset({k}), i)} <= found] for i in varying}
        firsts = [i for i in varying if alike[i][0] == i]
        sets = [frozenset(s) for s in combinations(firsts, size)]
        # If one column of a set determines another, the set says no more than the first.
        sets = [s for s in sets if not any((s - {i}, i) in found for i in s)]
        asked = {s: [i for i in firsts if i not in s and not answered(s, i)] for s in sets}
        rows = _estimates(table, [*sets, *(bare(s | {i}) for s in sets for i in asked[s])])
        asked = {s: [i for i in others if rows[bare(s | {i})] <= SLACK * rows[s] + 1] for s, others in asked.items()}
        asked = {s: others for s, others in asked.items() if others}
        likely = _determined(table, asked, FIRST)
        asked = {s: [i for i in others if (s, i) in likely] for s, others in asked.items()}
        exact = _determined(table, {s: others for s, others in asked.items() if others})
        found |= {(frozenset(s), k) for by, i in exact for s in product(*[alike[b] for b in by]) for k in alike[i]}
    named = [("+".join(columns[k] for k in sorted(by)), columns[i]) for by, i in sorted(found, key=lambda x: (sorted(x[0]), x[1]))]
    return df.sparkSession.createDataFrame(named, "determinant string, column_name string")
