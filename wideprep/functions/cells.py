"""Column expressions for per-cell tests and for rendering values as text.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so the work stays inside the JVM and inside whole-stage codegen.
No expression here depends on ANSI mode being on or off: predicates are chosen
by the column's type, and text is only parsed with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type families, decided from the schema on the driver.
INTEGRAL = "integral"
FRACTIONAL = "fractional"
DECIMAL = "decimal"
BOOLEAN = "boolean"
STRING = "string"
TIMESTAMP = "timestamp"
DATE = "date"
OTHER = "other"

NUMERIC_FAMILIES = (INTEGRAL, FRACTIONAL, DECIMAL)

# Text that trims to a decimal number equal to zero: '0', '-0', ' 0.00 ',
# '.0', '0e5'. Matching it is cheaper than parsing every text cell, and an
# anchored pattern rejects long free text at its first character.
ZERO_TEXT = r"^\s*[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?\s*$"


def family(data_type: T.DataType) -> str:
    """The family of a Spark type: how it is compared, counted and printed."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGRAL
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return FRACTIONAL
    if isinstance(data_type, T.DecimalType):
        return DECIMAL
    if isinstance(data_type, T.BooleanType):
        return BOOLEAN
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP
    if isinstance(data_type, T.DateType):
        return DATE
    return OTHER


def is_feature_type(data_type: T.DataType) -> bool:
    """Numeric and boolean columns can become vector slots."""
    return family(data_type) in NUMERIC_FAMILIES + (BOOLEAN,)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, colons and spaces are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column by its exact stored name, whatever characters it holds."""
    return F.col(quote(name))


def normalized_double(c: Column) -> Column:
    """The value as a double with -0.0 folded into 0.0; NaN stays NaN."""
    d = c.cast("double")
    return F.when(d == 0.0, F.lit(0.0)).otherwise(d)


def as_double(c: Column, data_type: T.DataType) -> Column:
    """Numeric value of a cell as a double: booleans as 0/1, else a cast."""
    fam = family(data_type)
    if fam == BOOLEAN:
        return c.cast("double")
    if fam in NUMERIC_FAMILIES:
        return normalized_double(c)
    return F.lit(None).cast("double")


def known_number(name: str, data_type: T.DataType) -> str:
    """SQL of a column's numeric value as a double; null for NaN and for other types."""
    if not is_feature_type(data_type):
        return "CAST(NULL AS double)"
    return f"nullif(CAST({quote(name)} AS double), double('NaN'))"


def is_zero(c: Column, data_type: T.DataType) -> Column:
    """True for numeric 0 or -0.0, ``false``, or text trimming to a number equal
    to 0; never null. Temporal and nested cells are never zero."""
    fam = family(data_type)
    if fam in NUMERIC_FAMILIES:
        test = c == 0
    elif fam == BOOLEAN:
        test = ~c
    elif fam == STRING:
        test = c.rlike(ZERO_TEXT)
    else:
        return F.lit(False)
    return F.coalesce(test, F.lit(False))


def _chunks(terms: Sequence[Column], size: int = 32) -> list[Column]:
    return [F.array(*terms[i : i + size]) for i in range(0, len(terms), size)]


def any_true(tests: Sequence[Column]) -> Column:
    """True when a test is true; never null. One flat predicate however many tests
    there are, so expressions don't nest with the width of a table."""
    found = [F.coalesce(F.exists(chunk, lambda x: x), F.lit(False)) for chunk in _chunks(tests)]
    return F.array_contains(F.array(*found), True) if found else F.lit(False)


def total(terms: Sequence[Column]) -> Column:
    """The sum of non-null whole numbers, flat like :func:`any_true`."""
    zero = F.lit(0).cast("long")
    sums = [F.aggregate(chunk, zero, lambda a, x: a + x) for chunk in _chunks(terms)]
    return F.aggregate(F.array(*sums), zero, lambda a, x: a + x) if sums else zero


def invalid_number(c: Column) -> Column:
    """True for null and NaN."""
    return c.isNull() | F.isnan(c.cast("double"))


def number_text(x: Column) -> Column:
    """A double as text: shortest round-trip digits, plain notation from 1e7 up
    to 1e21, and no literal trailing '.0' (so 100.0 is '100', never '1')."""
    s = x.cast("string")
    big = (~F.isnan(x)) & (F.abs(x) >= 1e7) & (F.abs(x) < 1e21) & s.contains("E")
    plain = F.regexp_replace(
        F.regexp_replace(s.cast("decimal(38,10)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return F.when(big, plain).otherwise(F.regexp_replace(s, r"\.0$", ""))


def decimal_text(s: Column) -> Column:
    """The text of a decimal without zeros at the end of its fraction."""
    return F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)


def utc_text(micros: Column) -> Column:
    """Microseconds since 1970 as UTC date and time, in any session time zone."""
    seconds = (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return (F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)).cast("string")


def whole(x: Column) -> Column:
    """True for finite whole numbers; NaN and infinities are not whole."""
    return F.coalesce((x % 1.0) == 0.0, F.lit(False))


def kind(fam: Column, min_value: Column, max_value: Column) -> Column:
    """Column kind from its family and numeric extremes, first match wins:
    B for booleans or extremes 0 and 1, I when both extremes are whole, R for
    any other numeric range (a NaN extreme included), O for everything else,
    including all-null columns."""
    numeric = fam.isin(*NUMERIC_FAMILIES) & min_value.isNotNull()
    return (
        F.when(fam == BOOLEAN, F.lit("B"))
        .when(numeric & (min_value == 0.0) & (max_value == 1.0), F.lit("B"))
        .when(numeric & whole(min_value) & whole(max_value), F.lit("I"))
        .when(numeric, F.lit("R"))
        .otherwise(F.lit("O"))
    )


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the
    session time zone."""
    days = F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def normalized_key(c: Column) -> Column:
    """Text key compared without surrounding white space and case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
