"""Reusable column expressions.

All helpers return ``Column`` objects made of built-in functions, so they stay
inside whole-stage code generation (the few higher-order lambdas run in the
JVM as interpreted expressions, never in Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_INTEGER = r"^[+-]?[0-9]+\z"  # \z: nothing may follow, not even a line end
# Decimal floating-point text as Java's parser reads it, plus NaN.
DECIMAL_OR_NAN = r"^[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
FINITE_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: str | Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, CR, LF, controls)."""
    return F.regexp_replace(col_(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def strict_long(c: str | Column) -> Column:
    """A signed decimal integer with nothing around it, within 64 bits; null otherwise."""
    c = col_(c)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("bigint"))


def decimal_double(c: str | Column, allow_nan: bool = True) -> Column:
    """Decimal floating-point text as a double; null when the text is not one.

    With ``allow_nan`` false, NaN and values that overflow to infinity are rejected.
    """
    c = col_(c)
    if allow_nan:
        return F.when(c.rlike(DECIMAL_OR_NAN), c.try_cast("double"))
    value = c.try_cast("double")
    return F.when(c.rlike(FINITE_DECIMAL) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def fold_case(c: str | Column) -> Column:
    """Lower-case text one code point at a time.

    Spark's ``lower`` follows whole-string rules, which turn a capital sigma at
    the end of a word into a final sigma and expand dotted capital I into two
    code points.  Text containing either letter takes a per-character path;
    everything else takes the plain ``lower``.
    """
    c = col_(c)
    per_char = F.array_join(
        F.transform(
            F.regexp_extract_all(c, F.lit("(?s)."), 0),
            lambda ch: F.when(ch == "Σ", F.lit("σ")).when(ch == "İ", F.lit("i")).otherwise(F.lower(ch)),
        ),
        "",
    )
    return F.when((F.instr(c, "Σ") > 0) | (F.instr(c, "İ") > 0), per_char).otherwise(F.lower(c))


def code_point_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(col_(c))


def java_string_hash(c: str | Column) -> Column:
    """Java's ``String.hashCode``: h = 31 * h + unit over UTF-16 code units, as a signed 32-bit value."""
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(col_(c), "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0),
        lambda u: F.conv(u, 16, 10).cast("bigint"),
    )
    unsigned = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * F.lit(31) + u, F.lit(4294967296)),
    )
    return F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(unsigned)


def epoch_year_month(seconds: str | Column) -> Column:
    """``year * 100 + month`` of epoch seconds read in UTC, independent of the session zone.

    The calendar repeats every 400 years, so any 64-bit time has a month; it is
    null where it does not fit the column.
    """
    time, cycle = col_(seconds).cast("bigint"), 146_097 * 86_400
    within = F.pmod(time, F.lit(cycle))
    cycles = F.floor(time / F.lit(cycle))
    day = F.date_from_unix_date(F.floor(within / F.lit(86_400)).cast("int"))
    return ((F.year(day) + 400 * cycles) * 100 + F.month(day)).try_cast("int")


def zone_year_month(seconds: str | Column, tz: str) -> Column:
    """``year * 100 + month`` of epoch seconds read in time zone ``tz``."""
    local = F.from_utc_timestamp(F.timestamp_seconds(col_(seconds)), tz)
    return (F.year(local) * 100 + F.month(local)).cast("int")


def java_double_text(c: str | Column) -> Column:
    """A double as Java prints it ('4.0', '1.0E-4', '1.0E7', 'NaN').

    Spark formats doubles with Java's rules when casting to string.
    """
    return col_(c).cast("string")


def as_double_array(c: str | Column) -> Column:
    return col_(c).cast("array<double>")


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays, summed in double precision."""
    products = F.zip_with(as_double_array(a), as_double_array(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def has_nan(c: str | Column) -> Column:
    return F.exists(as_double_array(c), lambda x: F.isnan(x))


def all_zero(c: str | Column) -> Column:
    return F.forall(as_double_array(c), lambda x: x == F.lit(0.0))
