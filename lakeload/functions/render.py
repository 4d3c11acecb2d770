"""Rendering rows as text lines, all on the JVM.

A line is every column in order, joined by ``", "``; NULL is written as
``null``; text is copied as is, without quoting. Doubles are written as the
shortest decimal that reads back to the same value, always in plain notation
with at least one digit after the point; timestamps as
``yyyy-MM-dd HH:mm:ss`` plus the fraction without trailing zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SEP = ", "
NULL_TEXT = "null"

def _sci_parts(x: Column) -> Column:
    """Sign, significant digits and exponent of Java's scientific form (e.g. -1.25E-7)."""
    mantissa = F.substring_index(x, "E", 1)
    digits = F.regexp_replace(F.translate(mantissa, "-.", ""), "0+$", "")
    return F.struct(
        F.when(digits == "", F.lit("0")).otherwise(digits).alias("d"),
        F.substring_index(x, "E", -1).cast("int").alias("e"),
        F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit("")).alias("s"),
    )


def _plain_from_parts(p: Column) -> Column:
    digits, exp = p["d"], p["e"]
    n, point = F.length(digits), exp + 1
    whole = F.when(
        n <= point, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    ).otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return F.concat(p["s"], F.when(exp >= 0, whole).otherwise(small))


def plain_double(c: Column) -> Column:
    """Plain decimal text of a double (no exponent), shortest round-trip digits.

    Java writes values below 1e-3 or from 1e7 up with an exponent; only those
    take the expansion branch, whose parts are bound once through lambdas so
    the expression stays small enough for whole-stage code generation.
    """
    s = c.cast("string")
    expanded = F.element_at(F.transform(F.transform(F.array(s), _sci_parts), _plain_from_parts), 1)
    return F.when(s.contains("E"), expanded).otherwise(s)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of one value as it appears in a line (NULL stays NULL)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double(c)
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def line_column(df: DataFrame, sep: str = LINE_SEP, null: str = NULL_TEXT) -> Column:
    """The line of each row: every column in order, joined by ``sep``."""
    parts = [value_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return F.array_join(F.array(*parts), sep, null)


def render_lines(df: DataFrame, sep: str = LINE_SEP, null: str = NULL_TEXT) -> DataFrame:
    """One string column ``value`` per input row, repeats kept."""
    return df.select(line_column(df, sep, null).alias("value"))


def line_key(value: Column) -> Column:
    """The text before a line's first separator, if it is a bigint."""
    first = F.split(value, LINE_SEP, 2).getItem(0)
    return F.when(first.rlike(r"^-?[0-9]+$"), first.try_cast("bigint"))
