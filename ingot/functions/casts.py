"""Typed casts for spreadsheet text.

Workbook cells arrive as text: integers may read ``3.0``, dates
``2023-05-06 00:00:00``, money ``18.0``.  These casts accept exactly the
spellings a spreadsheet export produces and return NULL for anything else, so a
failed cast can be told apart from a missing value.  All of them are built-in
Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer: optional surrounding blanks, an optional sign, digits and an optional all-zero fraction.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"
# A date: a leading yyyy-MM-dd, optionally followed by a time of day.
DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]*)?)?)?\s*$"


def _part(text: Column, pattern: str) -> Column:
    """What the pattern's group matches, or NULL.  Spark runs the pattern once for each value, as ``nullif`` refers to one result."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def to_integer(text: Column, dtype: str = "int") -> Column:
    """'5', ' +5 ', '5.0' -> 5; '5.5', '5e3', '' -> NULL; out of range -> NULL."""
    return _part(text, INTEGER_TEXT).try_cast(dtype)


def to_date(text: Column) -> Column:
    """'2023-05-06' and '2023-05-06 00:00:00' -> date; '44927', 'not a date', '2023-02-30' -> NULL."""
    return _part(text, DATE_TEXT).try_cast("date")


def to_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """Round half up to the declared scale; NULL beyond the declared precision or when not a number."""
    return text.try_cast(dtype)


def typed(text: Column, dtype: T.DataType) -> Column:
    """Cast spreadsheet text to ``dtype`` with the rules above; strings are kept as sent."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return to_integer(text, dtype.simpleString())
    if isinstance(dtype, T.DateType):
        return to_date(text)
    if isinstance(dtype, T.DecimalType):
        return to_decimal(text, dtype)
    if isinstance(dtype, T.TimestampType):
        return text.try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return text.try_cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return text.try_cast(dtype)
    raise ValueError(f"no spreadsheet cast for type {dtype.simpleString()}")
