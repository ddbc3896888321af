"""Column expressions for defensive text handling.

Every function here takes and returns `Column`s built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written with an optional sign and digits only, no spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number: digits with an optional fraction and exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, or text that is empty after trimming, '-' or 'null' in any case."""
    t = F.trim(col_of(c))
    return col_of(c).isNull() | t.isin("", "-") | ((F.length(t) == 4) & (F.lower(t) == "null"))  # lower() is slow on long text


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def strict_int(c: Column | str) -> Column:
    """Text read as a 32-bit integer; null unless it is a plain signed integer that fits."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def strict_double(c: Column | str) -> Column:
    """Text read as a double; null unless it is a plain decimal number."""
    c = col_of(c)
    return F.when(F.trim(c).rlike(NUMBER_TEXT), F.trim(c).try_cast("double"))


def round_half_up_int(x: Column) -> Column:
    """Round a double half up, as floor(x + 0.5): 2.5 -> 3, -2.5 -> -2."""
    return F.floor(x + F.lit(0.5)).try_cast("int")


def field(arr: Column, i: int) -> Column:
    """1-based array element, null when out of range (never throws)."""
    return F.get(arr, i - 1)


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to `digits` decimals from the exact ratio; null when den is 0.

    Both sides are integers carried as decimal(20,0), whose quotient keeps 18 decimals,
    so a mean of 3.25 rounds to 3.3 and 1.005 to 1.01.
    """
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(q, digits).cast("double")
