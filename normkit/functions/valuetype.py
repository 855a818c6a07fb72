"""Value type classes for type inference: int < float < str.

A value is ``int`` when, trimmed, it is an optional sign and digits with single underscores
allowed between digits; ``float`` when it is a decimal number with optional fraction and exponent
(underscores between digits allowed) or nan/inf/infinity in any case; ``str`` otherwise. The
widest class of a set of values is its type, and an empty set is ``int``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from normkit.functions.text import WS, strip_ws

INT_CODE, FLOAT_CODE, STR_CODE = 0, 1, 2
TYPE_NAMES = ["int", "float", "str"]

_DIGITS = r"\d+(?:_\d+)*"
# White space is part of the patterns, and each starts with a single "^": a long text that is no number
# is then given up at its first character instead of being trimmed and searched from end to end.
INT_PATTERN = rf"^{WS}*[+-]?{_DIGITS}{WS}*$"
FLOAT_PATTERN = (
    rf"^{WS}*[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    rf"|(?i:nan|inf|infinity)){WS}*$"
)


def type_code(col: Column) -> Column:
    """0 for int, 1 for float, 2 for str; null for a null value."""
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(col.rlike(INT_PATTERN), F.lit(INT_CODE))
        .when(col.rlike(FLOAT_PATTERN), F.lit(FLOAT_CODE))
        .otherwise(F.lit(STR_CODE))
    )


def type_name(code: Column) -> Column:
    """Name of the widest class; an empty set (null code) is ``int``."""
    c = F.coalesce(code, F.lit(INT_CODE))
    return F.element_at(F.array(*[F.lit(n) for n in TYPE_NAMES]), c + 1)


def as_long(col: Column) -> Column:
    """Cast an int-class text to a 64-bit integer: trimmed, underscores removed."""
    return _try_cast(col, "bigint")


def as_double(col: Column) -> Column:
    """Cast an int- or float-class text to a double: trimmed, underscores removed."""
    return _try_cast(col, "double")


def _try_cast(col: Column, to: str) -> Column:
    # Plain numbers, nearly all, cast as they are; only the others are cleaned first.
    return F.coalesce(col.try_cast(to), F.regexp_replace(strip_ws(col), "_", "").try_cast(to))
