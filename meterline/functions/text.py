"""Strict text-to-integer conversion for hand-written CSV cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_SPACE = " \t\r\n\f\u000b"


def parse_int(text: Column) -> Column:
    """Trim white space and convert an optional sign and digits to INT.

    Anything else (`n/a`, `23.0`, `19x8`, empty text, null) and values outside the INT
    range become null, never 0 and never an error, even with ANSI mode on.
    """
    trimmed = F.trim(text, F.lit(_SPACE))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))
