"""Decoding 'x y' point messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.
NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# A point message: exactly two numbers separated by one space, nothing else.
POINT_MESSAGE = rf"^({NUMBER}) ({NUMBER})\z"


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def point_fields(payload: Column) -> tuple[Column, Column, Column]:
    """``(x, y, valid)`` for a binary or string payload; ``valid`` is never
    NULL and is true only for two finite numbers."""
    text = payload.cast("string")
    # A message of the accepted form has exactly one space, between x and y.
    parts = F.split(text, " ", 2)
    x = parts.getItem(0).try_cast("double")
    y = F.get(parts, 1).try_cast("double")
    valid = F.coalesce(text.rlike(POINT_MESSAGE) & _finite(x) & _finite(y), F.lit(False))
    return x, y, valid
