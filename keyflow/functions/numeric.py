"""Integer texts and 32-bit wrapping arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2**31
_TWO_32 = 2**32


def int32_text(text: Column) -> Column:
    """The 32-bit integer a text spells, else null.

    The whole text must be an optional ``+`` or ``-`` and ASCII digits, with no
    spaces, and the number must fit in 32-bit signed range: ``"007"`` is 7,
    ``"-0"`` is 0, ``"+5"`` is 5; ``" 2"``, ``"2.0"``, ``""`` and
    ``"2147483648"`` are null, and so is a number followed by a line break.
    """
    # The pattern admits only a sign and ASCII digits (no spaces, points or
    # exponents); the cast then rejects anything outside 32-bit range.
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def wrap_int32(value: Column) -> Column:
    """Reduce a long to 32-bit two's complement, as JVM int arithmetic does."""
    return (F.pmod(value + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")


def wrapped_multiply(a: Column, b: Column) -> Column:
    """a * b for 32-bit ints with wraparound; the long product never overflows."""
    return wrap_int32(a.cast("long") * b.cast("long"))
