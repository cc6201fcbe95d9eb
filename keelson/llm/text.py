"""Native column expressions over whole texts, shared by the corpus operators.

A word is a maximal run of characters other than ASCII white space (tab, line
feed, vertical tab, form feed, carriage return, space).  A null text has no
words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once per row and use it many times in an expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def without_whitespace(text: Column) -> Column:
    return F.translate(text, WHITESPACE, "")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 size of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def unit_interval(*parts: Column) -> Column:
    """A uniform number in [0, 1) made from the hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)
