"""Canonical JSON text and MD5 fingerprint of a payload.

The canonical form sorts object keys by code point at every depth, writes no
white space between tokens, escapes non-ASCII characters as lower-case
``\\uXXXX`` and prints numbers the way Python's ``json`` module does: integers
as written, other numbers as the shortest text that round-trips the double.
That number format has no Spark built-in, so the re-serialisation runs in an
Arrow-batched pandas UDF; the hash itself is Spark's ``md5``.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _reject_constant(name: str):
    raise ValueError(f"not a JSON number: {name}")


def canonical_text(text: str | None) -> str | None:
    """Canonical JSON of text holding exactly one JSON object, else None."""
    if text is None:
        return None
    # Integers may have any number of digits.
    sys.set_int_max_str_digits(0)
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=True)


@pandas_udf(StringType())
def canonical_json(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_text)


def fingerprint_columns(payload: Column) -> dict[str, Column]:
    """canonical, payload_hash and parse_error columns for a payload column."""
    canonical = canonical_json(payload)
    return {
        "canonical": canonical,
        "payload_hash": F.md5(F.encode(canonical, "UTF-8")),
        "parse_error": canonical.isNull(),
    }
