"""Business keys of game records.

Two key policies exist and a table keeps one of them:

* the exact key ``(brand, coalesce(platform, ''), external_id)`` used by
  snapshot reconciliation and the upsert, where a NULL external id never
  matches anything;
* the normalised business key: every part made '' when NULL, trimmed of
  spaces, lower-cased and joined with '|'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def business_key(*parts: Column) -> Column:
    """Normalised business key of the given parts, in order."""
    cleaned = [F.lower(F.trim(F.coalesce(p, F.lit("")))) for p in parts]
    return F.concat_ws(KEY_SEPARATOR, *cleaned)


def platform_key(platform: Column) -> Column:
    """Platform as a key part: NULL and '' are the same platform."""
    return F.coalesce(platform, F.lit(""))
