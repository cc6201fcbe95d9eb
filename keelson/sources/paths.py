"""Batch lineage taken from landing object keys.

Two key layouts land side by side::

    raw/source_system=S/brand=B/entity=E/run_type=R/date_field=F/window_from=T1/window_to=T2/batch_id=I/part-0001.jsonl.gz
    raw/brand=B/entity=E/run_type=R/creation_date=D/batch_id=I/part-0001.jsonl.gz

Both carry ``brand=B/entity=E/`` as whole segments followed later by
``batch_id=I/``; that is all a key needs to be usable.  Values are taken as
written: no case change and no URL decoding (``+0800`` stays as it is).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# brand and entity as whole segments, then the last 'batch_id=' followed by '/'.
KEY_LAYOUT = r"(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/"
RUN_TYPE_SEGMENT = r"/run_type=([^/]*)/"
LONG_LAYOUT_MARK = "/date_field="
DATA_FILE_SUFFIX = ".jsonl.gz"
MANIFEST_SUFFIX = "/manifest.json"


def key_matches(key: Column) -> Column:
    return key.rlike(KEY_LAYOUT)


def path_columns(key: Column) -> dict[str, Column]:
    """brand_key, source_entity, run_type, batch_id and matched for a key column."""
    matched = key_matches(key)

    def group(i: int) -> Column:
        return F.when(matched, F.regexp_extract(key, KEY_LAYOUT, i))

    run_type = F.when(matched & key.rlike(RUN_TYPE_SEGMENT), F.regexp_extract(key, RUN_TYPE_SEGMENT, 1))
    return {
        "brand_key": group(2),
        "source_entity": group(3),
        "run_type": run_type,
        "batch_id": group(5),
        "matched": matched,
    }


def is_data_file(key: Column) -> Column:
    return key.endswith(DATA_FILE_SUFFIX)


def is_manifest(key: Column) -> Column:
    return key.endswith(MANIFEST_SUFFIX)


def is_long_layout(key: Column) -> Column:
    return key.contains(LONG_LAYOUT_MARK)


def with_path_columns(df: DataFrame, key: str = "s3_key") -> DataFrame:
    cols = path_columns(F.col(key))
    return df.withColumns(cols)


def landing_path_metadata(objects: DataFrame) -> DataFrame:
    """One row per listed object with the lineage parsed from its key.

    Keys that match no layout keep a row with ``matched`` false, so that
    they can be reported as errors instead of disappearing.
    """
    listing = objects.select("s3_bucket", "s3_key").dropDuplicates(["s3_bucket", "s3_key"])
    cols = path_columns(F.col("s3_key"))
    return listing.select(
        "s3_bucket",
        "s3_key",
        cols["brand_key"].alias("brand_key"),
        cols["source_entity"].alias("source_entity"),
        cols["run_type"].alias("run_type"),
        cols["batch_id"].alias("batch_id"),
        cols["matched"].alias("matched"),
        is_manifest(F.col("s3_key")).alias("is_manifest"),
    )
