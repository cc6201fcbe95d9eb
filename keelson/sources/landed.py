"""Landed gzip JSONL objects as rows.

The landing area is described by two tables: the object listing
(``landed_objects``: bucket, key, etag, size, last modified) and the lines
of every object (``landed_lines``: bucket, key, physical line number, text).
The same shapes come out of :func:`keelson.sources.files.read_landed_files`
when reading real gzip objects from a folder.

A *record* is a line of a data file (key ending in ``.jsonl.gz``) that is
not blank once leading and trailing white space is removed.  Blank lines are
skipped but keep their physical numbers, so numbers may have gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.payload import json_object, strip_ws
from keelson.sources.paths import is_data_file, is_long_layout, is_manifest, path_columns

FILE_KEY = ["s3_bucket", "s3_key"]
LINE_KEY = ["s3_bucket", "s3_key", "line_no"]


def data_objects(objects: DataFrame) -> DataFrame:
    """One row per listed data file (copies of a listing row collapse)."""
    return (
        objects.filter(is_data_file(F.col("s3_key")))
        .select("s3_bucket", "s3_key", "e_tag", "size_bytes", "last_modified")
        .dropDuplicates(FILE_KEY)
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of data files, one row per (bucket, key, line).

    The lines are hash-partitioned by (bucket, key, line) first, so that the
    de-duplication (copies of a line are whole-row copies) needs no second
    shuffle and its sort runs on every partition, and one hot bucket or one
    very large file still spreads over all of them.  The payload stays out
    of the grouping key on purpose: filters on the parsed payload then run
    after the shuffle instead of being pushed into the scan tasks.
    """
    return (
        lines.filter(is_data_file(F.col("s3_key")))
        .select("s3_bucket", "s3_key", "line_no", strip_ws(F.col("line")).alias("payload"))
        .filter(F.col("payload") != "")
        .repartition(*LINE_KEY)
        .dropDuplicates(LINE_KEY)
    )


def scan_jsonl_gz(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per record of every listed data file, with its stripped payload."""
    files = data_objects(objects).select("s3_bucket", "s3_key", "last_modified")
    return _data_lines(lines).join(files, FILE_KEY, "inner")


def with_lineage(records: DataFrame) -> DataFrame:
    """Add brand_key, source_entity, batch_id and run_type from the key.

    Records of keys that match no layout are dropped here; use
    :func:`keelson.sources.paths.landing_path_metadata` to report them.
    """
    cols = path_columns(F.col("s3_key"))
    return (
        records.withColumns(
            {
                "brand_key": cols["brand_key"],
                "source_entity": cols["source_entity"],
                "batch_id": cols["batch_id"],
                "key_run_type": cols["run_type"],
                "_matched": cols["matched"],
            }
        )
        .filter("_matched")
        .drop("_matched")
    )


def lineage_files(objects: DataFrame) -> DataFrame:
    """Listed data files whose key has lineage, with that lineage.

    Keys are parsed once per file here rather than once per line.
    """
    return with_lineage(data_objects(objects)).select(
        "s3_bucket", "s3_key", "last_modified", "brand_key", "source_entity", "batch_id", "key_run_type"
    )


def records_with_lineage(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Records of data files whose key has lineage, with that lineage.

    The listing goes to the lines: a listing too long for Spark to send it by
    itself would have all text dealt out and sorted once more.
    """
    return _data_lines(lines).join(F.broadcast(lineage_files(objects)), FILE_KEY, "inner")


def parsed(records: DataFrame) -> DataFrame:
    """Records with ``doc``, the payload as a VARIANT object; NULL unless it is exactly one JSON object."""
    return records.withColumn("doc", json_object(F.col("payload"))).withColumn("is_json", F.col("doc").isNotNull())


RAW_COLUMNS = ["s3_bucket", "s3_key", "line_no", "brand_key", "source_entity", "batch_id", "payload", "is_json"]


def raw_events(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Raw events: one row per record of a data file whose key has lineage."""
    return parsed(records_with_lineage(lines, objects)).select(*RAW_COLUMNS)


def file_registry(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per data file with lineage, etag, size and its record count.

    An empty object has no lines and is still registered, with 0 records.
    """
    files = data_objects(objects)
    cols = path_columns(F.col("s3_key"))
    files = files.withColumns(
        {"brand_key": cols["brand_key"], "source_entity": cols["source_entity"], "batch_id": cols["batch_id"], "_m": cols["matched"]}
    ).filter("_m")
    counts = scan_jsonl_gz(lines, objects).groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("line_count"))
    return files.join(counts, FILE_KEY, "left").select(
        "s3_bucket",
        "s3_key",
        "brand_key",
        "source_entity",
        "batch_id",
        "e_tag",
        F.col("size_bytes").alias("object_size_bytes"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("int").alias("line_count"),
        F.lit("loaded").alias("load_status"),
    )


def append_new_lines(existing: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Rows of candidates whose (bucket, key, line) is not stored yet.

    An existing (file, line) always wins, even if its payload changed, so
    appending the result and running again appends nothing.
    """
    if existing is None:
        return candidates
    return candidates.join(existing.select(*LINE_KEY), LINE_KEY, "left_anti")


def unmatched_keys(objects: DataFrame) -> DataFrame:
    """Data files whose key matches no landing layout."""
    cols = path_columns(F.col("s3_key"))
    return (
        data_objects(objects)
        .filter(~cols["matched"])
        .select("s3_bucket", "s3_key", F.lit("key_matches_no_layout").alias("error"))
    )


def manifest_contents(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Each landed manifest's text: its lines joined by LF in line order.

    A manifest is small (one JSON object), so gathering its lines in one
    group is bounded.
    """
    listed = objects.filter(is_manifest(F.col("s3_key"))).select(*FILE_KEY).dropDuplicates(FILE_KEY)
    m = lines.filter(is_manifest(F.col("s3_key"))).dropDuplicates(LINE_KEY).join(listed, FILE_KEY, "left_semi")
    grouped = m.groupBy(*FILE_KEY).agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"))
    return grouped.select(*FILE_KEY, F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("content"))


def manifest_verify(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Landed manifests against the long-layout data files of their batch."""
    from keelson.functions import payload as P

    manifests = manifest_contents(lines, objects).withColumn("_doc", P.json_object(F.col("content")))
    cols = path_columns(F.col("s3_key"))
    manifests = manifests.select(
        F.coalesce(P.text(F.col("_doc"), "$.internal_batch_id"), cols["batch_id"]).alias("batch_id"),
        P.text(F.col("_doc"), "$.record_count").try_cast("long").alias("manifest_count"),
        F.try_variant_get(F.col("_doc"), "$.is_complete_snapshot", "boolean").alias("_complete"),
        F.try_variant_get(F.col("_doc"), "$.pagination_complete", "boolean").alias("_paged"),
    ).filter(F.col("batch_id").isNotNull())
    manifests = manifests.groupBy("batch_id").agg(
        F.max("manifest_count").alias("manifest_count"),
        F.bool_or("_complete").alias("_complete"),
        F.bool_and("_paged").alias("_paged"),
        F.max(F.lit(True)).alias("_has_manifest"),
    )
    files = data_objects(objects).filter(is_long_layout(F.col("s3_key")))
    files = files.withColumns({"batch_id": cols["batch_id"], "_m": cols["matched"]}).filter("_m")
    counts = scan_jsonl_gz(lines, objects).groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = (
        files.join(counts, FILE_KEY, "left")
        .groupBy("batch_id")
        .agg(F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("landed_count"), F.max(F.lit(True)).alias("_has_data"))
    )
    both = manifests.join(per_batch, "batch_id", "full")
    status = (
        F.when(F.col("_has_manifest").isNull(), F.lit("missing_manifest"))
        .when(F.col("_has_data").isNull(), F.lit("missing_data"))
        .when(~F.col("manifest_count").eqNullSafe(F.col("landed_count")), F.lit("count_mismatch"))
        .when(F.coalesce(F.col("_complete"), F.lit(False)) & ~F.coalesce(F.col("_paged"), F.lit(True)), F.lit("flag_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "batch_id", "manifest_count", F.coalesce(F.col("landed_count"), F.lit(0)).cast("long").alias("landed_count"), status.alias("status")
    )
