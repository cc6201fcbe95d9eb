"""Jobs over the landing area: scans, lineage, registry, raw load and queue events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.fingerprint import fingerprint_columns
from keelson.plans.context import Context
from keelson.session import append_table, work_dir
from keelson.sources import files, landed, paths, queue
from keelson.sources.raw_store import RawStore


def scan_jsonl_gz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line of every landed data file, with its physical number."""
    ctx = Context(spark, tables_dir)
    return landed.scan_jsonl_gz(ctx.landed_lines, ctx.landed_objects).select("s3_bucket", "s3_key", "line_no", "payload")


def landing_path_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand, entity, run type and batch id parsed from every landed key."""
    return paths.landing_path_metadata(Context(spark, tables_dir).landed_objects)


def object_events_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object-created record of every queue delivery."""
    events = queue.object_events_flatten(Context(spark, tables_dir).queue_deliveries)
    return events.select(*queue.EVENT_COLUMNS)


def file_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry row per landed data file with lineage, etag, size and record count."""
    ctx = Context(spark, tables_dir)
    return landed.file_registry(ctx.landed_lines, ctx.landed_objects)


def payload_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical JSON and MD5 of every record, insensitive to key order and spacing."""
    ctx = Context(spark, tables_dir)
    records = landed.scan_jsonl_gz(ctx.landed_lines, ctx.landed_objects)
    out = records.withColumn("canonical", fingerprint_columns(F.col("payload"))["canonical"])
    return out.select(
        "s3_bucket",
        "s3_key",
        "line_no",
        "canonical",
        F.md5(F.encode(F.col("canonical"), "UTF-8")).alias("payload_hash"),
        F.col("canonical").isNull().alias("parse_error"),
    )


def raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed data file into a fresh raw store; return the stored events."""
    ctx = Context(spark, tables_dir)
    store = RawStore(spark, work_dir(spark, "raw-store"))
    store.load(ctx.landed_lines, ctx.landed_objects)
    return store.events().select(*landed.RAW_COLUMNS)


def arrival_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival per landed object, with message and delivery counts."""
    return queue.arrival_log(queue.object_events_flatten(Context(spark, tables_dir).queue_deliveries))


def dead_letter(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set objects aside after five failed deliveries; returns done, retry or dead per notified object."""
    states = queue.dead_letter(queue.object_events_flatten(Context(spark, tables_dir).queue_deliveries))
    path = f"{out_dir or work_dir(spark, 'dead-letters')}/dead_letters"
    append_table(states.filter("state = 'dead'"), path, landed.FILE_KEY)
    return states


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: deliveries, distinct messages, redeliveries and repeated object events."""
    deliveries = Context(spark, tables_dir).queue_deliveries
    return queue.duplicate_delivery_report(deliveries, queue.object_events_flatten(deliveries))


def landing_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each batch's records as gzip JSONL under the layout directories.

    Returns one row per written batch with the records read back from it.
    """
    ctx = Context(spark, tables_dir)
    root = out_dir or work_dir(spark, "landing")
    rows = files.landing_rows(ctx.records, ctx.batch_runs)
    files.write_landing(rows, root)
    counts = files.written_batch_counts(spark, root)
    ledger = ctx.batch_runs.select("batch_id", "brand_key", "source_entity")
    return counts.join(ledger, "batch_id", "inner").select("batch_id", "brand_key", "source_entity", F.col("record_count").cast("long"))


def manifest_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write one manifest per landed batch beside its data files."""
    ctx = Context(spark, tables_dir)
    root = out_dir or work_dir(spark, "landing")
    rows = files.landing_rows(ctx.records, ctx.batch_runs)
    sums = files.write_landing(rows, root)
    counts = landed.scan_jsonl_gz(ctx.landed_lines, ctx.landed_objects)
    counts = landed.with_lineage(counts).groupBy("batch_id").agg(F.count(F.lit(1)).alias("record_count"))
    listed = paths.with_path_columns(landed.data_objects(ctx.landed_objects)).filter("matched")
    first = listed.groupBy("batch_id").agg(F.min("s3_key").alias("_first_key"))
    first = first.withColumn("file_name", F.regexp_extract(F.col("_first_key"), r"([^/]+)$", 1)).drop("_first_key")
    counts = first.join(counts, "batch_id", "left").fillna(0, ["record_count"])
    manifests = files.manifests_of(ctx.batch_runs, counts, sums)
    files.write_manifests(manifests)
    return manifests.drop("source_system", "folder")


def manifest_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed manifests compared with the data files of their batch."""
    ctx = Context(spark, tables_dir)
    return landed.manifest_verify(ctx.landed_lines, ctx.landed_objects)
