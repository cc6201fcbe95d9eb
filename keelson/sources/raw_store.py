"""The raw-event store: landed records as a Parquet table that jobs read instead of the landing area.

The store keeps three tables under one folder: ``raw_events``, partitioned by
brand and entity so that a job on one feed reads that feed only;
``file_registry``, one row per loaded file; and ``load_errors``, the keys that
match no layout.  Each record is parsed once, when its file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.fingerprint import fingerprint_columns
from keelson.session import written
from keelson.sources import landed

EVENTS = (
    "s3_bucket string, s3_key string, line_no int, batch_id string, key_run_type string, last_modified timestamp, "
    "payload string, payload_hash string, doc variant, is_json boolean, brand_key string, source_entity string"
)
REGISTRY = (
    "s3_bucket string, s3_key string, brand_key string, source_entity string, batch_id string, e_tag string, "
    "object_size_bytes long, line_count int, load_status string"
)
FEED = ["brand_key", "source_entity"]


class RawStore:
    """Raw events, registry and load errors under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if written(self.spark, path) else None

    def load(self, lines: DataFrame, objects: DataFrame) -> None:
        """Load the files that are not registered yet; loading the same listing again changes nothing.

        A file is registered after its events are written.  If a load stops in
        between, the next one offers the file again and adds only the lines that
        the store lacks: a stored line is never rewritten.
        """
        registered, stored = self._read("file_registry", REGISTRY), self._read("raw_events", EVENTS)
        files = landed.lineage_files(objects)
        if registered is not None:
            files = files.join(registered.select(*landed.FILE_KEY), landed.FILE_KEY, "left_anti")
            if files.isEmpty():
                return
            objects = objects.join(files.select(*landed.FILE_KEY), landed.FILE_KEY, "left_semi")
            lines = lines.join(files.select(*landed.FILE_KEY), landed.FILE_KEY, "left_semi")
        fresh = landed.append_new_lines(stored, landed.records_with_lineage(lines, objects))
        # Few large files per feed; a feed with very many rows is split.  Only text is dealt out, and parsed where it is written.
        dealt = landed.parsed(fresh.hint("rebalance", *FEED))
        dealt = dealt.withColumn("payload_hash", fingerprint_columns(F.col("payload"))["payload_hash"])
        columns = [field.split()[0] for field in EVENTS.split(", ")]
        dealt.select(*columns).write.mode("append").partitionBy(*FEED).parquet(f"{self.root}/raw_events")

        counts = self.events().groupBy(*landed.FILE_KEY).agg(F.count(F.lit(1)).alias("line_count"))
        sizes = landed.data_objects(objects).select(*landed.FILE_KEY, "e_tag", F.col("size_bytes").alias("object_size_bytes"))
        entries = files.join(sizes, landed.FILE_KEY).join(counts, landed.FILE_KEY, "left").select(
            *landed.FILE_KEY, *FEED, "batch_id", "e_tag", "object_size_bytes",
            F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count"), F.lit("loaded").alias("load_status"),
        )
        landed.unmatched_keys(objects).write.mode("append").parquet(f"{self.root}/load_errors")
        entries.write.mode("append").parquet(f"{self.root}/file_registry")

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENTS).parquet(f"{self.root}/raw_events")

    def registry(self) -> DataFrame:
        return self.spark.read.schema(REGISTRY).parquet(f"{self.root}/file_registry")

    def errors(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/load_errors").distinct()
