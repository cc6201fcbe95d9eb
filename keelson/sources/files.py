"""Writing and reading landing files with Spark's file sources.

Data files are gzip text, one compact JSON object per line, under the long
landing layout::

    source_system=S/brand=B/entity=E/run_type=R/date_field=F/
      window_from=yyyyMMdd'T'HHmmss+0800/window_to=.../batch_id=I/part-*.jsonl.gz

Spark's text writer commits files named ``part-*.txt.gz``; a second step gives
each finished file its landing name and hashes it.  ``manifest.json`` (one JSON
object) is written beside each batch's data files.  Gzip is not splittable, so
large batches are written as several files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keelson.functions.payload import strip_ws
from keelson.session import local_path, materialize
from keelson.sources.paths import DATA_FILE_SUFFIX, KEY_LAYOUT

#: Records that one data file holds at most.
RECORDS_PER_FILE = 1_000_000
UNFINISHED_SUFFIX = ".txt.gz"
FINISHED = "path string, checksum_sha256 string"
LAYOUT_COLUMNS = ["source_system", "brand", "entity", "run_type", "date_field", "window_from", "window_to", "batch_id"]
LANDING_OFFSET = "+08:00"


def window_label(ts) -> F.Column:
    """A window bound in +08:00 as yyyyMMdd'T'HHmmss+0800."""
    local = F.from_utc_timestamp(ts, LANDING_OFFSET)
    return F.concat(F.date_format(local, "yyyyMMdd'T'HHmmss"), F.lit("+0800"))


def landing_rows(records: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Records that parse as JSON objects, with the directory values of their batch.

    Batches lacking a window or a ledger row are not written.
    """
    ledger = batch_runs.filter(F.col("requested_from").isNotNull() & F.col("requested_to").isNotNull()).select(
        "batch_id",
        F.col("source_system"),
        F.col("brand_key").alias("brand"),
        F.col("source_entity").alias("entity"),
        F.col("run_type"),
        F.coalesce(F.col("date_field"), F.lit("createdDate")).alias("date_field"),
        window_label(F.col("requested_from")).alias("window_from"),
        window_label(F.col("requested_to")).alias("window_to"),
    )
    return records.filter(F.col("is_json")).select("batch_id", "s3_key", "line_no", "payload").join(ledger, "batch_id", "inner")


#: A JSON string, which is kept, or white space around it.
_STRING_OR_SPACE = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")|[ \t\r\n]+')


@F.pandas_udf(StringType())
def compact_json(payloads: pd.Series) -> pd.Series:
    """JSON text without white space between its parts; digits and strings stay as written."""
    return payloads.map(lambda text: _STRING_OR_SPACE.sub(r"\1", text))


def write_landing(rows: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Write each batch's records as compact gzip JSON Lines under its layout directories.

    Returns the files written, named and hashed (see :func:`finish_files`).
    """
    parts = F.ceil(F.count(F.lit(1)) / records_per_file).alias("parts")
    dealt = rows.join(rows.groupBy("batch_id").agg(parts), "batch_id")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("s3_key", "line_no"), F.col("parts")))
    (
        dealt.repartition("batch_id", "part")
        .sortWithinPartitions(*LAYOUT_COLUMNS, "s3_key", "line_no")
        .select(*LAYOUT_COLUMNS, compact_json(F.col("payload")).alias("value"))
        .write.mode("append")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy(*LAYOUT_COLUMNS)
        .text(root)
    )
    return finish_files(rows.sparkSession, root)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    local = local_path(path)
    if local is not None:
        return fs.LocalFileSystem(), local
    scheme, _, rest = path.partition("://")
    authority, _, inner = rest.partition("/")
    store, base = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return store, f"{base.rstrip('/')}/{inner}"


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name and hash files; a task tried again finds some of them named already."""
    for batch in batches:
        rows = []
        for path in batch["path"]:
            named = path.removesuffix(UNFINISHED_SUFFIX) + DATA_FILE_SUFFIX
            store, source = _store(path)
            target = _store(named)[1]
            if store.get_file_info(source).type != fs.FileType.NotFound:
                store.move(source, target)
            digest = hashlib.sha256()
            with store.open_input_stream(target, compression=None) as stored:
                while chunk := stored.read(1 << 20):
                    digest.update(chunk)
            rows.append((named, digest.hexdigest()))
        yield pd.DataFrame(rows, columns=["path", "checksum_sha256"])


def finish_files(spark: SparkSession, root: str) -> DataFrame:
    """Give newly written data files their landing name and hash their stored bytes in chunks.

    Returns path, checksum_sha256, batch_id and file_name of each.  Files
    finished before are left alone.
    """
    new = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{UNFINISHED_SUFFIX}")
        .load(root)
        .select("path")
    )
    finished = materialize(new.repartition("path").mapInPandas(_finish, FINISHED), "finished-files")
    return finished.withColumns(
        {"batch_id": _path_batch(F.col("path")), "file_name": F.regexp_extract(F.col("path"), r"([^/]+)$", 1)}
    )


def _path_batch(path_col: F.Column) -> F.Column:
    return F.regexp_extract(path_col, KEY_LAYOUT, 5)


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every gzip file under root, with physical line numbers.

    Files are read whole (one task per file, as gzip cannot be split);
    ``posexplode`` numbers lines from 1, and only LF ends a line, so a
    stray CR stays inside its line.
    """
    files = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .text(root)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    lines = files.select("path", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    # A final newline ends the last line; it does not start an empty one.
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def written_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank lines read back per batch directory."""
    lines = read_landed_files(spark, root)
    return (
        lines.filter(strip_ws(F.col("line")) != "")
        .groupBy(_path_batch(F.col("path")).alias("batch_id"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def manifests_of(batch_runs: DataFrame, landed_files: DataFrame, checksums: DataFrame) -> DataFrame:
    """One manifest per batch with data files: window, counts, flags, first file.

    ``landed_files`` holds (batch_id, record_count, file_name) of the landed
    data files; ``checksums`` the path and SHA-256 of each written file.
    ``folder`` is where the batch's files stand, null if it has none.
    """
    first = checksums.groupBy("batch_id").agg(F.min(F.struct("path", "checksum_sha256")).alias("_f"))
    b = batch_runs.join(landed_files, "batch_id", "inner").join(first, "batch_id", "left")
    return b.select(
        "batch_id",
        "brand_key",
        "source_entity",
        "run_type",
        "date_field",
        F.col("requested_from").alias("window_from"),
        F.col("requested_to").alias("window_to"),
        F.col("record_count").cast("long").alias("record_count"),
        (F.col("status") != "failed").alias("api_success"),
        "pagination_complete",
        (F.col("is_complete_snapshot") & F.col("pagination_complete")).alias("is_complete_snapshot"),
        "file_name",
        F.col("_f.checksum_sha256").alias("checksum_sha256"),
        F.col("source_system"),
        F.regexp_extract(F.col("_f.path"), r"^(.*)/[^/]+$", 1).alias("folder"),
    )


def _write_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, text in zip(batch["path"], batch["text"]):
            store, target = _store(path)
            with store.open_output_stream(target, compression=None) as out:
                out.write(text.encode("utf-8"))
        yield batch[["path"]]


def write_manifests(manifests: DataFrame) -> int:
    """Write each manifest as ``manifest.json`` beside its batch's data files and return their number.

    A batch without a written data file has no folder and gets none.  Writing a
    manifest again replaces it.
    """

    def landing_time(name: str) -> F.Column:
        return F.date_format(F.from_utc_timestamp(name, LANDING_OFFSET), "yyyy-MM-dd'T'HH:mm:ss'+08:00'").alias(name)

    text = F.to_json(
        F.struct(
            "source_system",
            "brand_key",
            "source_entity",
            "run_type",
            "date_field",
            landing_time("window_from"),
            landing_time("window_to"),
            "record_count",
            "api_success",
            "pagination_complete",
            "is_complete_snapshot",
            F.col("batch_id").alias("internal_batch_id"),
            "file_name",
            "checksum_sha256",
        )
    )
    beside = manifests.filter("folder <> ''").select(F.concat("folder", F.lit("/manifest.json")).alias("path"), text.alias("text"))
    return beside.mapInPandas(_write_texts, "path string").count()
