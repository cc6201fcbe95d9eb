"""Streams over landed files.

Landed objects live under ``<root>/<bucket>/<key>``.  The file stream source
lists new files, hands them out oldest first and records every consumed file in
its checkpoint.  Landed files are small and many, and each micro-batch has fixed
costs, so a micro-batch is bounded by stored bytes unless a number of files is
asked for.  A file log
beside the output says of each file whether its records are stored, so a file
offered again is skipped and one that could not be read is tried again once it
has been replaced.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.payload import json_object, strip_ws
from keelson.session import settings
from keelson.sources import landed
from keelson.sources.paths import path_columns
from keelson.streaming.runner import read_sink, run_to_end, write_epoch

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
LINEAGE = ["brand_key", "source_entity", "batch_id"]
OF_FILE = [*landed.FILE_KEY, "modified", *LINEAGE]
LINES = (
    "s3_bucket string, s3_key string, modified long, brand_key string, source_entity string, batch_id string, "
    "line_no int, line string, error string"
)
FILE_LOG = "s3_bucket string, s3_key string, last_modified timestamp, error string"
RAW_EVENTS = (
    "s3_bucket string, s3_key string, line_no int, brand_key string, source_entity string, batch_id string, payload string, is_json boolean"
)
NO_LAYOUT = "key_matches_no_layout"
#: Bytes of text that a task gathers before it hands lines on.
LINES_TOGETHER = 8_000_000
#: Stored bytes of a micro-batch; their text is about ten times as long.
STORED_TOGETHER = 128 * 1024 * 1024
#: Landed files are small and many.  By default Spark lists them with a task for each and reads few of them in a task,
#: and every task reports to the driver.
SMALL_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.files.maxPartitionBytes": "8m",
}
#: Replaced files that are read again at once.
REPLACED_TOGETHER = 64


def landed_file_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed data files as a stream of stored bytes."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", STORED_TOGETHER)
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.jsonl.gz")
        .option(*limit)
        .load(root)
    )


def object_of_path(path: F.Column, root_name: str) -> dict[str, F.Column]:
    """(bucket, key) of a file stored as <root>/<bucket>/<key>, from its plain path."""
    rel = F.substring_index(path, f"/{root_name}/", -1)
    return {
        "s3_bucket": F.substring_index(rel, "/", 1),
        "s3_key": F.regexp_extract(rel, r"^[^/]*/(.*)$", 1),
    }


def _unpacked(content: bytes) -> tuple[str | None, bytes | None]:
    """Why a stored file cannot be unpacked to its end, and its text unless that is long."""
    try:
        with gzip.open(io.BytesIO(content)) as text:
            start, more = text.read(LINES_TOGETHER), False
            while text.read(LINES_TOGETHER):
                more = True
    except (OSError, EOFError, zlib.error) as problem:
        return f"unreadable: {problem}", None
    return None, None if more else start


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered lines of gzip files; each file ends with a row 0 that names its error, and then has no other row."""
    for batch in batches:
        for row in range(batch.num_rows):
            file = {name: batch.column(name)[row] for name in OF_FILE}

            def together(numbers, lines, error=None, file=file):
                columns = {name: pa.repeat(value, len(numbers)) for name, value in file.items()}
                columns |= {"line_no": pa.array(numbers, pa.int32()), "line": pa.array(lines, pa.string())}
                return pa.RecordBatch.from_pydict(columns | {"error": pa.array([error] * len(numbers), pa.string())})

            content = batch.column("content")[row].as_py()
            error, whole = _unpacked(content)
            if error is None:
                numbers, lines, size = [], [], 0
                with io.BytesIO(whole) if whole is not None else gzip.open(io.BytesIO(content)) as text:
                    for number, line in enumerate(text, 1):
                        numbers.append(number)
                        lines.append(line.decode("utf-8", "replace"))
                        size += len(line)
                        if size > LINES_TOGETHER:
                            yield together(numbers, lines)
                            numbers, lines, size = [], [], 0
                if numbers:
                    yield together(numbers, lines)
            yield together([0], [None], error)


def _replaced_files(spark: SparkSession, root: str, root_name: str, log: DataFrame) -> list[str]:
    """Paths of files that could not be read and have been replaced since.

    Only their names reach the driver, which lists all files of the root anyway.
    """
    unreadable = F.coalesce(F.col("error").startswith("unreadable"), F.lit(False))
    failed = log.groupBy(*landed.FILE_KEY).agg(F.bool_and(unreadable).alias("failed")).filter("failed")
    if failed.isEmpty():
        return []
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl.gz").load(root)
    present = files.select("path", F.col("modificationTime").alias("last_modified"), *[c.alias(n) for n, c in object_of_path(F.col("path"), root_name).items()])
    replaced = present.join(failed, landed.FILE_KEY, "left_semi").join(log, [*landed.FILE_KEY, "last_modified"], "left_anti")
    return [row.path for row in replaced.select("path", "last_modified").orderBy("last_modified", "path").collect()]


def consume_files(
    spark: SparkSession, root: str, log: str, checkpoint: str, store: Callable[[DataFrame, int], None], files_per_batch: int | None = None
) -> None:
    """Hand the records of every landed file to ``store(records, epoch)``, then note the files as done.

    Records are non-blank lines with s3_bucket, s3_key, physical line_no,
    payload, last_modified and the brand_key, source_entity and batch_id of
    their key.  A file is stored whole or not at all: one that cannot be unpacked
    or whose key has no known layout is logged with its error, and the others go
    on.  When all new files are done, replaced ones are taken as epochs below
    zero.
    """
    root_name = root.rstrip("/").rsplit("/", 1)[-1]

    def handle(files: DataFrame, epoch: int) -> None:
        # Keys are taken apart once per file, not once per line.
        files = files.withColumns(object_of_path(F.col("path"), root_name) | {"modified": F.unix_micros("modificationTime")})
        lineage = path_columns(F.col("s3_key"))
        lines = files.withColumns({name: lineage[name] for name in LINEAGE}).select(*OF_FILE, "content").mapInArrow(_unpack, LINES)
        lines = lines.withColumn("last_modified", F.timestamp_micros("modified")).persist()
        offered = lines.filter("line_no = 0").select(*landed.FILE_KEY)
        # Only names of this micro-batch's files are sent around, however long the log is.
        done = read_sink(spark, log, FILE_LOG, without_epoch=epoch).filter("error IS NULL")
        done = done.select(*landed.FILE_KEY).join(F.broadcast(offered), landed.FILE_KEY, "left_semi")
        fresh = lines if done.isEmpty() else lines.join(F.broadcast(done), landed.FILE_KEY, "left_anti")
        records = fresh.filter("line_no > 0 AND brand_key IS NOT NULL")
        records = records.select(*landed.LINE_KEY, *LINEAGE, strip_ws(F.col("line")).alias("payload"), "last_modified")
        store(records.filter("payload <> ''"), epoch)
        error = F.coalesce("error", F.when(F.col("brand_key").isNull(), F.lit(NO_LAYOUT)))
        outcome = fresh.filter("line_no = 0").select(*landed.FILE_KEY, "last_modified", error.alias("error"))
        write_epoch(outcome.coalesce(1), log, epoch)
        lines.unpersist()

    with settings(spark, SMALL_FILES):
        run_to_end(landed_file_stream(spark, root, files_per_batch), handle, checkpoint)
    logged = read_sink(spark, log, FILE_LOG)
    paths = _replaced_files(spark, root, root_name, logged)
    if paths:
        epoch = min(logged.agg(F.min("epoch")).first()[0], 0)
        together = files_per_batch or REPLACED_TOGETHER
        for low in range(0, len(paths), together):
            epoch -= 1
            some = [re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in paths[low : low + together]]
            handle(spark.read.format("binaryFile").load(some), epoch)


def ingest_stream(spark: SparkSession, root: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest landed files as they arrive into an append-only raw-event sink.

    The result equals a batch load of the same files.  ``<sink>_files`` lists
    every file with its error: unreadable, or a key of no known layout.
    Returns the sink.
    """

    def store(records: DataFrame, epoch: int) -> None:
        events = records.withColumn("is_json", json_object(F.col("payload")).isNotNull())
        write_epoch(events.select(*landed.RAW_COLUMNS), sink, epoch)

    consume_files(spark, root, f"{sink.rstrip('/')}_files", checkpoint, store, files_per_batch)
    return read_sink(spark, sink, RAW_EVENTS).select(*landed.RAW_COLUMNS)
