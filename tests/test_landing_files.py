"""Written landing files have their names, compact lines and a manifest that agrees with them."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F

from keelson.sources import files, landed

LEDGER = (
    "batch_id string, source_system string, brand_key string, source_entity string, run_type string, date_field string, "
    "requested_from timestamp, requested_to timestamp, status string, pagination_complete boolean, is_complete_snapshot boolean"
)


def test_written_batch_reads_back_and_passes_its_manifest(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="keelson-landing-"), "landing")
    start = dt.datetime(2026, 3, 10, 10)
    run = ("p", "br", "gameTx", "createddate_snapshot", None, start, start + dt.timedelta(hours=1), "completed", True, True)
    ledger = spark.createDataFrame([("b1", *run), ("b2", *run), ("b3", *run)], LEDGER)
    # made-up records: digits, escapes and spaces inside strings stay as they are
    odd = '{ "id" : 1.50 ,\t"note": "a \\" b , c\\\\" , "list": [ 1e3, 2 ] }'
    lines = [("b1", "k", n, odd if n == 1 else f'{{"id": {n}}}', True) for n in range(1, 41)]
    lines += [("b2", "k", 1, '{"id": "x y"}', True), ("b3", "k", 1, "{broken", False)]
    records = spark.createDataFrame(lines, "batch_id string, s3_key string, line_no int, payload string, is_json boolean")
    written = files.write_landing(files.landing_rows(records, ledger), root, records_per_file=10)

    stored = glob.glob(f"{root}/**/*.gz", recursive=True)
    texts = {path: gzip.open(path, "rt", newline="").read().splitlines() for path in stored}
    assert all(path.endswith(".jsonl.gz") for path in stored)
    assert sum("batch_id=b1" in path for path in stored) > 1
    expected = ['{"id":1.50,"note":"a \\" b , c\\\\","list":[1e3,2]}', '{"id":"x y"}'] + [f'{{"id":{n}}}' for n in range(2, 41)]
    assert sorted(line for text in texts.values() for line in text) == sorted(expected)
    sums = {row.path.removeprefix("file:"): row.checksum_sha256 for row in written.collect()}
    assert sums == {path: hashlib.sha256(open(path, "rb").read()).hexdigest() for path in stored}

    counts = files.written_batch_counts(spark, root)
    first = written.groupBy("batch_id").agg(F.min("file_name").alias("file_name"))
    manifests = files.manifests_of(ledger, counts.join(first, "batch_id"), written)
    assert files.write_manifests(manifests) == 2
    found = glob.glob(f"{root}/**/manifest.json", recursive=True)
    assert {json.load(open(path))["internal_batch_id"]: json.load(open(path))["record_count"] for path in found} == {"b1": 40, "b2": 1}

    listing, rows = [], []
    for path in [*stored, *found]:
        key = "raw/" + os.path.relpath(path, root)
        listing.append(("lnd", key, "tag", os.path.getsize(path), start))
        text = texts.get(path) or open(path).read().splitlines()
        rows += [("lnd", key, n, line) for n, line in enumerate(text, 1)]
    objects = spark.createDataFrame(listing, "s3_bucket string, s3_key string, e_tag string, size_bytes long, last_modified timestamp")
    landed_lines = spark.createDataFrame(rows, "s3_bucket string, s3_key string, line_no int, line string")
    checked = landed.manifest_verify(landed_lines, objects).collect()
    assert {row.batch_id: row.status for row in checked} == {"b1": "ok", "b2": "ok"}
    assert files.finish_files(spark, root).count() == 0
