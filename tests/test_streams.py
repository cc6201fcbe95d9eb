"""Streams restart from their checkpoint without loss or repeats."""

from __future__ import annotations

import gzip
import os
import tempfile
import uuid

import pytest
from keelson.streaming import ingest
from keelson.streaming.ingest import ingest_stream

KEY = "raw/source_system=p/brand=br/entity=gameTx/run_type=incremental/date_field=createdDate/window_from=20260310T180000+0800/window_to=20260310T183000+0800/batch_id={b}/part-0001.jsonl.gz"
ROUTES = "brand_key string, source_entity string, adapter string, enabled boolean"


def _write(root: str, bucket: str, key: str, lines: list[str], mtime: int) -> None:
    path = os.path.join(root, bucket, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as fh:
        fh.write("\n".join(lines).encode("utf-8"))
    os.utime(path, (mtime, mtime))


def test_ingest_restart_adds_only_new_files(spark):
    scratch = tempfile.mkdtemp(prefix="keelson-stream-")
    root = os.path.join(scratch, "landing")
    sink = os.path.join(scratch, "raw")
    ckpt = os.path.join(scratch, "ckpt")
    # made-up records; the second file has a blank line, a CR line end and a broken record
    _write(root, "lnd-br", KEY.format(b="b1"), ['{"id":"1"}', '{"id":"2"}'], 1_700_000_000)
    _write(root, "lnd-br", KEY.format(b="b2"), ['{"id":"3"}\r', "", '{"id":', "  "], 1_700_000_100)
    _write(root, "lnd-br", "tmp/upload 00-0000.jsonl.gz", ['{"id":"x"}'], 1_700_000_200)
    first = ingest_stream(spark, root, sink, ckpt, files_per_batch=1)
    rows = sorted((r.batch_id, r.line_no, r.payload, r.is_json) for r in first.collect())
    assert rows == [("b1", 1, '{"id":"1"}', True), ("b1", 2, '{"id":"2"}', True), ("b2", 1, '{"id":"3"}', True), ("b2", 3, '{"id":', False)]
    again = ingest_stream(spark, root, sink, ckpt, files_per_batch=1)
    assert again.count() == 4
    _write(root, "lnd-br", KEY.format(b="b3"), ['{"id":"4"}'], 1_700_000_300)
    third = ingest_stream(spark, root, sink, ckpt, files_per_batch=1)
    assert third.count() == 5
    errors = spark.read.parquet(sink + "_files").filter("error IS NOT NULL").collect()
    assert [e.s3_key for e in errors] == ["tmp/upload 00-0000.jsonl.gz"]


def test_small_files_share_a_micro_batch(spark):
    scratch = tempfile.mkdtemp(prefix="keelson-stream-")
    root, sink, ckpt = (os.path.join(scratch, name) for name in ("landing", "raw", "ckpt"))
    for n in range(150):
        _write(root, "lnd-br", KEY.format(b=f"b{n}"), [f'{{"id":"{n}"}}'], 1_700_000_000 + n)  # made-up records
    assert ingest_stream(spark, root, sink, ckpt).count() == 150
    log = spark.read.parquet(sink + "_files")
    assert log.count() == 150 and log.select("epoch").distinct().count() == 1


def _last_stage(spark) -> int:
    context = spark.sparkContext
    group = f"mark-{uuid.uuid4().hex}"
    context.setLocalProperty("spark.jobGroup.id", group)
    context.parallelize([1], 1).count()
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    return max(stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds)


def test_many_small_files_take_few_tasks(spark):
    scratch = tempfile.mkdtemp(prefix="keelson-stream-")
    root, sink, ckpt = (os.path.join(scratch, name) for name in ("landing", "raw", "ckpt"))
    for n in range(120):
        _write(root, "lnd-br", KEY.format(b=f"b{n}"), [f'{{"id":"{n}"}}'], 1_700_000_000 + n)  # made-up records
    before = _last_stage(spark)
    ingest_stream(spark, root, sink, ckpt)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for stage in range(before + 1, _last_stage(spark))]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 40


def test_unreadable_file_is_recorded_and_loads_once_replaced(spark):
    scratch = tempfile.mkdtemp(prefix="keelson-stream-")
    root, sink, ckpt = (os.path.join(scratch, name) for name in ("landing", "raw", "ckpt"))
    # made-up records; the second file loses its end, the third is no gzip at all
    for n, name in enumerate(["b1", "b2", "b3", "b4"]):
        _write(root, "lnd-br", KEY.format(b=name), [f'{{"id":"{name}-{i}"}}' for i in range(500)], 1_700_000_000 + n)
    cut = os.path.join(root, "lnd-br", KEY.format(b="b2"))
    with open(cut, "rb+") as file:
        file.truncate(os.path.getsize(cut) // 2)
    with open(os.path.join(root, "lnd-br", KEY.format(b="b3")), "wb") as file:
        file.write(b"not a gzip file")

    def counts():
        rows = ingest_stream(spark, root, sink, ckpt, files_per_batch=3).groupBy("batch_id").count().collect()
        return {row.batch_id: row["count"] for row in rows}

    assert counts() == {"b1": 500, "b4": 500}
    errors = spark.read.parquet(sink + "_files").filter("error LIKE 'unreadable%'").collect()
    assert {e.s3_key for e in errors} == {KEY.format(b="b2"), KEY.format(b="b3")}
    _write(root, "lnd-br", KEY.format(b="b2"), ['{"id":"repaired"}'], 1_700_009_000)
    assert counts() == {"b1": 500, "b4": 500, "b2": 1}
    assert counts() == {"b1": 500, "b4": 500, "b2": 1}


def test_ingest_resumes_after_its_first_write_failed(spark, monkeypatch):
    scratch = tempfile.mkdtemp(prefix="keelson-stream-")
    root, sink, ckpt = (os.path.join(scratch, name) for name in ("landing", "raw", "ckpt"))
    _write(root, "lnd-br", KEY.format(b="b1"), ['{"id":"1"}'], 1_700_000_000)

    def fail(rows, path, epoch):
        os.makedirs(os.path.join(path, f"epoch={epoch}", "_temporary"))
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_epoch", fail)
        with pytest.raises(Exception, match="disk full"):
            ingest_stream(spark, root, sink, ckpt)
    assert ingest_stream(spark, root, sink, ckpt).count() == 1
