"""The raw-event store loads each file once and lets jobs read one feed alone."""

from __future__ import annotations

import shutil

from keelson.operators.staging import append_batches
from keelson.plans import staging_jobs
from keelson.plans.context import Context
from keelson.session import settings
from keelson.sources import landed
from keelson.sources.raw_store import RawStore


def test_files_are_loaded_once_and_as_they_arrive(spark, tiny_dir, tmp_path):
    ctx = Context(spark, tiny_dir)
    store = RawStore(spark, str(tmp_path))
    cut = "last_modified < '2026-03-16'"
    store.load(ctx.landed_lines, ctx.landed_objects.filter(cut))
    first = store.events().count()
    # As after a stop between writing the events and registering their files.
    shutil.copytree(tmp_path / "raw_events", tmp_path / "stopped" / "raw_events")
    store = RawStore(spark, str(tmp_path / "stopped"))
    for _ in range(2):
        store.load(ctx.landed_lines, ctx.landed_objects)
    events = store.events()
    expected = landed.raw_events(ctx.landed_lines, ctx.landed_objects)
    assert 0 < first < events.count() == expected.count()
    assert events.select(*landed.RAW_COLUMNS).exceptAll(expected).isEmpty()
    registry = store.registry()
    assert registry.exceptAll(landed.file_registry(ctx.landed_lines, ctx.landed_objects)).isEmpty()
    assert registry.count() == landed.file_registry(ctx.landed_lines, ctx.landed_objects).count()


def test_jobs_on_one_feed_read_its_partitions(spark, tiny_dir):
    records = Context(spark, tiny_dir).records.filter("brand_key = 'qorvia' AND source_entity = 'gameTx'")
    plan = records._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "brand_key" in filters and "source_entity" in filters
    assert records.count() > 0
    assert staging_jobs.adapter_routing(spark, tiny_dir).count() > 0


def test_records_are_parsed_where_they_are_written(spark, tiny_dir, tmp_path, monkeypatch):
    parse, plans = landed.parsed, []

    def noted(records):
        plans.append(records._jdf.queryExecution().analyzed().toString())
        return parse(records)

    monkeypatch.setattr(landed, "parsed", noted)
    ctx = Context(spark, tiny_dir)
    RawStore(spark, str(tmp_path)).load(ctx.landed_lines, ctx.landed_objects)
    # Dealing rows out comes first, so that only text is sent between machines.
    assert len(plans) == 1 and "RebalancePartitions" in plans[0]


def test_staging_counts_only_lines_it_lacked(spark, tmp_path):
    # made-up lines: one file is staged in part, another is staged whole
    lines = [("b", "f1", n, "x") for n in range(4)] + [("b", "f2", 1, "y")]
    mapped = spark.createDataFrame(lines, "s3_bucket string, s3_key string, line_no int, batch_id string")
    path = str(tmp_path / "game_tx")
    append_batches(mapped.filter("line_no < 2"), path)
    assert {(r.batch_id, r.inserted) for r in append_batches(mapped, path).collect()} == {("x", 2), ("y", 0)}
    assert {(r.batch_id, r.inserted) for r in append_batches(mapped.filter("batch_id = 'x'"), path).collect()} == {("x", 0)}
    assert spark.read.parquet(path).count() == 5


def test_a_long_listing_does_not_move_the_text_again(spark):
    key = "raw/source_system=p/brand=br/entity=gameTx/run_type=incremental/date_field=createdDate/window_from=20260310T180000+0800/window_to=20260310T183000+0800/batch_id=b1/part-0001.jsonl.gz"
    # a made-up record
    lines = spark.createDataFrame([("lnd", key, 1, '{"id":"1"}')], "s3_bucket string, s3_key string, line_no int, line string")
    listing = [("lnd", key, "e", 10, None)]
    objects = spark.createDataFrame(listing, "s3_bucket string, s3_key string, e_tag string, size_bytes long, last_modified timestamp")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records = landed.records_with_lineage(lines, objects)
        assert [row.batch_id for row in records.collect()] == ["b1"]
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
