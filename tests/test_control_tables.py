"""Written control tables hold all columns, so that the next job can read them in place of the old ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.plans import control_jobs
from keelson.plans.context import Context
from keelson.sources import queue


@pytest.mark.parametrize("name,job", [("watermarks", "watermark_init"), ("watermarks", "watermark_advance"), ("batch_rules", "rule_seed"), ("feed_configs", "config_upsert")])
def test_written_table_can_replace_the_old_one(spark, tiny_dir, tmp_path, name, job):
    old = Context(spark, tiny_dir).read(name)
    args = [old.limit(3)] if job == "config_upsert" else []
    getattr(control_jobs, job)(spark, tiny_dir, *args, out_dir=str(tmp_path))
    new = spark.read.parquet(f"{tmp_path}/{name}")
    assert {(f.name, f.dataType) for f in old.schema} == {(f.name, f.dataType) for f in new.schema}
    first = old.columns[0]
    assert new.select(first).distinct().count() == new.count()
    if name == "batch_rules":
        assert new.filter("final_schema IS NULL").isEmpty()


def test_a_delivery_naming_an_object_twice_fails_once(spark):
    record = '{"eventName": "ObjectCreated:Put", "s3": {"bucket": {"name": "b"}, "object": {"key": "k"}}}'
    body = f'{{"Records": [{record}, {record}]}}'  # made-up notification
    rows = [("m", n, "failed", body, "no") for n in range(3)]
    deliveries = spark.createDataFrame(rows, "message_id string, receive_count int, outcome string, body string, error_message string")
    deliveries = deliveries.withColumn("received_at", F.timestamp_seconds("receive_count"))
    state = queue.dead_letter(queue.object_events_flatten(deliveries)).first()
    assert (state.failures, state.state) == (3, "retry")
