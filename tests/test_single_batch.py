"""Batches processed one by one: each is committed whole or not at all."""

from __future__ import annotations

import pytest

from keelson.plans import single_batch
from keelson.plans.context import Context
from keelson.sources.commits import CommittedTables
from tests.scenario import batch_row, final_row, nested_record, write_tables


def state(rows):
    return {r.external_id: (r.is_source_deleted, r.source_deleted_batch_id, r.source_reactivated_batch_id) for r in rows.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    """A and B stay; C is missing from s1, back in s2 and updated by s3; D is new in s2."""
    record = nested_record
    batches = {
        "s1": [record("A", 1), record("B", 2)],
        "s2": [record("A", 1), record("B", 2), record("C", 3), record("D", 4)],
        "s3": [record("A", 1), record("B", 2), record("C", 3, updated_minute=9), record("D", 4)],
    }
    runs = [batch_row(name, 60 + n) for n, name in enumerate(batches)]
    return write_tables(spark, batches, runs, [final_row("A", 1), final_row("B", 2), final_row("C", 3)])


def test_a_stopped_batch_changes_nothing(spark, tables, tmp_path, monkeypatch):
    ctx, store = Context(spark, tables), CommittedTables(spark, str(tmp_path))
    single_batch.process_one(ctx, "s1", store)
    before = state(store.read("final_game_tx", key="id"))

    def stop(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", stop)  # all tables are written, the commit row is not
        with pytest.raises(OSError):
            single_batch.process_one(ctx, "s2", store)
    assert state(store.read("final_game_tx", key="id")) == before and not store.has("s2")
    assert single_batch.process_one(ctx, "s2", store).first().reactivate == 1


def test_many_changes_are_written_as_one_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("keelson.sources.commits.MOST_CHANGES", 2)
    start = str(tmp_path / "start")
    spark.range(5).selectExpr("id", "'start' AS value").write.parquet(start)
    store = CommittedTables(spark, str(tmp_path / "tables"))
    for n in range(4):
        rows = spark.range(n, n + 2).selectExpr("id", f"'change {n}' AS value")
        store.commit(f"c{n}", {}, {"t": (rows, "id", start)})
    values = {r.id: r.value for r in store.read("t", key="id").collect()}
    assert values == {0: "change 0", 1: "change 1", 2: "change 2", 3: "change 3", 4: "change 3"}


def test_the_newest_file_is_taken_to_the_final_table(spark, tables):
    row = single_batch.file_to_final(spark, tables).first()
    assert row.batch_id == "s3" and row.s3_key.endswith(".jsonl.gz") and row.status == "completed"
    with pytest.raises(ValueError):
        single_batch.file_to_final(spark, tables, "raw/elsewhere.jsonl.gz")
