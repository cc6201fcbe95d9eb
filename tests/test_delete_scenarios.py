"""Snapshot delete detection, the gate, reactivation and the batch cycle on built rows."""

from __future__ import annotations

import datetime as dt
from keelson.plans import merge_jobs, reconcile_jobs
from tests import scenario as S


def _ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_missing_row_is_archived_then_flagged(spark):
    # A, B and C are final; the complete snapshot lists only A and B.
    root = S.write_tables(
        spark,
        {"s1": [S.nested_record("A", 5), S.nested_record("B", 10), "", S.nested_record("A", 5)]},
        [S.batch_row("s1", 70)],
        [S.final_row("A", 5), S.final_row("B", 10), S.final_row("C", 15), S.final_row("D", 90), S.final_row(None, 20, row_id="f-null")],
    )
    assert _ids(reconcile_jobs.source_deletes(spark, root)) == ["f-C", "f-null"]
    history = reconcile_jobs.delete_history(spark, root).collect()
    assert sorted(h.final_game_tx_id for h in history) == ["f-C", "f-null"]
    assert all(h.delete_reason == "missing_from_createddate_snapshot" and '"source_reactivated_at":null' in h.old_row for h in history)
    flagged = {r.id: r for r in reconcile_jobs.soft_delete(spark, root).collect()}
    assert len(flagged) == 5
    assert sorted(i for i, r in flagged.items() if r.is_source_deleted) == ["f-C", "f-null"]
    assert flagged["f-C"].source_deleted_batch_id == "s1"


def test_incomplete_or_unpermitted_snapshot_deletes_nothing(spark):
    recs = {"s1": [S.nested_record("A", 5)]}
    finals = [S.final_row("A", 5), S.final_row("C", 15)]
    for runs, allow, reason in [
        ([S.batch_row("s1", 70, paged=False)], True, "incomplete_snapshot"),
        ([S.batch_row("s1", 70, status="failed")], True, "bad_status"),
        ([S.batch_row("s1", 70)], False, "delete_not_allowed"),
        ([S.batch_row("s1", 70, run_type="incremental")], True, "not_snapshot_run_type"),
    ]:
        root = S.write_tables(spark, recs, runs, finals, allow=allow)
        gate = reconcile_jobs.delete_gate(spark, root).collect()
        assert [(g.batch_id, g.may_delete, g.skip_reason) for g in gate] == [("s1", False, reason)]
        assert reconcile_jobs.source_deletes(spark, root).count() == 0
        # missing_keys still lists the absent row of any snapshot batch
        expected_missing = [] if reason == "not_snapshot_run_type" else ["f-C"]
        assert _ids(reconcile_jobs.missing_keys(spark, root)) == expected_missing


def test_empty_snapshot_is_skipped(spark):
    root = S.write_tables(spark, {"s1": ["   ", "not json"]}, [S.batch_row("s1", 70)], [S.final_row("A", 5)])
    gate = reconcile_jobs.delete_gate(spark, root).collect()
    assert gate[0].skip_reason == "no_staged_rows"
    assert reconcile_jobs.source_deletes(spark, root).count() == 0


def test_deleted_key_that_returns_is_reactivated(spark):
    deleted_at = S.T0 + dt.timedelta(minutes=80)
    root = S.write_tables(
        spark,
        {"s2": [S.nested_record("A", 5), S.nested_record("C", 15)], "old": [S.nested_record("C", 15)]},
        [S.batch_row("s2", 120), S.batch_row("old", 60, run_type="incremental")],
        [S.final_row("A", 5), S.final_row("C", 15, deleted_at=deleted_at)],
    )
    actions = {(r.s3_key.split("batch_id=")[1].split("/")[0], r.line_no): r.action for r in merge_jobs.final_upsert(spark, root).collect()}
    assert actions[("s2", 2)] == "reactivate"
    assert actions[("s2", 1)] == "duplicate"
    assert actions[("old", 1)] == "duplicate"
    react = merge_jobs.reactivate(spark, root).collect()
    assert [(r.id, r.is_source_deleted, r.source_reactivated_batch_id) for r in react] == [("f-C", False, "s2")]
