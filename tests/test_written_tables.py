"""Jobs that change tables write them, and a second run into the same folder adds nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.operators import accounts, extract
from keelson.plans import control_jobs, ingest_jobs, merge_jobs, reconcile_jobs, staging_jobs

WRITERS = [
    (reconcile_jobs.source_deletes, ["delete_history", "final_game_tx"]),
    (merge_jobs.final_upsert, ["version_history", "final_game_tx"]),
    (merge_jobs.cdc_apply_deletes, ["delete_history", "final_game_tx"]),
    (merge_jobs.delete_audit, ["delete_audit"]),
    (merge_jobs.batch_counters, ["batch_runs"]),
    (staging_jobs.staging_load, ["game_tx", "wallet_tx", "players", "quarantine"]),
    (staging_jobs.resolve_player_ids, ["unknown_players"]),
    (control_jobs.watermark_init, ["watermarks"]),
    (control_jobs.watermark_advance, ["watermarks"]),
    (control_jobs.failure_gaps, ["pull_gaps"]),
    (control_jobs.backfill_requests, ["backfill_requests"]),
    (control_jobs.rule_seed, ["batch_rules"]),
    (ingest_jobs.dead_letter, ["dead_letters"]),
]


@pytest.mark.parametrize("job,tables", WRITERS, ids=[job.__name__ for job, _ in WRITERS])
def test_second_run_adds_nothing(spark, tiny_dir, tmp_path, job, tables):
    def run():
        result = job(spark, tiny_dir, out_dir=str(tmp_path)).count()
        return result, [spark.read.parquet(f"{tmp_path}/{name}").count() for name in tables]

    assert run() == run()


def test_deleted_rows_are_archived_before_they_are_flagged(spark, small_dir, tmp_path):
    deleted = {r.id for r in reconcile_jobs.source_deletes(spark, small_dir, str(tmp_path)).collect()}
    history = spark.read.parquet(f"{tmp_path}/delete_history")
    final = spark.read.parquet(f"{tmp_path}/final_game_tx")
    flagged = final.join(history.withColumnRenamed("final_game_tx_id", "id"), "id", "left_semi").filter("is_source_deleted")
    assert deleted and {r.id for r in flagged.collect()} == deleted
    assert all('"is_source_deleted":false' in r.old_row for r in history.collect())


def test_accounts_merge_by_username_and_come_back(spark):
    # Made-up accounts: 'ann' is updated, 'bob' was deleted and returns, 'cy' stays deleted, 'dee' is new.
    day = [dt.datetime(2026, 3, d) for d in range(1, 9)]
    final_schema = (
        "id string, brand string, player_username string, player_external_id string, status string, wallet_balance decimal(18,4), "
        "created_at timestamp, source_updated_at timestamp, last_seen_batch_id string, is_source_deleted boolean, source_deleted_at timestamp, "
        "source_deleted_batch_id string, source_delete_reason string, source_reactivated_at timestamp, source_reactivated_batch_id string"
    )
    end = (None, None)
    final = spark.createDataFrame(
        [
            ("1", "br", " Ann", None, "old", None, day[0], day[1], None, False, None, None, None, *end),
            ("2", "br", "bob", None, "old", None, day[0], day[6], None, True, day[2], "b0", "gone", *end),
            ("3", "br", "cy", None, "old", None, day[0], None, None, True, day[5], "b0", "gone", *end),
        ],
        final_schema,
    )
    staged = spark.createDataFrame(
        [("br", name, "b1", "k", n, None, "new", None, day[0], day[3]) for n, name in enumerate(["ann", "bob", "cy", "dee"])],
        "brand_key string, player_username string, batch_id string, s3_key string, line_no int, player_external_id string, "
        "status string, wallet_balance decimal(18,4), source_created_at timestamp, source_updated_at timestamp",
    )
    runs = spark.createDataFrame([("b1", day[4])], "batch_id string, started_at timestamp")
    got = {r.player_username: (r.status, r.is_source_deleted, r.is_new) for r in accounts.sync_accounts(final, staged, runs).collect()}
    assert got == {
        "ann": ("new", False, False),
        "bob": ("old", False, False),
        "cy": ("new", True, False),
        "dee": ("new", False, True),
    }


def test_deposit_list_never_deletes_a_withdrawal(spark):
    start, end = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [(f"{kind}-{ref}", "br", kind, None, ref, start, False) for kind in ("deposit", " Withdrawal") for ref in ("r1", "r2", "")]
    final = spark.createDataFrame(
        rows, "id string, brand string, transaction_type string, platform string, reference_id string, transaction_date timestamp, is_source_deleted boolean"
    )
    runs = spark.createDataFrame(
        [("b", "br", "deposits", start, end)], "batch_id string, brand_key string, source_entity string, requested_from timestamp, requested_to timestamp"
    )
    keys = spark.createDataFrame([("b", "br", "deposit", "", "r1")], ", ".join(f"{name} string" for name in accounts.WALLET_KEY))
    assert {r.id for r in accounts.missing_wallet_rows(runs, final, keys).collect()} == {"deposit-r2", "deposit-"}


def test_paged_extract_tells_empty_from_failed_pulls(spark):
    def fetch(window, page, size):
        if window["batch_id"] == "broken" and page == 2:
            raise TimeoutError("no answer")
        total = {"empty": 0}.get(window["batch_id"], 5)
        return {"records": [{"n": n} for n in range(total)][(page - 1) * size : page * size], "total_pages": max(1, -(-total // size)), "total_records": total}

    windows = spark.createDataFrame([("full",), ("empty",), ("broken",)], "batch_id string")
    pages = extract.paged_extract(windows, fetch, page_size=2)
    status = {r.batch_id: (r.status, r.records_fetched) for r in extract.page_completeness(pages, page_size=2).collect()}
    assert status == {"full": ("complete", 5), "empty": ("empty", 0), "broken": ("failed", 2)}
