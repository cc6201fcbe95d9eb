"""Deposits and withdrawals through several batches, against a plain pass in batch order."""

from __future__ import annotations

import datetime as dt
import random

from keelson.operators import wallet
from keelson.plans import account_jobs

DAY = dt.datetime(2026, 3, 1)
FINAL = (
    "id string, brand string, transaction_type string, platform string, reference_id string, player_id string, player_username string, "
    "amount decimal(18,4), status string, payment_gateway string, transaction_date timestamp, source_updated_at timestamp, "
    "last_seen_batch_id string, is_source_deleted boolean, source_deleted_at timestamp, source_deleted_batch_id string, "
    "source_delete_reason string, source_reactivated_at timestamp, source_reactivated_batch_id string"
)
STAGED = (
    "batch_id string, brand_key string, source_entity string, s3_key string, line_no int, platform string, reference_id string, "
    "player_username string, amount decimal(18,4), status string, payment_gateway string, source_created_at timestamp, source_updated_at timestamp"
)
RUNS = "batch_id string, brand_key string, source_entity string, requested_from timestamp, requested_to timestamp, started_at timestamp"


def hour(n):
    return None if n is None else DAY + dt.timedelta(hours=n)


def final_row(number, reference, date, updated=None, deleted_at=None):
    mark = (True, hour(deleted_at), "old", "gone") if deleted_at is not None else (False, None, None, None)
    return (f"f{number}", "br", "Deposit ", "Web", reference, None, None, None, "start", None, hour(date), hour(updated), None, *mark, None, None)


def plainly(finals, batches):
    """State of every row after the batches (id, permitted, from, to, start, {reference: (created, updated, status)})."""
    rows = [{"id": f[0], "ref": (f[4] or "").strip().lower(), "status": f[8], "date": f[10], "updated": f[11], "gone": f[13], "at": f[14], "by": f[15]} for f in finals]
    for batch, permitted, start, end, at, records in sorted(batches, key=lambda b: (b[4], b[0])):
        for row in rows if permitted else []:
            if not row["gone"] and row["ref"] not in records and row["date"] and hour(start) <= row["date"] < hour(end):
                row |= {"gone": True, "at": hour(at), "by": batch}
        for ref, (created, updated, status) in records.items():
            new = {"status": status, "date": hour(created), "updated": hour(updated)}
            same = [row for row in rows if row["ref"] == ref]
            if not same:
                rows.append({"id": None, "ref": ref, "gone": False, "at": None, "by": None} | new)
            for row in same:
                if row["gone"] and row["at"] and hour(at) < row["at"]:
                    continue
                row |= {"gone": False, "at": None, "by": None}
                old, version = row["updated"] or row["date"], hour(updated if updated is not None else created)
                if version and (old is None or version > old):
                    row |= new
    return sorted((str(r["id"]), r["ref"], r["status"], str(r["date"]), str(r["updated"]), r["gone"], r["by"]) for r in rows)


def synced(spark, finals, batches):
    runs = [(b, "br", "deposits", hour(start), hour(end), hour(at)) for b, _, start, end, at, _ in batches]
    staged = [
        (b, "br", "deposits", "k", n, "web", ref.upper(), None, None, status, None, hour(created), hour(updated))
        for b, *_, records in batches
        for n, (ref, (created, updated, status)) in enumerate(records.items())
    ]
    listed = [(b, "br", "deposit", "web", ref) for b, *_, records in batches for ref in records]
    runs = spark.createDataFrame(runs, RUNS)
    permitted = runs.filter(runs.batch_id.isin([b for b, allowed, *_ in batches if allowed]))
    keys = spark.createDataFrame(listed, "batch_id string, brand string, type string, platform_part string, reference_part string")
    table = wallet.sync(spark.createDataFrame(finals, FINAL), spark.createDataFrame(staged, STAGED), runs, permitted, keys)
    return table.collect()


def told(rows):
    return sorted(
        (str(r.id), (r.reference_id or "").strip().lower(), r.status, str(r.transaction_date), str(r.source_updated_at), r.is_source_deleted, r.source_deleted_batch_id)
        for r in rows
    )


def test_delete_return_and_a_late_batch(spark):
    finals = [final_row(1, "a", 1), final_row(2, "b", 1), final_row(3, None, 1), final_row(4, "d", 1, deleted_at=9)]
    batches = [
        ("s1", True, 0, 5, 10, {"a": (1, 2, "one")}),  # lacks b and the row without a reference
        ("s2", True, 0, 5, 11, {"b": (1, 2, "two"), "new": (3, None, "two")}),  # lacks a, brings b back
        ("s0", False, 0, 5, 8, {"d": (1, 7, "late"), "a": (1, 4, "late")}),  # started before d was deleted
    ]
    rows = synced(spark, finals, batches)
    assert told(rows) == plainly(finals, batches)
    state = {r.id: (r.is_source_deleted, r.source_deleted_batch_id, r.status) for r in rows}
    assert state == {"f1": (True, "s2", "late"), "f2": (False, None, "two"), "f3": (True, "s1", "start"), "f4": (True, "old", "start"), None: (False, None, "two")}
    images = {r.id: [(image.batch_id, image.status) for image in r.images] for r in rows}
    assert images == {"f1": [("s2", "late")], "f2": [("s1", "start")], "f3": [("s1", "start")], "f4": [], None: []}


def test_any_batches_equal_a_plain_pass(spark):
    rng = random.Random(4)

    def maybe(n):
        return rng.choice([None, *range(n)])

    finals = [final_row(n, rng.choice(["a", " A", "b", "c", "d", "e", "", None]), maybe(12), maybe(12), rng.choice([None, None, 3, 8])) for n in range(60)]
    batches = []
    for n in range(14):
        start = rng.randrange(10)
        records = {ref: (rng.randrange(12), maybe(14), f"v{n}") for ref in rng.sample("abcdefgh", rng.randrange(6))}
        batches.append((f"s{n:02}", rng.random() < 0.6, start, start + rng.randrange(1, 6), rng.randrange(12), records))
    assert told(synced(spark, finals, batches)) == plainly(finals, batches)


def test_second_run_changes_nothing(spark, tiny_dir, tmp_path):
    first = account_jobs.wallet_sync(spark, tiny_dir, str(tmp_path)).collect()
    names = ["final_wallet_tx", "final_wallet_tx_delete_history", "wallet_delete_audit"]
    sizes = [spark.read.parquet(f"{tmp_path}/{name}").count() for name in names]
    assert sorted(map(str, account_jobs.wallet_sync(spark, tiny_dir, str(tmp_path)).collect())) == sorted(map(str, first))
    assert [spark.read.parquet(f"{tmp_path}/{name}").count() for name in names] == sizes and all(sizes)
