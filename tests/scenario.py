"""Small hand-built table folders for scenario tests.

Every value here is made up for the tests: brands, keys, players and
amounts are invented, and some rows are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

T0 = dt.datetime(2026, 3, 10, 10, 0, 0)
BRAND = "br"
BUCKET = "lnd-br"

FINAL_SCHEMA = (
    "id string, brand string, platform string, external_id string, round_id string, player_id string, "
    "player_username string, provider_name string, game_name string, game_type string, bet_amount decimal(18,4), "
    "valid_bet decimal(18,4), payout_amount decimal(18,4), creation_date timestamp, settled_date timestamp, "
    "source_updated_at timestamp, payload_hash string, last_seen_batch_id string, is_source_deleted boolean, "
    "source_deleted_at timestamp, source_deleted_batch_id string, source_delete_reason string, "
    "source_reactivated_at timestamp, source_reactivated_batch_id string"
)
RUN_SCHEMA = (
    "batch_id string, source_system string, brand_key string, source_entity string, run_type string, "
    "requested_from timestamp, requested_to timestamp, status string, s3_bucket string, s3_key string, "
    "api_record_count int, started_at timestamp, completed_at timestamp, created_at timestamp, date_field string, "
    "is_complete_snapshot boolean, pagination_complete boolean"
)
RULE_SCHEMA = (
    "rule_id long, source_system string, brand_key string, source_entity string, source_batch_date_field string, "
    "final_scope_date_column string, business_key_fields array<string>, allow_delete_reconciliation boolean, "
    "enabled boolean, soft_delete_only boolean, require_complete_snapshot boolean"
)


def nested_record(ext: str, minute: int, platform: str = "web", updated_minute: int | None = None) -> str:
    created = T0 + dt.timedelta(minutes=minute)
    updated = created + dt.timedelta(minutes=updated_minute if updated_minute is not None else 1)
    return json.dumps(
        {
            "id": ext,
            "vendorRoundId": f"R{ext}",
            "platform": {"name": platform},
            "member": {"name": f" Player{ext} "},
            "game": {"provider": "Prov", "name": "Game", "type": "slot"},
            "bet": "10.00",
            "validBet": 9.5,
            "payout": "0",
            "dateTimeCreated": created.strftime("%Y-%m-%dT%H:%M:%SZ"),
            "dateTimeLastUpdated": updated.strftime("%Y-%m-%dT%H:%M:%SZ"),
        }
    )


def final_row(ext: str | None, minute: int, platform: str | None = "web", deleted_at: dt.datetime | None = None, row_id: str | None = None):
    created = T0 + dt.timedelta(minutes=minute)
    return (
        row_id or f"f-{ext}", BRAND, platform, ext, None, None, f"player{ext}", "Prov", "Game", "slot",
        None, None, None, created, None, created + dt.timedelta(minutes=1), None, None,
        deleted_at is not None, deleted_at, "b-old" if deleted_at else None,
        "missing_from_createddate_snapshot" if deleted_at else None, None, None,
    )


def batch_row(batch_id: str, started_minute: int, run_type: str = "createddate_snapshot", complete: bool = True, paged: bool = True, status: str = "completed"):
    return (
        batch_id, "provider_api", BRAND, "gameTx", run_type, T0, T0 + dt.timedelta(hours=1), status, BUCKET, None,
        None, T0 + dt.timedelta(minutes=started_minute), None, T0, "createdDate", complete, paged,
    )


def key_of(batch_id: str) -> str:
    return (
        f"raw/source_system=provider_api/brand={BRAND}/entity=gameTx/run_type=createddate_snapshot/"
        f"date_field=createdDate/window_from=20260310T180000+0800/window_to=20260310T190000+0800/batch_id={batch_id}/part-0001.jsonl.gz"
    )


def write_tables(spark: SparkSession, batches: dict[str, list[str]], runs: list[tuple], finals: list[tuple], allow: bool = True) -> str:
    """Write a table folder; batches maps batch id to its file's lines."""
    root = tempfile.mkdtemp(prefix="keelson-scenario-")
    lines, objects = [], []
    for batch_id, recs in batches.items():
        key = key_of(batch_id)
        objects.append((BUCKET, key, "etag", 100, T0 + dt.timedelta(hours=2), "STANDARD"))
        for i, rec in enumerate(recs, start=1):
            lines.append((BUCKET, key, i, rec))
    spark.createDataFrame(lines, "s3_bucket string, s3_key string, line_no int, line string").write.parquet(os.path.join(root, "landed_lines.parquet"))
    spark.createDataFrame(
        objects, "s3_bucket string, s3_key string, e_tag string, size_bytes long, last_modified timestamp, storage_class string"
    ).write.parquet(os.path.join(root, "landed_objects.parquet"))
    spark.createDataFrame(runs, RUN_SCHEMA).write.parquet(os.path.join(root, "batch_runs.parquet"))
    spark.createDataFrame(finals, FINAL_SCHEMA).write.parquet(os.path.join(root, "final_game_tx.parquet"))
    spark.createDataFrame(
        [(1, "provider_api", BRAND, "gameTx", "createdDate", "creationDate", ["brand_key", "platform", "external_id"], allow, True, True, True)],
        RULE_SCHEMA,
    ).write.parquet(os.path.join(root, "batch_rules.parquet"))
    spark.createDataFrame([(BRAND, "gameTx", "nested_game_tx", True)], "brand_key string, source_entity string, adapter string, enabled boolean").write.parquet(
        os.path.join(root, "adapter_routes.parquet")
    )
    return root
