"""Jobs over player accounts and their deposits and withdrawals.

Jobs that change tables write them under ``out_dir`` (default: a new folder
under the checkpoint root), history before final rows; running one again with
the same folder adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import accounts, adapters, quality, reconcile, wallet
from keelson.plans.context import Context
from keelson.session import append_table, materialize, replace_table, work_dir


def _archive_and_flag(final: DataFrame, deleted: DataFrame, out: str, name: str) -> None:
    """Archive the deleted rows (id, batch_id) with their full image, then write the flagged final table."""
    image = F.to_json(F.struct(*final.columns), {"ignoreNullFields": "false"}).alias("old_row")
    history = final.join(deleted.select("id", "batch_id"), "id").select(
        F.col("id").alias("final_id"), "batch_id", image, F.current_timestamp().alias("deleted_detected_at")
    )
    history = append_table(history, f"{out}/{name}_delete_history", ["final_id", "batch_id"])
    flagged = reconcile.soft_delete(final, history.withColumnRenamed("final_id", "final_game_tx_id"))
    replace_table(flagged, f"{out}/{name}")


def _wallet_gate(ctx: Context, keys: DataFrame) -> DataFrame:
    """Which deposit and withdrawal batches may delete, by their own entity's rule."""
    raw = ctx.records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    keyed = keys.groupBy("batch_id").agg(F.count(F.lit(1)).alias("keyed_rows"))
    return reconcile.entity_gate(accounts.wallet_batches(ctx.batch_runs), ctx.batch_rules, raw.join(keyed, "batch_id", "left"))


def wallet_source_deletes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive and flag the final deposits and withdrawals that a permitted complete snapshot lacks."""
    ctx = Context(spark, tables_dir)
    final = ctx.read("final_wallet_tx")
    keys = accounts.wallet_keys(ctx.records)
    gate = _wallet_gate(ctx, keys)
    missing = accounts.missing_wallet_rows(ctx.batch_runs, final, keys)
    deleted = materialize(reconcile.first_permitted(missing, gate), "wallet-deletes")
    _archive_and_flag(final, deleted, out_dir or work_dir(spark, "wallet-deletes"), "final_wallet_tx")
    columns = ["id", "batch_id", "brand", "transaction_type", "platform", "reference_id", "transaction_date"]
    return final.join(deleted, "id").select(*columns)


def wallet_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the final wallet table in step with all deposit and withdrawal batches, in batch order.

    Writes the deleted rows' images, then the final table, then one audit row per batch.
    """
    ctx = Context(spark, tables_dir)
    out = out_dir or work_dir(spark, "wallet-sync")
    feeds = ctx.records.filter(F.col("source_entity").isin(*accounts.TRANSACTION_TYPES))
    keys = materialize(accounts.wallet_keys(feeds), "wallet-keys")
    gate = materialize(_wallet_gate(ctx, keys), "wallet-gate")
    permitted = ctx.batch_runs.join(gate.filter("may_delete").select("batch_id"), "batch_id", "left_semi")
    staged = adapters.adapt(quality.valid_rows(quality.validated(feeds, ctx.routes)), "wallet_tx")
    final = ctx.read("final_wallet_tx")
    synced = materialize(wallet.sync(final, staged, ctx.batch_runs, permitted, keys), "wallet-synced")

    key = ["brand", "transaction_type", "platform", "reference_id"]
    history = synced.select(F.col("id").alias("final_id"), *key, F.explode("images").alias("image")).select("final_id", *key, "image.*")
    replace_table(history, f"{out}/final_wallet_tx_delete_history")
    table = replace_table(synced.drop("images"), f"{out}/final_wallet_tx")
    deleted = history.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_marked_deleted"))
    audit = gate.join(deleted, "batch_id", "left").fillna(0, ["rows_marked_deleted"])
    replace_table(audit, f"{out}/wallet_delete_audit")
    values = ["amount", "status", "transaction_date", "source_updated_at", "is_source_deleted", "source_deleted_batch_id"]
    return table.select("id", *key, *values)


def player_source_deletes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts that a complete list of their registration window lacks; those the rule allows are archived and flagged."""
    ctx = Context(spark, tables_dir)
    final, snapshots = ctx.read("final_players"), ctx.read("player_snapshots")
    listed = materialize(accounts.listed_accounts(snapshots), "listed-accounts")
    missing = accounts.missing_accounts(snapshots.drop("lines"), final, listed)
    rules = ctx.batch_rules.filter("enabled AND allow_delete_reconciliation AND source_entity = 'players'")
    allowed = rules.select(F.col("brand_key").alias("brand"), F.lit(True).alias("allowed")).distinct()
    rows = final.select("id", "brand", "player_username", "created_at").join(missing, "id").join(allowed, "brand", "left")
    found = rows.select("id", "batch_id", "brand", "player_username", "created_at", F.col("allowed").isNotNull().alias("delete_allowed"))
    found = materialize(found, "player-deletes")
    _archive_and_flag(final, found.filter("delete_allowed"), out_dir or work_dir(spark, "player-deletes"), "final_players")
    return found


def player_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the final account table with all landed player records merged in; returns the accounts' state."""
    ctx = Context(spark, tables_dir)
    staged = adapters.adapt(quality.valid_rows(ctx.checked), "players")
    synced = accounts.sync_accounts(ctx.read("final_players"), staged, ctx.batch_runs)
    table = replace_table(synced, f"{out_dir or work_dir(spark, 'player-sync')}/final_players")
    return table.select("brand", "player_username", "status", "wallet_balance", "source_updated_at", "is_new", "is_source_deleted")


def player_daily_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's bets, payouts, deposits and withdrawals per day."""
    ctx = Context(spark, tables_dir)
    return accounts.daily_statement(ctx.final_game_tx, ctx.read("final_wallet_tx"))
