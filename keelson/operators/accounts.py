"""Player accounts and their deposits and withdrawals.

Accounts and wallet rows are keyed more loosely than game rows: the case and
the outer spaces of usernames, transaction types, platforms and reference ids
do not matter; brands are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import payload as P
from keelson.operators.reconcile import SNAPSHOT_RUN_TYPES, active_final, range_join

#: The transaction type that the records of an entity have.
TRANSACTION_TYPES = {"deposits": "deposit", "withdrawals": "withdrawal"}
WALLET_KEY = ["batch_id", "brand", "type", "platform_part", "reference_part"]


def cleaned(value: Column | str) -> Column:
    """A key part: '' for null, without outer spaces, in lower case."""
    return F.lower(F.trim(F.coalesce(value, F.lit(""))))


def _type_of(entity: Column) -> Column:
    pairs = [F.lit(part) for pair in TRANSACTION_TYPES.items() for part in pair]
    return F.create_map(*pairs)[entity]


def wallet_batches(batch_runs: DataFrame) -> DataFrame:
    return batch_runs.filter(F.col("source_entity").isin(*TRANSACTION_TYPES))


def wallet_keys(records: DataFrame) -> DataFrame:
    """The key of every deposit and withdrawal record that has a reference id."""
    rows = records.filter(F.col("is_json") & F.col("source_entity").isin(*TRANSACTION_TYPES))
    keys = rows.select(
        "batch_id",
        F.col("brand_key").alias("brand"),
        _type_of(F.col("source_entity")).alias("type"),
        cleaned(P.text(F.col("doc"), "$.platform")).alias("platform_part"),
        cleaned(P.text(F.col("doc"), "$.reference_id")).alias("reference_part"),
    )
    return keys.filter("reference_part <> ''")


def missing_wallet_rows(batch_runs: DataFrame, final: DataFrame, keys: DataFrame) -> DataFrame:
    """(batch_id, id) of active rows of a batch's brand, type and window whose key the batch lacks.

    A row without a reference id matches no record, so every batch lacks it.
    """
    windows = wallet_batches(batch_runs).select(
        "batch_id", "brand_key", "requested_from", "requested_to", _type_of(F.col("source_entity")).alias("batch_type")
    )
    rows = active_final(final).select(
        "id",
        "brand",
        "transaction_date",
        cleaned("transaction_type").alias("type"),
        cleaned("platform").alias("platform_part"),
        cleaned("reference_id").alias("reference_part"),
    )
    scope = range_join(rows, windows, "brand", "transaction_date").filter("type = batch_type")
    return scope.join(keys, WALLET_KEY, "left_anti").select("batch_id", "id")


def listed_accounts(snapshots: DataFrame) -> DataFrame:
    """(batch_id, username) of every account that a complete list by registration time names."""
    usable = snapshots.filter(
        F.col("run_type").isin(SNAPSHOT_RUN_TYPES)
        & F.col("requested_from").isNotNull()
        & F.col("requested_to").isNotNull()
        & F.col("is_complete_snapshot")
        & F.col("pagination_complete")
        & ~F.col("status").isin("failed", "cancelled")
        & (F.col("date_field") == "registeredDate")
    )
    lines = usable.select("batch_id", F.explode("lines").alias("line"))
    doc = P.json_object(P.strip_ws(F.col("line")))
    return lines.select("batch_id", cleaned(P.text(doc, "$.player_username")).alias("username")).filter("username <> ''")


def missing_accounts(snapshots: DataFrame, final: DataFrame, listed: DataFrame) -> DataFrame:
    """(id, batch_id) of active accounts that a list covering their registration lacks; the earliest list counts."""
    windows = snapshots.join(listed, "batch_id", "left_semi")
    windows = windows.select("batch_id", "brand_key", "requested_from", "requested_to", "started_at")
    rows = active_final(final).select("id", "brand", "created_at", cleaned("player_username").alias("username"))
    absent = range_join(rows, windows, "brand", "created_at").join(listed, ["batch_id", "username"], "left_anti")
    first = absent.groupBy("id").agg(F.min(F.struct("started_at", "batch_id")).alias("first"))
    return first.select("id", "first.batch_id")


def sync_accounts(final: DataFrame, staged: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """One row per account of the final table or the staged records, with its newest values.

    Of several final rows of one account the newest counts, then the one with
    the smallest id.  A record replaces the values only if it is newer than the
    final row; a deleted account comes back when a batch that started at or
    after the deletion delivers it.  Missing times count as earliest.
    """
    account = ["brand", "player_username"]
    version = F.coalesce("source_updated_at", "created_at")
    age = F.struct(version.isNull().alias("unknown"), (-F.unix_micros(version)).alias("age"), "id")
    kept = final.withColumn("player_username", cleaned("player_username")).withColumn("version", version)
    kept = kept.groupBy(*account).agg(F.min_by(F.struct(*[c for c in kept.columns if c not in account]), age).alias("old"))

    ledger = batch_runs.groupBy("batch_id").agg(F.min("started_at").alias("started_at"))
    rows = staged.join(ledger, "batch_id", "left").withColumn("version", F.coalesce("source_updated_at", "source_created_at"))
    values = ["player_external_id", "status", "wallet_balance", "source_created_at", "source_updated_at"]
    newest = F.max(F.struct("version", "started_at", "batch_id", "s3_key", "line_no", *values)).alias("new")
    rows = rows.groupBy(F.col("brand_key").alias("brand"), cleaned("player_username").alias("player_username"))
    found = rows.agg(newest, F.max("started_at").alias("seen_at"))

    both = kept.join(found, account, "full")
    is_new = F.col("old").isNull()
    newer = F.col("new").isNotNull() & (is_new | F.coalesce(F.col("new.version") > F.col("old.version"), F.col("old.version").isNull() & F.col("new.version").isNotNull()))
    deleted = F.coalesce("old.is_source_deleted", F.lit(False))
    seen_since = F.col("old.source_deleted_at").isNull() | F.coalesce(F.col("seen_at") >= F.col("old.source_deleted_at"), F.lit(False))
    back = deleted & F.col("new").isNotNull() & seen_since

    def newest_of(name):
        return F.when(newer, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name)

    new_id = F.concat(F.lit("acc-"), F.substring(F.sha2(F.concat_ws("\x1f", *account), 256), 1, 32))
    marks = ["source_deleted_at", "source_deleted_batch_id", "source_delete_reason"]
    return both.select(
        F.coalesce("old.id", new_id).alias("id"),
        *account,
        newest_of("player_external_id"),
        newest_of("status"),
        newest_of("wallet_balance"),
        F.when(is_new, F.col("new.source_created_at")).otherwise(F.col("old.created_at")).alias("created_at"),
        newest_of("source_updated_at"),
        F.coalesce("new.batch_id", "old.last_seen_batch_id").alias("last_seen_batch_id"),
        (deleted & ~back).alias("is_source_deleted"),
        *[F.when(~back, F.col(f"old.{name}")).alias(name) for name in marks],
        F.when(back, F.col("seen_at")).otherwise(F.col("old.source_reactivated_at")).alias("source_reactivated_at"),
        F.when(back, F.col("new.batch_id")).otherwise(F.col("old.source_reactivated_batch_id")).alias("source_reactivated_batch_id"),
        is_new.alias("is_new"),
    )


def daily_statement(games: DataFrame, wallet: DataFrame) -> DataFrame:
    """Bets, payouts, deposits and withdrawals per brand, player and UTC day, from rows that are not deleted.

    Only approved wallet rows add to the amounts.  Rows without a username or
    date are left out.
    """
    none = F.lit(None).cast("decimal(18,4)")
    bets = active_final(games).select(
        "brand",
        "player_username",
        F.to_date("creation_date").alias("day"),
        F.lit(1).alias("bet"),
        "bet_amount",
        "payout_amount",
        none.alias("deposit_amount"),
        none.alias("withdrawal_amount"),
    )

    def approved(kind):
        return F.when((cleaned("status") == "approved") & (cleaned("transaction_type") == kind), F.col("amount"))

    moves = active_final(wallet).select(
        "brand",
        "player_username",
        F.to_date("transaction_date").alias("day"),
        F.lit(0).alias("bet"),
        none.alias("bet_amount"),
        none.alias("payout_amount"),
        approved("deposit").alias("deposit_amount"),
        approved("withdrawal").alias("withdrawal_amount"),
    )
    rows = bets.unionByName(moves).withColumn("player_username", cleaned("player_username"))
    rows = rows.filter("player_username <> '' AND day IS NOT NULL")
    amounts = ["bet_amount", "payout_amount", "deposit_amount", "withdrawal_amount"]
    totals = [F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,4)").alias(name) for name in amounts]
    return rows.groupBy("brand", "player_username", "day").agg(F.sum("bet").alias("bets"), *totals)
