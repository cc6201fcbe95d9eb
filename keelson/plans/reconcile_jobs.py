"""Jobs of snapshot delete detection, each reading a folder of tables.

Every function takes a session and the folder holding the tables and
returns the job's result as a DataFrame.  Jobs that change tables write them
under ``out_dir`` (default: a new folder under the checkpoint root); running
one again with the same folder adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.keys import business_key as make_business_key
from keelson.operators import reconcile
from keelson.plans.context import Context
from keelson.session import append_table, replace_table, work_dir


def active_in_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active final game rows inside each snapshot batch's brand and window."""
    ctx = Context(spark, tables_dir)
    return ctx.scope.select("batch_id", "id", "creation_date")


def missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope final rows absent from their snapshot, permitted or not."""
    ctx = Context(spark, tables_dir)
    return ctx.missing.select("batch_id", "id", "brand", "platform", "external_id", "creation_date")


def delete_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each gameTx batch may delete final rows, or why it is skipped."""
    ctx = Context(spark, tables_dir)
    return ctx.gate.select("batch_id", "may_delete", "skip_reason")


def delete_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the final rows that a permitted snapshot lacks; returns the history table."""
    out = out_dir or work_dir(spark, "delete-history")
    return append_table(Context(spark, tables_dir).history(), f"{out}/delete_history", ["batch_id", "final_game_tx_id"])


def _archive_and_flag(spark: SparkSession, tables_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Write the history first, then the final table flagged from it."""
    out = out_dir or work_dir(spark, "source-deletes")
    history = delete_history(spark, tables_dir, out)
    final = Context(spark, tables_dir).final_game_tx
    return history, replace_table(reconcile.soft_delete(final, history), f"{out}/final_game_tx")


def soft_delete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final table's delete marks after archiving and flagging what the source deleted."""
    _, flagged = _archive_and_flag(spark, tables_dir, out_dir)
    return flagged.select("id", "is_source_deleted", "source_deleted_batch_id", "source_delete_reason", "source_deleted_at")


def source_deletes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive and flag the final game rows the source deleted; each with its earliest permitted batch."""
    history, _ = _archive_and_flag(spark, tables_dir, out_dir)
    renamed = {"final_game_tx_id": "id", "brand_key": "brand"}
    return history.withColumnsRenamed(renamed).select("id", "batch_id", "brand", "platform", "external_id", "creation_date")


def rule_driven_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing final rows by each rule's key fields, scope column and permission."""
    ctx = Context(spark, tables_dir)
    return reconcile.rule_driven_reconcile(ctx.batch_runs, ctx.batch_rules, ctx.final_game_tx, ctx.records, ctx.routes)


def snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per permitted snapshot: keys in both, only in final, only in snapshot."""
    ctx = Context(spark, tables_dir)
    keys = ctx.present_keys
    return reconcile.snapshot_drift(ctx.scope, keys, ctx.gate)


def source_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct business keys per gameTx batch with scope and last occurrence."""
    ctx = Context(spark, tables_dir)
    return reconcile.source_batch_keys(ctx.records, ctx.routes, ctx.batch_runs)


def business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised business key of every final game row."""
    final = Context(spark, tables_dir).final_game_tx
    return final.select("id", make_business_key(F.col("brand"), F.col("platform"), F.col("external_id")).alias("business_key"))
