"""Jobs of the upsert, the change log and the per-batch counters.

Jobs that change tables write them under ``out_dir`` (default: a new folder
under the checkpoint root), history before final rows; running one again with
the same folder adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import cdc, counts, merge, quality, reconcile, reports
from keelson.plans.context import Context
from keelson.session import append_table, materialize, replace_table, work_dir


def _plan(ctx: Context) -> DataFrame:
    return merge.upsert_plan(ctx.staged_game_rows, ctx.batch_runs, ctx.final_game_tx)


def _keep_versions(plan: DataFrame, out: str) -> DataFrame:
    return append_table(merge.version_history(plan), f"{out}/version_history", ["id", "valid_to"])


def _upsert(ctx: Context, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Save the plan, then the versions it supersedes, then the new final table; returns plan and table."""
    out = out_dir or work_dir(ctx.spark, "upsert")
    plan = materialize(_plan(ctx), "upsert-plan")
    _keep_versions(plan, out)
    return plan, replace_table(merge.apply_upsert(ctx.final_game_tx, plan), f"{out}/final_game_tx")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest staged version of every game key by source time."""
    ctx = Context(spark, tables_dir)
    return merge.latest_per_key(ctx.staged_game_rows, ctx.batch_runs)


def final_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the upserted final table; returns insert, update, duplicate, stale or reactivate per staged row."""
    ctx = Context(spark, tables_dir)
    plan, _ = _upsert(ctx, out_dir)
    return merge.final_upsert(ctx.staged_game_rows, ctx.batch_runs, ctx.final_game_tx, plan)


def reactivate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The written final table's rows whose key came back, with cleared delete marks."""
    plan, final = _upsert(Context(spark, tables_dir), out_dir)
    back = merge.reactivations(plan)
    return final.join(back.select("id"), "id", "left_semi").select(*back.columns)


def version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the superseded versions of the final rows that the upsert updates; returns the history table."""
    return _keep_versions(_plan(Context(spark, tables_dir)), out_dir or work_dir(spark, "version-history"))


def delete_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one delete-step audit row per gameTx batch; returns the audit table."""
    ctx = Context(spark, tables_dir)
    audit = counts.delete_audit(ctx.batch_runs, ctx.gate, ctx.scope, ctx.history()).drop("started_at")
    return append_table(audit, f"{out_dir or work_dir(spark, 'delete-audit')}/delete_audit", ["batch_id"])


def batch_counters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill the ledger's record, quarantine and upsert counters; returns them per batch."""
    ctx = Context(spark, tables_dir)
    # Read twice; checking and mapping payloads costs more than writing the rows.
    staged = materialize(ctx.staged_game_rows, "staged")
    actions = merge.final_upsert(staged, ctx.batch_runs, ctx.final_game_tx)
    counters = counts.batch_counters(ctx.batch_runs, ctx.records, quality.quarantine_rows(ctx.checked), actions)
    filled = [name for name in counters.columns if name != "batch_id"]
    ledger = ctx.batch_runs.drop(*filled).join(counters.distinct(), "batch_id", "left")
    return replace_table(ledger, f"{out_dir or work_dir(spark, 'batch-counters')}/batch_runs").select(*counters.columns)


def count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of API, file, staged and key counts per gameTx batch."""
    ctx = Context(spark, tables_dir)
    keys = reconcile.source_batch_keys(ctx.records, ctx.routes, ctx.batch_runs)
    staged = quality.valid_rows(ctx.checked)
    return counts.count_reconciliation(ctx.batch_runs, ctx.records, staged, keys)


def approx_keys_per_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct business keys per game batch."""
    ctx = Context(spark, tables_dir)
    keys = reconcile.game_keys(ctx.records, ctx.routes)
    keys = keys.filter(keys.external_id.isNotNull() & (keys.external_id != ""))
    return counts.approx_keys_per_scope(keys)


def scope_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and last outcome of every snapshot scope."""
    ctx = Context(spark, tables_dir)
    audit = counts.delete_audit(ctx.batch_runs, ctx.gate, ctx.scope, ctx.history())
    return counts.scope_run_stats(ctx.batch_runs, audit)


def recent_delete_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest delete-audit rows."""
    ctx = Context(spark, tables_dir)
    return reports.recent_delete_audits(counts.delete_audit(ctx.batch_runs, ctx.gate, ctx.scope, ctx.history()))


def recent_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest delete-history rows."""
    ctx = Context(spark, tables_dir)
    return reports.recent_deletes(ctx.history(), ctx.batch_runs)


def cdc_apply_deletes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive and flag the active final rows named by change-log delete events; returns those rows."""
    ctx = Context(spark, tables_dir)
    out = out_dir or work_dir(spark, "cdc-deletes")
    found = materialize(cdc.cdc_delete_matches(ctx.final_game_tx, cdc.delete_events(ctx.change_events)), "cdc-matches")
    append_table(cdc.cdc_history(found, ctx.final_game_tx), f"{out}/delete_history", ["batch_id", "final_game_tx_id"])
    replace_table(cdc.flag_cdc_deletes(ctx.final_game_tx, found), f"{out}/final_game_tx")
    return found


def cdc_api_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version per game key from change events and API pulls."""
    ctx = Context(spark, tables_dir)
    latest = merge.latest_versions(ctx.staged_game_rows, ctx.batch_runs)
    return cdc.cdc_api_merge(cdc.game_events(ctx.change_events), latest)


def delete_status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current delete marks of the final rows the change log deletes."""
    ctx = Context(spark, tables_dir)
    return cdc.delete_status_lookup(ctx.final_game_tx, cdc.delete_events(ctx.change_events))
