"""Jobs over the pull configuration, watermarks and batch ledger.

Jobs that depend on the clock take ``as_of``; without one they use the
current time, truncated to the minute.  Jobs that change a control table write
it under ``out_dir`` (default: a new folder under the checkpoint root), where
the next run finds it; a second run with the same input adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import control, reports
from keelson.plans.context import Context
from keelson.session import append_table, replace_table, work_dir


def _as_of(as_of: dt.datetime | None) -> dt.datetime:
    if as_of is not None:
        return as_of
    now = dt.datetime.now(dt.timezone.utc).replace(second=0, microsecond=0)
    return now


def pull_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled feeds to pull, with their watermark and rule."""
    ctx = Context(spark, tables_dir)
    return control.pull_worklist(ctx.feed_configs, ctx.watermarks, ctx.batch_rules)


def pull_config_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective pull settings of every enabled feed."""
    ctx = Context(spark, tables_dir)
    return control.pull_config_resolve(ctx.feed_configs, ctx.batch_rules)


def pull_window(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Next pull window of every worklist feed at as_of."""
    ctx = Context(spark, tables_dir)
    return control.pull_window(control.pull_worklist(ctx.feed_configs, ctx.watermarks, ctx.batch_rules), _as_of(as_of))


def watermark_init(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append an empty watermark for every enabled feed lacking one; returns the appended table."""
    ctx = Context(spark, tables_dir)
    new = control.watermark_init(ctx.feed_configs, ctx.watermarks)
    table = append_table(new, f"{out_dir or work_dir(spark, 'watermark-init')}/watermarks", control.FEED)
    return table.select(*control.FEED, "last_successful_from", "last_successful_to", "last_batch_id")


def watermark_advance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the watermarks moved to the newest landed window of each feed."""
    ctx = Context(spark, tables_dir)
    moved = control.watermark_advance(ctx.watermarks, ctx.batch_runs)
    table = replace_table(moved, f"{out_dir or work_dir(spark, 'watermark-advance')}/watermarks")
    return table.select(*control.FEED, "last_successful_from", "last_successful_to", "last_batch_id", "last_s3_key")


def batch_register(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Append ledger and attempt rows for the windows computed at as_of; returns both side by side."""
    ctx = Context(spark, tables_dir)
    out = out_dir or work_dir(spark, "batch-register")
    worklist = control.pull_worklist(ctx.feed_configs, ctx.watermarks, ctx.batch_rules)
    windows = control.pull_window(worklist, _as_of(as_of))
    batches = control.batch_register(windows, control.pull_config_resolve(ctx.feed_configs, ctx.batch_rules))
    ledger = append_table(batches.drop("attempt_status"), f"{out}/batch_runs", ["batch_id"])
    attempts = batches.select("batch_id", *control.FEED, "run_type", "requested_from", "requested_to", "attempt_status")
    attempts = append_table(attempts.withColumnRenamed("attempt_status", "status"), f"{out}/pull_attempts", ["batch_id"])
    started = attempts.select("batch_id", F.col("status").alias("attempt_status")).distinct()
    return ledger.join(started, "batch_id").select(*batches.columns)


def batch_status_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current attempt status, last error, file and completion per batch."""
    return control.batch_status_fold(Context(spark, tables_dir).pull_attempts)


def failure_gaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log the critical gaps of failed pulls and when a later batch resolved them; returns the current state.

    The log is append-only: a gap resolved since the last run gets a second row.
    """
    ctx = Context(spark, tables_dir)
    path = f"{out_dir or work_dir(spark, 'failure-gaps')}/pull_gaps"
    gaps = control.failure_gaps(ctx.pull_attempts, ctx.batch_runs).withColumn("is_resolved", F.col("resolved_at").isNotNull())
    log = append_table(gaps, path, ["pull_run_id", "is_resolved"])
    resolved = log.filter("is_resolved").select("pull_run_id")
    return log.filter("is_resolved").unionByName(log.filter("NOT is_resolved").join(resolved, "pull_run_id", "left_anti")).drop("is_resolved")


def backfill_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request one pending backfill per failed feed window not requested yet; returns all requests."""
    requests = control.backfill_requests(Context(spark, tables_dir).pull_attempts)
    path = f"{out_dir or work_dir(spark, 'backfill-requests')}/backfill_requests"
    return append_table(requests, path, [*control.FEED, "backfill_from", "backfill_to"]).drop("requested_at")


def backfill_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked backfills still to run."""
    ctx = Context(spark, tables_dir)
    requests = control.backfill_requests(ctx.pull_attempts)
    gaps = control.failure_gaps(ctx.pull_attempts, ctx.batch_runs)
    return control.backfill_worklist(requests, gaps)


def lookback_slices(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Aligned snapshot slices of each enabled rule's trailing lookback."""
    return control.lookback_slices(Context(spark, tables_dir).batch_rules, _as_of(as_of))


def due_scopes(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Due snapshot scopes per feed, oldest first, capped per run."""
    ctx = Context(spark, tables_dir)
    slices = control.lookback_slices(ctx.batch_rules, _as_of(as_of))
    return control.due_scopes(slices, ctx.batch_rules, ctx.batch_runs)


def feed_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per enabled feed: lag, failed pulls, open gaps, latest batch status."""
    ctx = Context(spark, tables_dir)
    gaps = control.failure_gaps(ctx.pull_attempts, ctx.batch_runs)
    return control.feed_health(ctx.feed_configs, ctx.watermarks, ctx.pull_attempts, ctx.batch_runs, gaps, _as_of(as_of))


def config_upsert(spark: SparkSession, tables_dir: str, incoming: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the config table with incoming pull-config rows merged in."""
    merged = control.config_upsert(Context(spark, tables_dir).feed_configs, incoming)
    table = replace_table(merged, f"{out_dir or work_dir(spark, 'config-upsert')}/feed_configs")
    return table.select(*control.FEED, *control.CONFIG_COLUMNS, "updated_at")


def rule_seed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rule table with a default rule for every configured feed that had none."""
    ctx = Context(spark, tables_dir)
    merged = replace_table(control.seed_rules(ctx.feed_configs, ctx.batch_rules), f"{out_dir or work_dir(spark, 'rule-seed')}/batch_rules")
    settings = ["source_batch_date_field", "final_scope_date_column", "business_key_fields", "final_table", "staging_table"]
    return merged.select(*control.FEED, *settings, "allow_delete_reconciliation", "rolling_lookback_days", "enabled")


def latest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest batches."""
    return reports.latest_batches(Context(spark, tables_dir).batch_runs)


def failed_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed pull attempts, newest first."""
    return reports.failed_pulls(Context(spark, tables_dir).pull_attempts)


def watermark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All watermarks, most recently moved first."""
    return reports.watermark_report(Context(spark, tables_dir).watermarks)


def open_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved pull gaps, newest first."""
    ctx = Context(spark, tables_dir)
    return reports.open_gaps(control.failure_gaps(ctx.pull_attempts, ctx.batch_runs))


def pending_backfills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending backfill requests by priority, then age."""
    return reports.pending_backfills(control.backfill_requests(Context(spark, tables_dir).pull_attempts))


def recent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 most recently landed data files."""
    from keelson.sources import landed

    ctx = Context(spark, tables_dir)
    registry = landed.file_registry(ctx.landed_lines, ctx.landed_objects)
    return reports.recent_files(registry, ctx.landed_objects)


def config_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull configurations by brand and entity."""
    return reports.config_listing(Context(spark, tables_dir).feed_configs)
