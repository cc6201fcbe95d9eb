"""Pull configuration, windows, watermarks and the batch ledger.

These compute control tables from control tables; none of them launches or
times a job.  ``as_of`` is always an argument, so a rerun at the same time
gives the same windows and the same deterministic batch ids.

A feed is ``(source_system, brand_key, source_entity)``, compared exactly.
Control tables hold one row per feed (or per batch), so the joins between
them are small and feed tables are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.reconcile import SNAPSHOT_RUN_TYPES
from keelson.operators.reports import global_rank

FEED = ["source_system", "brand_key", "source_entity"]
DEFAULT_DATE_FIELD = "createdDate"
SUCCESS_STATUSES = ["s3_written", "queued", "processing", "completed"]
TERMINAL_PULL_STATUSES = ["completed", "failed", "api_empty"]
GAP_REASON = "api_dumper_failed"
GAP_SEVERITY = "critical"
BACKFILL_PRIORITY = 10
BACKFILL_REASON = "API Dumper failed; needs rerun"


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _minutes(col: str) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.col(col).cast("int"), F.lit(0))


def pull_worklist(configs: DataFrame, watermarks: DataFrame, rules: DataFrame) -> DataFrame:
    """Enabled feeds with their watermark and rule; a disabled rule drops a feed."""
    r = rules.select(
        *FEED,
        F.col("enabled").alias("_rule_enabled"),
        "source_batch_date_field",
        "allow_delete_reconciliation",
        "rolling_lookback_days",
        "lookback_slice_minutes",
    )
    w = watermarks.select(*FEED, "last_successful_to", "last_batch_id")
    joined = configs.filter(F.col("enabled")).join(r, FEED, "left").join(w, FEED, "left")
    return joined.filter(F.coalesce(F.col("_rule_enabled"), F.lit(True))).select(
        *FEED,
        "pull_frequency_minutes",
        "overlap_minutes",
        "safety_delay_minutes",
        "default_run_type",
        "s3_bucket",
        "source_batch_date_field",
        "allow_delete_reconciliation",
        "rolling_lookback_days",
        "lookback_slice_minutes",
        "last_successful_to",
        "last_batch_id",
    )


def pull_config_resolve(configs: DataFrame, rules: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Effective pull settings per enabled feed, whatever its rule's flag.

    The date field defaults to createdDate and deletes to off.  Optional
    request rows (the feed plus any of run_type, date_field) override.
    """
    r = rules.select(*FEED, "source_batch_date_field", "allow_delete_reconciliation")
    out = configs.filter(F.col("enabled")).join(r, FEED, "left")
    run_type = F.col("default_run_type")
    date_field = F.coalesce(F.col("source_batch_date_field"), F.lit(DEFAULT_DATE_FIELD))
    if requests is not None:
        req = requests.select(*FEED, F.col("run_type").alias("_req_run_type"), F.col("date_field").alias("_req_date_field"))
        out = out.join(req, FEED, "left")
        run_type = F.coalesce(F.col("_req_run_type"), run_type)
        date_field = F.coalesce(F.col("_req_date_field"), date_field)
    return out.select(
        *FEED,
        run_type.alias("run_type"),
        date_field.alias("date_field"),
        F.coalesce(F.col("allow_delete_reconciliation"), F.lit(False)).alias("allow_delete"),
        "pull_frequency_minutes",
        "overlap_minutes",
        "safety_delay_minutes",
        "s3_bucket",
        "s3_prefix",
    )


def pull_window(worklist: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Next window per feed: to = as_of - delay; from = mark - overlap, else to - frequency."""
    to = _ts(as_of) - _minutes("safety_delay_minutes")
    frm = F.when(F.col("last_successful_to").isNotNull(), F.col("last_successful_to") - _minutes("overlap_minutes")).otherwise(
        to - _minutes("pull_frequency_minutes")
    )
    return worklist.select(*FEED, frm.alias("window_from"), to.alias("window_to"))


def watermark_init(configs: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Empty watermarks for enabled feeds that have none yet."""
    new = configs.filter(F.col("enabled")).select(*FEED).distinct().join(watermarks.select(*FEED), FEED, "left_anti")
    return new.select(
        *FEED,
        F.lit(None).cast("timestamp").alias("last_successful_from"),
        F.lit(None).cast("timestamp").alias("last_successful_to"),
        F.lit(None).cast("string").alias("last_batch_id"),
        F.lit(None).cast("string").alias("last_s3_bucket"),
        F.lit(None).cast("string").alias("last_s3_key"),
        F.xxhash64(*FEED).alias("watermark_id"),
        F.current_timestamp().alias("updated_at"),
    )


def watermark_advance(watermarks: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Each feed's mark moved to its newest landed window, never backwards."""
    ok = batch_runs.filter(
        F.col("status").isin(SUCCESS_STATUSES)
        & F.col("s3_key").isNotNull()
        & F.col("requested_from").isNotNull()
        & F.col("requested_to").isNotNull()
    )
    best = ok.groupBy(*FEED).agg(
        F.max(F.struct("requested_to", "started_at", "batch_id", "requested_from", "s3_bucket", "s3_key")).alias("_c")
    )
    both = watermarks.join(best, FEED, "full")
    move = F.col("_c").isNotNull() & (F.col("last_successful_to").isNull() | (F.col("_c.requested_to") > F.col("last_successful_to")))
    return both.select(
        *FEED,
        F.when(move, F.col("_c.requested_from")).otherwise(F.col("last_successful_from")).alias("last_successful_from"),
        F.when(move, F.col("_c.requested_to")).otherwise(F.col("last_successful_to")).alias("last_successful_to"),
        F.when(move, F.col("_c.batch_id")).otherwise(F.col("last_batch_id")).alias("last_batch_id"),
        F.when(move, F.col("_c.s3_key")).otherwise(F.col("last_s3_key")).alias("last_s3_key"),
        F.when(move, F.col("_c.s3_bucket")).otherwise(F.col("last_s3_bucket")).alias("last_s3_bucket"),
        F.coalesce("watermark_id", F.xxhash64(*FEED)).alias("watermark_id"),
        F.when(move, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def batch_id_of(feed_cols: list[Column], frm: Column, to: Column) -> Column:
    """Deterministic batch id (uuid-shaped) of a feed and window."""
    h = F.sha2(F.concat_ws("\x1f", *feed_cols, F.date_format(frm, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.date_format(to, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def batch_register(windows: DataFrame, resolved: DataFrame) -> DataFrame:
    """A created batch and a started attempt for each computed window."""
    w = windows.join(resolved.select(*FEED, "run_type", "date_field"), FEED, "left")
    return w.select(
        batch_id_of([F.col(c) for c in FEED], F.col("window_from"), F.col("window_to")).alias("batch_id"),
        *FEED,
        "run_type",
        F.col("window_from").alias("requested_from"),
        F.col("window_to").alias("requested_to"),
        "date_field",
        F.lit("created").alias("status"),
        F.lit("started").alias("attempt_status"),
        F.coalesce(F.col("run_type").isin(SNAPSHOT_RUN_TYPES), F.lit(False)).alias("is_complete_snapshot"),
        F.lit(False).alias("pagination_complete"),
    )


def batch_status_fold(attempts: DataFrame) -> DataFrame:
    """Current attempt status, last error, file and completion per batch.

    The order is (started_at, pull_run_id); ``max_by`` and ``max`` of
    structs fold the attempts without a window, map-side.
    """
    a = attempts.filter(F.col("batch_id").isNotNull())
    order = F.struct("started_at", "pull_run_id")
    agg = a.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "pull_run_id", "status", "completed_at")).alias("_last"),
        F.max_by("error_message", F.when(F.col("error_message").isNotNull(), order)).alias("last_error"),
        F.max_by("s3_key", F.when(F.col("s3_key").isNotNull(), order)).alias("s3_key"),
    )
    return agg.select(
        "batch_id",
        "attempts",
        F.col("_last.status").alias("last_status"),
        "last_error",
        "s3_key",
        F.when(F.col("_last.status").isin(TERMINAL_PULL_STATUSES), F.col("_last.completed_at")).alias("completed_at"),
    )


def _failed_pulls(attempts: DataFrame) -> DataFrame:
    return attempts.filter(
        (F.col("status") == "failed") & F.col("requested_from").isNotNull() & F.col("requested_to").isNotNull()
    )


def failure_gaps(attempts: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """A critical gap per failed pull, resolved by a later covering batch.

    The resolving batch is of the same feed, completed, started after the
    failed attempt, and its window contains the gap; the earliest
    completion wins.  Gaps and batches join on the feed, a small equi-join.
    """
    f = _failed_pulls(attempts).select(
        "pull_run_id",
        *FEED,
        F.col("requested_from").alias("gap_from"),
        F.col("requested_to").alias("gap_to"),
        F.col("batch_id").alias("related_batch_id"),
        "error_message",
        F.col("started_at").alias("_failed_at"),
    )
    done = batch_runs.filter(F.col("status") == "completed").select(
        *FEED, F.col("requested_from").alias("_bf"), F.col("requested_to").alias("_bt"),
        F.col("started_at").alias("_bs"), F.col("completed_at").alias("_bc"),
    )
    cond = [f[c] == done[c] for c in FEED] + [
        done["_bs"] > f["_failed_at"],
        done["_bf"] <= f["gap_from"],
        done["_bt"] >= f["gap_to"],
        done["_bc"].isNotNull(),
    ]
    resolved = f.join(done, cond, "inner").groupBy("pull_run_id").agg(F.min("_bc").alias("resolved_at"))
    details = F.to_json(F.struct(F.col("error_message")), {"ignoreNullFields": "false"})
    return f.join(resolved, "pull_run_id", "left").select(
        "pull_run_id",
        *FEED,
        "gap_from",
        "gap_to",
        F.lit(GAP_REASON).alias("reason_code"),
        F.lit(GAP_SEVERITY).alias("severity"),
        "related_batch_id",
        details.alias("details"),
        "resolved_at",
    )


def backfill_requests(attempts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One pending high-priority backfill per failed feed window, from its first failure."""
    f = _failed_pulls(attempts)
    first = f.groupBy(*FEED, "requested_from", "requested_to").agg(
        F.min(F.struct("started_at", "pull_run_id", "batch_id", "error_message")).alias("_f")
    )
    out = first.select(
        *FEED,
        F.col("requested_from").alias("backfill_from"),
        F.col("requested_to").alias("backfill_to"),
        F.lit("pending").alias("status"),
        F.lit(BACKFILL_PRIORITY).alias("priority"),
        F.lit(BACKFILL_REASON).alias("reason"),
        F.col("_f.batch_id").alias("batch_id"),
        F.col("_f.error_message").alias("error_message"),
        F.col("_f.started_at").alias("requested_at"),
    )
    if existing is not None:
        out = out.join(existing.select(*FEED, "backfill_from", "backfill_to"), FEED + ["backfill_from", "backfill_to"], "left_anti")
    return out


def backfill_worklist(requests: DataFrame, gaps: DataFrame) -> DataFrame:
    """Pending requests not yet covered by a resolved gap, ranked."""
    covered = gaps.filter(F.col("resolved_at").isNotNull()).select(
        *FEED, F.col("gap_from").alias("backfill_from"), F.col("gap_to").alias("backfill_to")
    )
    todo = requests.filter(F.col("status") == "pending").join(covered, FEED + ["backfill_from", "backfill_to"], "left_anti")
    order = ["priority", "requested_at", "brand_key", "source_entity", "backfill_from", "source_system", "backfill_to"]
    return global_rank(todo, [F.col(name) for name in order]).select("rank", *FEED, "backfill_from", "backfill_to", "priority")


def lookback_slices(rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trailing lookback of each enabled rule cut into aligned snapshot slices."""
    r = rules.filter(F.col("enabled") & (F.col("lookback_slice_minutes") > 0))
    step_us = F.col("lookback_slice_minutes").cast("long") * F.lit(60_000_000)
    end_us = F.floor(F.unix_micros(_ts(as_of)) / step_us) * step_us
    start_us = end_us - F.col("rolling_lookback_days").cast("long") * F.lit(86_400_000_000)
    r = r.withColumns({"_end": end_us.cast("long"), "_start": start_us.cast("long"), "_step": step_us})
    r = r.filter(F.col("_start") < F.col("_end"))
    t = F.explode(F.sequence(F.col("_start"), F.col("_end") - F.lit(1), F.col("_step")))
    s = r.select(*FEED, "_step", t.alias("_t"))
    return s.select(
        *FEED,
        F.timestamp_micros(F.col("_t")).alias("slice_from"),
        F.timestamp_micros(F.col("_t") + F.col("_step")).alias("slice_to"),
    )


def due_scopes(slices: DataFrame, rules: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Uncovered lookback slices per feed, oldest first, capped by the rule."""
    covered = batch_runs.filter(
        F.col("run_type").isin(SNAPSHOT_RUN_TYPES)
        & (F.col("status") == "completed")
        & F.col("is_complete_snapshot")
        & F.col("pagination_complete")
    ).select("brand_key", "source_entity", F.col("requested_from").alias("slice_from"), F.col("requested_to").alias("slice_to"))
    due = slices.join(covered, ["brand_key", "source_entity", "slice_from", "slice_to"], "left_anti")
    cap = rules.filter(F.col("enabled")).select(*FEED, "max_lookback_slices_per_run")
    due = due.join(cap, FEED, "inner")
    w = Window.partitionBy(*FEED).orderBy("slice_from")
    ranked = due.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= F.col("max_lookback_slices_per_run")).select(*FEED, "slice_from", "slice_to", "rank")


#: Default rules by entity: date field of the source, scope column, key fields, final table, staging table, deletes allowed.
DEFAULT_RULES = [
    ("gameTx", "createdDate", "creationDate", ["brand_key", "platform", "external_id"], "gameTX", "game_tx", True),
    ("deposits", "transactionDate", "transactionDate", ["brand_key", "platform", "reference_id"], "walletTx", "wallet_tx", True),
    ("withdrawals", "transactionDate", "transactionDate", ["brand_key", "platform", "reference_id"], "walletTx", "wallet_tx", True),
    ("players", "registeredDate", "createdAt", ["brand_key", "normalized_username"], "AccountDetails", "players", False),
]


def seed_rules(configs: DataFrame, rules: DataFrame) -> DataFrame:
    """All existing rules unchanged, plus the default rule of every configured feed that has none."""
    schema = (
        "source_entity string, source_batch_date_field string, final_scope_date_column string, business_key_fields array<string>, "
        "final_table string, staging_table string, allow_delete_reconciliation boolean"
    )
    defaults = configs.sparkSession.createDataFrame(DEFAULT_RULES, schema)
    new = configs.select(*FEED).distinct().join(rules.select(*FEED), FEED, "left_anti").join(defaults, "source_entity")
    settings = {
        "final_schema": "final_consolidated",
        "current_pull_frequency_minutes": 5,
        "current_overlap_minutes": 10,
        "safety_delay_minutes": 5,
        "rolling_lookback_days": 3,
        "lookback_slice_minutes": 60,
        "max_lookback_slices_per_run": 2,
        "soft_delete_only": True,
        "require_complete_snapshot": True,
        "enabled": True,
    }
    new = new.withColumns({name: F.lit(value) for name, value in settings.items()})
    new = new.withColumns({"rule_id": F.xxhash64(*FEED), "created_at": F.current_timestamp(), "updated_at": F.current_timestamp()})
    return rules.unionByName(new, allowMissingColumns=True)


CONFIG_OVERWRITE = ["api_endpoint", "default_run_type", "s3_bucket", "s3_prefix"]
CONFIG_COLUMNS = [
    "api_endpoint",
    "pull_frequency_minutes",
    "overlap_minutes",
    "safety_delay_minutes",
    "default_run_type",
    "s3_bucket",
    "s3_prefix",
    "enabled",
]


def config_upsert(configs: DataFrame, incoming: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Merge incoming pull configs: listed columns overwritten and the feed
    re-enabled; new feeds inserted with all incoming values."""
    now = _ts(as_of) if as_of is not None else F.current_timestamp()
    old = configs.select(*FEED, *[F.col(c).alias(f"_o_{c}") for c in CONFIG_COLUMNS + ["config_id", "created_at", "updated_at"]])
    new = incoming.select(*FEED, *[F.col(c).alias(f"_n_{c}") for c in CONFIG_COLUMNS if c != "enabled"])
    both = old.join(new, FEED, "full")
    has_old = F.col("_o_pull_frequency_minutes").isNotNull() | F.col("_o_default_run_type").isNotNull()
    has_new = F.col("_n_default_run_type").isNotNull() | F.col("_n_pull_frequency_minutes").isNotNull()
    cols = {}
    for c in CONFIG_COLUMNS:
        if c == "enabled":
            cols[c] = F.when(has_new, F.lit(True)).otherwise(F.col("_o_enabled"))
        elif c in CONFIG_OVERWRITE:
            cols[c] = F.when(has_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}"))
        else:
            cols[c] = F.when(has_old, F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}"))
    cols["updated_at"] = F.when(has_new, now).otherwise(F.col("_o_updated_at"))
    cols["config_id"] = F.coalesce("_o_config_id", F.xxhash64(*FEED))
    cols["created_at"] = F.coalesce("_o_created_at", now)
    return both.select(*FEED, *[column.alias(name) for name, column in cols.items()])


def feed_health(
    configs: DataFrame, watermarks: DataFrame, attempts: DataFrame, batch_runs: DataFrame, gaps: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Per enabled feed: watermark lag, failed pulls, open gaps, latest batch status."""
    feeds = configs.filter(F.col("enabled")).select(*FEED).distinct()
    lag = watermarks.select(
        *FEED,
        F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros(F.col("last_successful_to"))) / F.lit(60_000_000)).cast("long").alias("lag_minutes"),
    )
    failed = attempts.filter(F.col("status") == "failed").groupBy(*FEED).agg(F.count(F.lit(1)).alias("failed_pulls"))
    open_ = gaps.filter(F.col("resolved_at").isNull()).groupBy(*FEED).agg(F.count(F.lit(1)).alias("open_gaps"))
    last = batch_runs.groupBy(*FEED).agg(F.max(F.struct("started_at", "batch_id", "status")).alias("_l"))
    out = feeds.join(lag, FEED, "left").join(failed, FEED, "left").join(open_, FEED, "left").join(last, FEED, "left")
    return out.select(
        *FEED,
        "lag_minutes",
        F.coalesce(F.col("failed_pulls"), F.lit(0)).cast("long").alias("failed_pulls"),
        F.coalesce(F.col("open_gaps"), F.lit(0)).cast("long").alias("open_gaps"),
        F.col("_l.status").alias("last_batch_status"),
    )
