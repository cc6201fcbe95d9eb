"""Delete detection by complete snapshot.

A complete snapshot batch lists every record of one brand and time window.
An active final row of that brand whose creation time falls in the window,
and whose key the snapshot lacks, was deleted at the source.  The flow is

    snapshot batches -> active_in_scope -> missing_keys
                     -> delete_gate     -> delete_history -> soft_delete

All matching is set-based: one binned range join puts final rows in the
windows of every batch at once, and one anti join per key policy finds the
missing keys of all batches together.  Batches stay apart because
``batch_id`` is always part of the join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.keys import business_key, platform_key
from keelson.operators.adapters import enabled_routes, game_key_columns

SNAPSHOT_RUN_TYPES = ["createddate_snapshot", "manual_replay_snapshot"]
GAME_ENTITY = "gameTx"
DELETE_REASON = "missing_from_createddate_snapshot"
DELETE_METHOD = "soft_delete_before_final_upsert"

# Width of the time buckets used to equi-join rows to windows.  Snapshot
# windows are an hour long by default, so most windows touch one or two
# buckets and a row meets only the windows around its own time.
BUCKET_SECONDS = 3600

FINAL_KEY_COLUMNS = ["id", "brand", "platform", "external_id", "creation_date"]


def game_batches(batch_runs: DataFrame) -> DataFrame:
    return batch_runs.filter(F.col("source_entity") == GAME_ENTITY)


def snapshot_batches(batch_runs: DataFrame) -> DataFrame:
    """gameTx batches of a snapshot run type with both window ends set."""
    return game_batches(batch_runs).filter(
        F.col("run_type").isin(SNAPSHOT_RUN_TYPES) & F.col("requested_from").isNotNull() & F.col("requested_to").isNotNull()
    )


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def window_bounds(windows: DataFrame, start: str = "requested_from", end: str = "requested_to"):
    """Overall [min start, max end) of a window table, collected as one row."""
    row = windows.agg(F.min(start).alias("lo"), F.max(end).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def range_join(
    rows: DataFrame,
    windows: DataFrame,
    row_brand: str,
    row_time: str,
    start: str = "requested_from",
    end: str = "requested_to",
    window_brand: str = "brand_key",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Rows whose brand equals the window's and whose time is in [start, end).

    Each window is exploded into the time buckets it covers and joined to
    the single bucket of each row, so the join is an equi-join on
    (brand, bucket) plus the exact range condition.  A brand with most of
    the rows still spreads over all of its buckets; an empty or inverted
    window produces no bucket and matches nothing.
    """
    width = bucket_seconds * 1_000_000
    win = windows.filter(F.col(end) > F.col(start)).withColumn(
        "_bucket",
        F.explode(
            F.sequence(_bucket(F.col(start), width), F.floor((F.unix_micros(F.col(end)) - 1) / F.lit(width)).cast("long"))
        ),
    )
    win = win.withColumnRenamed(window_brand, "_w_brand")
    r = rows.filter(F.col(row_time).isNotNull()).withColumn("_bucket", _bucket(F.col(row_time), width))
    cond = (
        (r[row_brand] == win["_w_brand"])
        & (r["_bucket"] == win["_bucket"])
        & (r[row_time] >= win[start])
        & (r[row_time] < win[end])
    )
    return r.join(win, cond, "inner").drop(win["_bucket"]).drop(r["_bucket"]).drop("_w_brand")


def active_final(final: DataFrame) -> DataFrame:
    return final.filter(~F.col("is_source_deleted"))


def prune_to_windows(final: DataFrame, windows: DataFrame, time_col: str = "creation_date") -> DataFrame:
    """Restrict the final table to the overall span of the windows.

    The two literal bounds reach the Parquet scan as pushed filters, so row
    groups (or date partitions) outside every window are never read.
    """
    lo, hi = window_bounds(windows)
    if lo is None or hi is None:
        return final.limit(0)
    return final.filter((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi)))


def active_in_scope(
    snapshots: DataFrame,
    final: DataFrame,
    time_col: str = "creation_date",
    columns: list[str] | None = None,
    prune: bool = True,
) -> DataFrame:
    """(batch, final row) pairs: active rows of the batch's brand in its window."""
    cols = columns or FINAL_KEY_COLUMNS
    windows = snapshots.select("batch_id", "brand_key", "requested_from", "requested_to")
    rows = active_final(final)
    if prune:
        rows = prune_to_windows(rows, windows, time_col)
    rows = rows.select(*dict.fromkeys(cols + [time_col]))
    return range_join(rows, windows, "brand", time_col).select("batch_id", *dict.fromkeys(cols + [time_col]))


def game_keys(records: DataFrame, routes: DataFrame) -> DataFrame:
    """(batch, platform, external_id) of every gameTx-layout record, as written.

    The layout is the one routed for the record's brand and entity gameTx.
    """
    game_routes = enabled_routes(routes).filter(F.col("source_entity") == GAME_ENTITY).select("brand_key", "adapter")
    parsed = records.filter(F.col("is_json")).select("batch_id", "brand_key", "s3_key", "line_no", "doc")
    routed = parsed.join(game_routes, "brand_key", "inner")
    keys = game_key_columns(F.col("doc"), F.col("adapter"))
    return routed.select("batch_id", "brand_key", "s3_key", "line_no", keys["platform"].alias("platform"), keys["external_id"].alias("external_id"))


def present_keys(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Exact keys present in each batch: (batch_id, pk, external_id)."""
    return game_keys(records, routes).select(
        "batch_id", platform_key(F.col("platform")).alias("pk"), "external_id"
    )


def missing_keys(scope: DataFrame, keys: DataFrame) -> DataFrame:
    """In-scope final rows whose exact key is absent from their batch.

    ``coalesce(platform, '')`` and external_id must be equal; a NULL
    external id never matches, so such rows are always missing.
    """
    s = scope.withColumn("pk", platform_key(F.col("platform")))
    return s.join(keys, ["batch_id", "pk", "external_id"], "left_anti").drop("pk")


def batch_record_counts(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Per key batch id: records, and records with a non-empty gameTx id."""
    raw = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    keyed = (
        game_keys(records, routes)
        .filter(F.col("external_id").isNotNull() & (F.col("external_id") != ""))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("keyed_rows"))
    )
    return raw.join(keyed, "batch_id", "full")


def rule_per_entity(rules: DataFrame) -> DataFrame:
    """One rule per (brand, entity), whatever its source_system spelling.

    Should two rules exist for one pair, deletes are allowed only when both
    allow them.
    """
    return rules.groupBy("brand_key", "source_entity").agg(
        F.min(F.col("enabled") & F.col("allow_delete_reconciliation")).alias("rule_allows"),
        F.min_by("source_batch_date_field", "rule_id").alias("rule_date_field"),
        F.min_by("final_scope_date_column", "rule_id").alias("rule_scope_column"),
    )


def delete_gate(batch_runs: DataFrame, rules: DataFrame, counts: DataFrame) -> DataFrame:
    """may_delete and the first skip reason of every gameTx batch."""
    return entity_gate(game_batches(batch_runs), rules, counts)


def entity_gate(batches: DataFrame, rules: DataFrame, counts: DataFrame) -> DataFrame:
    """may_delete and the first skip reason of every given batch, by the rule of its own entity."""
    b = batches.join(rule_per_entity(rules), ["brand_key", "source_entity"], "left")
    b = b.join(counts, "batch_id", "left")
    raw = F.coalesce(F.col("raw_rows"), F.lit(0))
    keyed = F.coalesce(F.col("keyed_rows"), F.lit(0))
    reason = (
        F.when(~F.col("run_type").isin(SNAPSHOT_RUN_TYPES), F.lit("not_snapshot_run_type"))
        .when(F.col("requested_from").isNull() | F.col("requested_to").isNull(), F.lit("no_window"))
        .when(~F.col("is_complete_snapshot") | ~F.col("pagination_complete"), F.lit("incomplete_snapshot"))
        .when(F.col("status").isin("failed", "cancelled"), F.lit("bad_status"))
        .when(F.col("rule_allows").isNull() | ~F.col("rule_allows"), F.lit("delete_not_allowed"))
        .when(~F.col("date_field").eqNullSafe(F.col("rule_date_field")), F.lit("date_field_mismatch"))
        .when(raw == 0, F.lit("no_raw_rows"))
        .when(keyed == 0, F.lit("no_staged_rows"))
    )
    return b.select(
        "batch_id",
        reason.isNull().alias("may_delete"),
        reason.alias("skip_reason"),
        raw.alias("raw_rows"),
        keyed.alias("keyed_rows"),
        "started_at",
    )


def first_permitted(missing: DataFrame, gate: DataFrame) -> DataFrame:
    """Missing rows of permitted batches; a row missing from several batches
    is archived by the earliest (started_at, batch_id) only."""
    permitted = gate.filter("may_delete").select("batch_id", "started_at")
    m = missing.join(permitted, "batch_id", "inner")
    first = m.groupBy("id").agg(F.min(F.struct("started_at", "batch_id")).alias("_first"))
    return first.select("id", F.col("_first.batch_id").alias("batch_id"))


def delete_history(archived: DataFrame, final: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """History rows: the full pre-delete image of every archived final row."""
    when = F.lit(processed_at) if processed_at is not None else F.current_timestamp()
    image = F.to_json(F.struct(*[F.col(c) for c in final.columns]), {"ignoreNullFields": "false"})
    rows = final.join(archived, "id", "inner")
    return rows.select(
        "batch_id",
        F.col("id").alias("final_game_tx_id"),
        F.col("brand").alias("brand_key"),
        "platform",
        "external_id",
        "player_id",
        "player_username",
        "creation_date",
        "settled_date",
        F.lit(DELETE_REASON).alias("delete_reason"),
        F.lit(DELETE_METHOD).alias("delete_method"),
        image.alias("old_row"),
        when.cast("timestamp").alias("deleted_detected_at"),
    )


def soft_delete(final: DataFrame, history: DataFrame, reason: str = DELETE_REASON) -> DataFrame:
    """The final table with archived rows flagged deleted; nothing removed."""
    h = history.select(
        F.col("final_game_tx_id").alias("id"),
        F.col("batch_id").alias("_del_batch"),
        F.col("deleted_detected_at").alias("_del_at"),
    )
    joined = final.join(h, "id", "left")
    hit = F.col("_del_batch").isNotNull()
    return joined.withColumns(
        {
            "is_source_deleted": F.when(hit, F.lit(True)).otherwise(F.col("is_source_deleted")),
            "source_deleted_at": F.when(hit, F.col("_del_at")).otherwise(F.col("source_deleted_at")),
            "source_deleted_batch_id": F.when(hit, F.col("_del_batch")).otherwise(F.col("source_deleted_batch_id")),
            "source_delete_reason": F.when(hit, F.lit(reason)).otherwise(F.col("source_delete_reason")),
        }
    ).drop("_del_batch", "_del_at")


def mark_states(final: DataFrame, states: DataFrame, processed_at: dt.datetime, reason: str = DELETE_REASON) -> DataFrame:
    """The final table with the delete marks of ``states`` (id, batch_id, at, present).

    A row whose last change was a delete is flagged with that batch and its
    start; one that came back loses its marks.  Other rows stay as they are.
    """
    s = states.select("id", F.col("batch_id").alias("_batch"), F.col("at").alias("_at"), F.col("present").alias("_present"))
    live, deleted = F.col("_present"), ~F.col("_present")

    def column(name, when_deleted, when_live):
        return F.when(deleted, when_deleted).when(live, when_live).otherwise(F.col(name))

    marks = {
        "is_source_deleted": column("is_source_deleted", F.lit(True), F.lit(False)),
        "source_deleted_at": column("source_deleted_at", F.col("_at"), F.lit(None)),
        "source_deleted_batch_id": column("source_deleted_batch_id", F.col("_batch"), F.lit(None)),
        "source_delete_reason": column("source_delete_reason", F.lit(reason), F.lit(None)),
        "source_reactivated_at": F.when(live, F.lit(processed_at)).otherwise(F.col("source_reactivated_at")),
        "source_reactivated_batch_id": F.when(live, F.col("_batch")).otherwise(F.col("source_reactivated_batch_id")),
    }
    return final.join(s, "id", "left").withColumns(marks).select(*final.columns)


def source_batch_keys(records: DataFrame, routes: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Distinct normalised business keys per gameTx batch with lineage.

    ``max`` of a struct keeps the occurrence with the greatest (s3_key,
    line_no) and is computed partially before the shuffle, so a key that
    repeats many times never gathers its rows in one task.
    """
    keys = game_keys(records, routes).filter(F.col("external_id").isNotNull() & (F.col("external_id") != ""))
    keys = keys.withColumn("business_key", business_key(F.col("brand_key"), F.col("platform"), F.col("external_id")))
    per_key = keys.groupBy("batch_id", "business_key").agg(
        F.count(F.lit(1)).alias("records"), F.max(F.struct("s3_key", "line_no")).alias("_last")
    )
    batches = game_batches(batch_runs).select(
        "batch_id", F.col("requested_from").alias("scope_from"), F.col("requested_to").alias("scope_to")
    )
    return per_key.join(batches, "batch_id", "inner").select(
        "batch_id",
        "business_key",
        "scope_from",
        "scope_to",
        "records",
        F.col("_last.s3_key").alias("s3_key"),
        F.col("_last.line_no").alias("line_no"),
    )


SCOPE_COLUMNS = {"creationDate": "creation_date", "settledDate": "settled_date"}


def rule_driven_reconcile(batch_runs: DataFrame, rules: DataFrame, final: DataFrame, records: DataFrame, routes: DataFrame) -> DataFrame:
    """Missing rows by each rule's scope column, normalised key and permission.

    One plan is built per scope column a rule can name; rules naming an
    unknown column select nothing.
    """
    r = rules.filter(F.col("enabled") & F.col("allow_delete_reconciliation")).select(
        "brand_key", "source_entity", "final_scope_date_column"
    ).dropDuplicates(["brand_key", "source_entity", "final_scope_date_column"])
    snaps = snapshot_batches(batch_runs).join(r, ["brand_key", "source_entity"], "inner")
    keys = game_keys(records, routes).select(
        "batch_id", business_key(F.col("brand_key"), F.col("platform"), F.col("external_id")).alias("business_key")
    )
    parts = []
    for rule_value, column in SCOPE_COLUMNS.items():
        windows = snaps.filter(F.col("final_scope_date_column") == rule_value)
        scope = active_in_scope(windows, final, time_col=column, columns=["id", "brand", "platform", "external_id"])
        scope = scope.withColumn("business_key", business_key(F.col("brand"), F.col("platform"), F.col("external_id")))
        parts.append(scope.join(keys, ["batch_id", "business_key"], "left_anti").select("batch_id", "id", "business_key"))
    return parts[0].unionByName(parts[1]).dropDuplicates(["batch_id", "id"])


def snapshot_drift(scope: DataFrame, keys: DataFrame, gate: DataFrame) -> DataFrame:
    """Per permitted batch: keys in both sides, only in final, only in the snapshot."""
    permitted = gate.filter("may_delete").select("batch_id")
    final_side = (
        scope.join(permitted, "batch_id", "left_semi")
        .filter(F.col("external_id").isNotNull())
        .select("batch_id", platform_key(F.col("platform")).alias("pk"), "external_id")
        .distinct()
        .withColumn("_f", F.lit(True))
    )
    snap_side = (
        keys.join(permitted, "batch_id", "left_semi")
        .filter(F.col("external_id").isNotNull() & (F.col("external_id") != ""))
        .distinct()
        .withColumn("_s", F.lit(True))
    )
    both = final_side.join(snap_side, ["batch_id", "pk", "external_id"], "full")
    counts = both.groupBy("batch_id").agg(
        F.count_if(F.col("_f").isNotNull() & F.col("_s").isNotNull()).alias("in_both"),
        F.count_if(F.col("_f").isNotNull() & F.col("_s").isNull()).alias("only_in_final"),
        F.count_if(F.col("_f").isNull() & F.col("_s").isNotNull()).alias("only_in_snapshot"),
    )
    return permitted.join(counts, "batch_id", "left").select(
        "batch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["in_both", "only_in_final", "only_in_snapshot"]],
    )
