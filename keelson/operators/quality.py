"""Validation, quarantine and control-table constraint checks.

A record goes to quarantine with the first reason that applies:

1. ``invalid_json``: not exactly one JSON object;
2. ``unrouted``: no enabled route for its brand and entity;
3. ``missing_key``: the layout's id is missing, null or blank;
4. ``bad_amount``: an amount is present, not null, not '' and still not a
   decimal(18,4);
5. ``bad_timestamp``: the creation (registration) time is missing, empty or
   not a full ISO-8601 date and time.

Valid records go on to their staging table.  Every check is a native column
expression evaluated in the same projection as the mapping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import payload as P
from keelson.operators.adapters import LAYOUTS, route
from keelson.sources.paths import path_columns

REASONS = {
    "invalid_json": "the line is not exactly one JSON object",
    "unrouted": "no enabled route for the brand and entity",
    "missing_key": "the record id is missing or blank",
    "bad_amount": "an amount is not a decimal number of at most 14 whole and 4 fractional digits",
    "bad_timestamp": "the creation time is missing or not a full ISO-8601 date and time",
}


def reason_detail(code: Column) -> Column:
    """What a quarantine reason code means."""
    texts = F.create_map(*[F.lit(part) for pair in REASONS.items() for part in pair])
    return texts[code]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def reason_code(doc: Column, adapter: Column) -> Column:
    """First failing rule of a routed record, NULL when it is valid."""
    missing = []
    bad_amount = []
    bad_time = []
    for name, layout in LAYOUTS.items():
        is_layout = adapter == name
        missing.append(is_layout & P.blank_id(doc, layout.id_path))
        bad_amount.append(is_layout & _any([P.bad_amount(doc, p) for p in layout.amount_paths]))
        bad_time.append(is_layout & P.timestamp(doc, layout.created_path).isNull())
    return (
        F.when(doc.isNull(), F.lit("invalid_json"))
        .when(adapter.isNull(), F.lit("unrouted"))
        .when(_any(missing), F.lit("missing_key"))
        .when(_any(bad_amount), F.lit("bad_amount"))
        .when(_any(bad_time), F.lit("bad_timestamp"))
    )


def validated(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Routed records with ``reason_code`` (NULL for valid records)."""
    return route(records, routes).withColumn("reason_code", reason_code(F.col("doc"), F.col("adapter")))


QUARANTINE_COLUMNS = ["s3_bucket", "s3_key", "line_no", "batch_id", "source_entity", "reason_code", "payload", "reprocess_status"]


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Quarantine table rows of validated records that failed a rule."""
    return checked.filter(F.col("reason_code").isNotNull()).select(
        "s3_bucket",
        "s3_key",
        "line_no",
        "batch_id",
        "source_entity",
        "reason_code",
        "payload",
        F.lit("pending").alias("reprocess_status"),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason_code").isNull())


def quarantine_split(records: DataFrame, routes: DataFrame) -> DataFrame:
    return quarantine_rows(validated(records, routes))


def recheck(quarantine: DataFrame, routes: DataFrame) -> DataFrame:
    """Pending quarantine rows, routed and parsed again, with the first rule they still break.

    The payload is parsed again and the lineage re-read from the key, so a
    quarantine table is enough input.  Rows in any other state (``ignored``,
    already reprocessed) are left out.
    """
    cols = path_columns(F.col("s3_key"))
    pending = quarantine.filter(F.col("reprocess_status") == "pending").withColumns(
        {
            "brand_key": cols["brand_key"],
            "source_entity": F.coalesce(F.col("source_entity"), cols["source_entity"]),
            "doc": P.json_object(F.col("payload")),
        }
    )
    routed = route(pending, routes).withColumn("is_json", F.col("doc").isNotNull())
    return routed.withColumn("new_reason_code", reason_code(F.col("doc"), F.col("adapter")))


def reprocess_outcome(checked: DataFrame) -> DataFrame:
    """``reprocessed`` or ``failed`` for every row checked again."""
    return checked.select(
        "s3_bucket",
        "s3_key",
        "line_no",
        F.when(F.col("new_reason_code").isNull(), F.lit("reprocessed")).otherwise(F.lit("failed")).alias("reprocess_status"),
        "new_reason_code",
    )


# Allowed values of the ledger enumerations.
RUN_TYPES = [
    "incremental",
    "incremental_current",
    "createddate_snapshot",
    "backfill",
    "manual_replay",
    "manual_replay_snapshot",
]
BATCH_STATUSES = ["created", "pulling", "s3_written", "queued", "processing", "completed", "failed", "cancelled"]
PULL_STATUSES = ["started", "api_calling", "api_success", "api_empty", "s3_writing", "completed", "failed"]
FEED = ["source_system", "brand_key", "source_entity"]


def _violations(df: DataFrame, table: str, id_col: str, rule: str, cond: Column) -> DataFrame:
    return df.filter(cond).select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("row_id"), F.lit(rule).alias("rule")
    )


def _bad_window() -> Column:
    return F.col("requested_from").isNotNull() & F.col("requested_to").isNotNull() & (
        F.col("requested_from") >= F.col("requested_to")
    )


def _not_in(col: str, values: list[str]) -> Column:
    return F.col(col).isNull() | ~F.col(col).isin(values)


def _duplicate_feeds(df: DataFrame, table: str, id_col: str) -> DataFrame:
    """Rows whose feed appears more than once; feed tables are small."""
    dupes = df.groupBy(*FEED).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    return _violations(df.join(dupes, FEED, "left_semi"), table, id_col, "unique_feed", F.lit(True))


def constraint_violations(
    batch_runs: DataFrame,
    pull_attempts: DataFrame,
    feed_configs: DataFrame,
    batch_rules: DataFrame,
    watermarks: DataFrame,
) -> DataFrame:
    """One row per (table, row, rule) broken in the control tables.

    Control tables hold one row per feed or batch, so the feed-uniqueness
    count is a small aggregate; the foreign-key check is an anti join on
    batch id.
    """
    parts = [
        _violations(batch_runs, "batch_runs", "batch_id", "run_type_enum", _not_in("run_type", RUN_TYPES)),
        _violations(batch_runs, "batch_runs", "batch_id", "status_enum", _not_in("status", BATCH_STATUSES)),
        _violations(batch_runs, "batch_runs", "batch_id", "window_order", _bad_window()),
        _violations(pull_attempts, "pull_attempts", "pull_run_id", "status_enum", _not_in("status", PULL_STATUSES)),
        _violations(pull_attempts, "pull_attempts", "pull_run_id", "window_order", _bad_window()),
        _violations(
            pull_attempts.filter(F.col("batch_id").isNotNull()).join(
                batch_runs.select("batch_id"), "batch_id", "left_anti"
            ),
            "pull_attempts",
            "pull_run_id",
            "foreign_key",
            F.lit(True),
        ),
        _duplicate_feeds(feed_configs, "feed_configs", "config_id"),
        _duplicate_feeds(batch_rules, "batch_rules", "rule_id"),
        _duplicate_feeds(watermarks, "watermarks", "watermark_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["table_name", "row_id", "rule"])
