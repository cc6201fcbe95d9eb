"""Jobs that route, map, validate and stage landed records.

Jobs that stage records append them under ``out_dir`` (default: a new folder
under the checkpoint root): valid ones to ``game_tx``, ``wallet_tx`` or
``players``, the others to ``quarantine``.  Staged raw events are never
rewritten or staged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import adapters, counts, quality
from keelson.plans.context import Context
from keelson.session import append_table, materialize, work_dir
from keelson.sources.landed import LINE_KEY

GAME_OUTPUT = ["s3_bucket", "s3_key", "line_no", "batch_id", "brand_key"] + [c for c, _ in adapters.GAME_TX_COLUMNS]
WALLET_OUTPUT = ["s3_bucket", "s3_key", "line_no", "batch_id", "brand_key", "source_entity"] + [
    c for c, _ in adapters.WALLET_TX_COLUMNS
]
PLAYER_OUTPUT = ["s3_bucket", "s3_key", "line_no", "batch_id", "brand_key"] + [c for c, _ in adapters.PLAYER_COLUMNS]


def adapter_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload layout chosen for every raw record; unknown pairs unrouted."""
    ctx = Context(spark, tables_dir)
    return adapters.adapter_routing(ctx.records, ctx.routes)


def adapt_game_tx_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed game rows of the flat provider layout."""
    return Context(spark, tables_dir).adapted("flat_game_tx").select(*GAME_OUTPUT)


def adapt_game_tx_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed game rows of the nested provider layout."""
    return Context(spark, tables_dir).adapted("nested_game_tx").select(*GAME_OUTPUT)


def adapt_game_tx_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed game rows of the sample provider layout."""
    return Context(spark, tables_dir).adapted("sample_game_tx").select(*GAME_OUTPUT)


def adapt_wallet_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed deposit and withdrawal rows."""
    return Context(spark, tables_dir).adapted("wallet_tx").select(*WALLET_OUTPUT)


def adapt_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed player rows with normalised username and flags."""
    return Context(spark, tables_dir).adapted("players").select(*PLAYER_OUTPUT)


def append_staged(valid: DataFrame, out: str) -> None:
    """Append valid routed records to the typed staging tables."""
    append_table(adapters.adapt_game_tx(valid), f"{out}/game_tx", LINE_KEY)
    append_table(adapters.adapt(valid, "wallet_tx"), f"{out}/wallet_tx", LINE_KEY)
    append_table(adapters.adapt(valid, "players"), f"{out}/players", LINE_KEY)


def quarantine_split(
    spark: SparkSession, tables_dir: str, routes: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Stage the valid records and set the others aside; returns the quarantine table."""
    ctx = Context(spark, tables_dir, routes)
    out = out_dir or work_dir(spark, "staging")
    append_staged(quality.valid_rows(ctx.checked), out)
    aside = quality.quarantine_rows(ctx.checked)
    detailed = aside.withColumn("reason_detail", quality.reason_detail(aside.reason_code))
    return append_table(detailed, f"{out}/quarantine", LINE_KEY).select(*aside.columns)


def reprocess_quarantine(quarantine: DataFrame, routes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Check pending quarantined records again and stage those that now pass.

    Returns the outcome of every pending row; rows in another state have none.
    """
    spark = quarantine.sparkSession
    checked = materialize(quality.recheck(quarantine, routes), "rechecked")
    append_staged(checked.filter("new_reason_code IS NULL"), out_dir or work_dir(spark, "staging"))
    return quality.reprocess_outcome(checked)


def quarantine_summary(spark: SparkSession, tables_dir: str, fixed_routes: DataFrame) -> DataFrame:
    """Quarantined records per brand, entity, landing day and reason, and how many pass under the fixed routes."""
    ctx = Context(spark, tables_dir)
    aside = ctx.checked.filter("reason_code IS NOT NULL").select(
        "s3_key", "source_entity", "reason_code", "payload", F.to_date("last_modified").alias("day"), F.lit("pending").alias("reprocess_status")
    )
    return quality.recheck(aside, fixed_routes).groupBy("brand_key", "source_entity", "day", "reason_code").agg(
        F.count(F.lit(1)).alias("quarantined"), F.count_if(F.col("new_reason_code").isNull()).alias("reprocessed")
    )


def staging_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage every raw record; returns its staging table, or quarantine with a reason."""
    out = out_dir or work_dir(spark, "staging")
    quarantined = quarantine_split(spark, tables_dir, out_dir=out).select(*LINE_KEY, "batch_id", F.lit("quarantine").alias("target"), "reason_code")
    for target in adapters.TARGET_COLUMNS:
        staged = spark.read.parquet(f"{out}/{target}").select(*LINE_KEY, "batch_id", F.lit(target).alias("target"))
        quarantined = quarantined.unionByName(staged.withColumn("reason_code", F.lit(None).cast("string")))
    return quarantined


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control-table rows breaking enumeration, window, uniqueness or key rules."""
    ctx = Context(spark, tables_dir)
    return quality.constraint_violations(
        ctx.batch_runs, ctx.pull_attempts, ctx.feed_configs, ctx.batch_rules, ctx.watermarks
    )


def resolve_player_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Internal player id of every staged game row; misses are reported as ``unknown_player``."""
    ctx = Context(spark, tables_dir)
    resolved = materialize(counts.resolve_player_ids(ctx.staged_game_rows, ctx.player_accounts), "resolved")
    unknown = resolved.filter("NOT resolved").select(*LINE_KEY, "brand_key", "player_username", F.lit("unknown_player").alias("reason_code"))
    append_table(unknown, f"{out_dir or work_dir(spark, 'player-ids')}/unknown_players", LINE_KEY)
    return resolved


def player_link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: staged game rows with and without a known player account."""
    ctx = Context(spark, tables_dir)
    return counts.player_link_coverage(counts.resolve_player_ids(ctx.staged_game_rows, ctx.player_accounts))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate landing-lag quantiles of game records, per brand."""
    return counts.late_arrival_profile(Context(spark, tables_dir).game_rows)
