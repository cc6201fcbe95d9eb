"""Monitoring listings: newest batches, failures, marks, gaps and deletes.

Two shapes exist.  A top-k listing sorts with ``orderBy().limit(k)``, which
Spark runs as a distributed top-k, and ranks the k rows it keeps.  A full
listing needs a rank over the whole table; :func:`global_rank` computes it
without moving every row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import cut_lineage


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by order, ranked from 1 (ties broken by the order)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank every row by a total order, from 1.

    The table is range-partitioned and sorted by the order; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and each partition's offset from the row counts of the partitions before
    it, collected as one small row per partition.  The sorted rows are
    materialised first so the counts and the ids describe the same data.
    """
    sorted_df = df.orderBy(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    sorted_df = cut_lineage(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base")).collect()
    spark = df.sparkSession
    offsets = []
    running = 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["_base"]))
        running += row["_n"]
    if not offsets:
        return sorted_df.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("int"))
    off = spark.createDataFrame(offsets, "_pid int, _offset long, _base long")
    ranked = sorted_df.join(F.broadcast(off), "_pid", "inner")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_base") + 1).cast("int")).drop(
        "_pid", "_mid", "_offset", "_base"
    )


def latest_batches(batch_runs: DataFrame, k: int = 20) -> DataFrame:
    out = top_k(batch_runs, [F.col("started_at").desc(), F.col("batch_id").asc()], k)
    return out.select(
        "rank", "batch_id", "brand_key", "source_entity", "run_type", "status", "api_record_count", "started_at", "completed_at"
    )


def failed_pulls(attempts: DataFrame) -> DataFrame:
    failed = attempts.filter(F.col("status") == "failed")
    out = global_rank(failed, [F.col("started_at").desc(), F.col("pull_run_id").desc()])
    return out.select(
        "rank", "pull_run_id", "batch_id", "brand_key", "source_entity", "requested_from", "requested_to", "error_message", "started_at"
    )


def watermark_report(watermarks: DataFrame) -> DataFrame:
    out = global_rank(watermarks, [F.col("updated_at").desc(), F.col("watermark_id").asc()])
    return out.select(
        "rank",
        "watermark_id",
        "source_system",
        "brand_key",
        "source_entity",
        "last_successful_from",
        "last_successful_to",
        "last_batch_id",
        "updated_at",
    )


def open_gaps(gaps: DataFrame) -> DataFrame:
    open_ = gaps.filter(F.col("resolved_at").isNull())
    out = global_rank(open_, [F.col("gap_to").desc(), F.col("pull_run_id").desc()])
    return out.select("rank", "pull_run_id", "brand_key", "source_entity", "gap_from", "gap_to", "related_batch_id")


def pending_backfills(requests: DataFrame) -> DataFrame:
    pending = requests.filter(F.col("status") == "pending")
    order = [F.col(c).asc() for c in ["priority", "requested_at", "brand_key", "source_entity", "backfill_from", "backfill_to", "source_system"]]
    out = global_rank(pending, order)
    return out.select("rank", "brand_key", "source_entity", "backfill_from", "backfill_to", "priority", "requested_at")


def recent_delete_audits(audit: DataFrame, k: int = 20) -> DataFrame:
    out = top_k(audit, [F.col("started_at").desc(), F.col("batch_id").asc()], k)
    return out.select("rank", "batch_id", "status", "skip_reason", "final_rows_checked", "rows_marked_deleted", "started_at")


def recent_deletes(history: DataFrame, batch_runs: DataFrame, k: int | None = 20, batch_id: str | None = None) -> DataFrame:
    """Newest history rows by their batch's start; one batch's rows when batch_id is given."""
    h = history.join(batch_runs.select("batch_id", "started_at"), "batch_id", "left")
    order = [F.col("started_at").desc(), F.col("final_game_tx_id").asc()]
    if batch_id is not None:
        h = h.filter(F.col("batch_id") == batch_id)
        out = global_rank(h, order)
    else:
        out = top_k(h, order, k)
    return out.select("rank", "batch_id", "final_game_tx_id", "brand_key", "external_id", "creation_date")


def recent_files(registry: DataFrame, objects: DataFrame, k: int = 5) -> DataFrame:
    listed = objects.select("s3_bucket", "s3_key", "last_modified").dropDuplicates(["s3_bucket", "s3_key"])
    files = registry.join(listed, ["s3_bucket", "s3_key"], "inner")
    order = [F.col("last_modified").desc(), F.col("s3_bucket").asc(), F.col("s3_key").asc()]
    out = top_k(files, order, k)
    return out.select("rank", "s3_bucket", "s3_key", "batch_id", "line_count", "last_modified")


def config_listing(configs: DataFrame, enabled_only: bool = False) -> DataFrame:
    c = configs.filter(F.col("enabled")) if enabled_only else configs
    order = [F.col("brand_key").asc(), F.col("source_entity").asc(), F.col("source_system").asc(), F.col("config_id").asc()]
    out = global_rank(c, order)
    return out.select("rank", "source_system", "brand_key", "source_entity", "enabled", "pull_frequency_minutes", "default_run_type")
