"""Scheduled cycles: the API pull cycle and the rolling lookback reconciliation.

Both compute their work from the control tables at a given time ``as_of``;
neither launches or times itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators import control, extract
from keelson.plans.context import Context
from keelson.session import cut_lineage
from keelson.sources import files

FEED = control.FEED


def pull_cycle(
    ctx: Context,
    fetch_pages: Callable[[DataFrame], DataFrame],
    as_of: dt.datetime,
    landing_root: str,
) -> DataFrame:
    """Pull every worklist feed's next window, land it, register it, advance marks.

    ``fetch_pages`` turns registered windows (batch_id, feed, window,
    date_field) into page rows as :func:`keelson.operators.extract.paged_extract`
    produces them.  Records of complete pulls are written as gzip JSONL with
    a manifest; a pull with a failed page is marked failed and moves no
    watermark; an empty pull is ``api_empty`` and moves it, as its window is done.
    """
    worklist = control.pull_worklist(ctx.feed_configs, ctx.watermarks, ctx.batch_rules)
    windows = control.pull_window(worklist, as_of)
    resolved = control.pull_config_resolve(ctx.feed_configs, ctx.batch_rules)
    batches = control.batch_register(windows, resolved).filter(F.col("requested_from") < F.col("requested_to"))
    # Pages are fetched exactly once: the provider is called by this job, not
    # by every later step that reads the pages.
    pages = cut_lineage(fetch_pages(batches))
    done = extract.page_completeness(pages).withColumn("_fetched", F.lit(True))
    ledger = batches.drop("pagination_complete", "status").join(done.drop("status"), "batch_id", "left").withColumns(
        {
            "status": F.when(F.col("_fetched").isNotNull() & ~F.col("api_success"), F.lit("failed"))
            .when(F.col("_fetched").isNull() | (F.col("records_fetched") == 0), F.lit("api_empty"))
            .otherwise(F.lit("s3_written")),
            "pagination_complete": F.coalesce(F.col("pagination_complete"), F.lit(False)),
            "api_record_count": F.coalesce(F.col("records_fetched"), F.lit(0)).cast("int"),
            "started_at": F.lit(as_of).cast("timestamp"),
        }
    )
    records = extract.page_records(pages).join(
        ledger.filter(F.col("status") == "s3_written").select("batch_id"), "batch_id", "left_semi"
    )
    rows = files.landing_rows(
        records.select("batch_id", F.lit("").alias("s3_key"), F.col("page").alias("line_no"), "payload", F.lit(True).alias("is_json")),
        ledger,
    )
    sums = files.write_landing(rows, landing_root)
    written = files.written_batch_counts(ctx.spark, landing_root)
    first = sums.groupBy("batch_id").agg(F.min(F.struct("path", "file_name")).alias("_f")).select(
        "batch_id", F.col("_f.file_name").alias("file_name"), F.col("_f.path").alias("s3_key")
    )
    landed_files = written.join(first, "batch_id", "inner")
    manifests = files.manifests_of(ledger, landed_files.drop("s3_key"), sums)
    files.write_manifests(manifests)
    ledger = ledger.join(first.select("batch_id", "s3_key"), "batch_id", "left")
    empty = F.col("status") == "api_empty"
    reached = ledger.withColumns(
        {"s3_key": F.when(empty, F.lit("")).otherwise(F.col("s3_key")), "status": F.when(empty, F.lit("completed")).otherwise(F.col("status"))}
    )
    marks = control.watermark_advance(ctx.watermarks, reached)
    out = ledger.join(marks.select(*FEED, "last_successful_to"), FEED, "left").join(written, "batch_id", "left")
    return out.select(
        "batch_id",
        *FEED,
        "run_type",
        "requested_from",
        "requested_to",
        F.coalesce(F.col("pages_fetched"), F.lit(0)).cast("long").alias("pages_fetched"),
        F.coalesce(F.col("record_count"), F.lit(0)).cast("long").alias("records_landed"),
        "pagination_complete",
        "status",
        F.col("last_successful_to").alias("watermark_to"),
    )



def lookback_reconcile(ctx: Context, as_of: dt.datetime) -> DataFrame:
    """Each rolling-lookback slice of each enabled rule, and its reconciliation.

    A slice whose complete snapshot (a permitted snapshot batch with exactly
    the slice's window) exists is reconciled: the rows that snapshot lacks
    are counted as source deletes.  Other slices are due, oldest first, up
    to the rule's cap per run; the rest wait.
    """
    slices = control.lookback_slices(ctx.batch_rules, as_of)
    permitted = ctx.snapshots.join(ctx.gate.filter("may_delete").select("batch_id"), "batch_id", "left_semi").select(
        "batch_id", "brand_key", "source_entity", F.col("requested_from").alias("slice_from"),
        F.col("requested_to").alias("slice_to"), "started_at",
    )
    latest = permitted.groupBy("brand_key", "source_entity", "slice_from", "slice_to").agg(
        F.max(F.struct("started_at", "batch_id")).alias("_b")
    ).select("brand_key", "source_entity", "slice_from", "slice_to", F.col("_b.batch_id").alias("batch_id"))
    missing = ctx.missing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("source_deletes"))
    s = slices.join(latest, ["brand_key", "source_entity", "slice_from", "slice_to"], "left").join(missing, "batch_id", "left")
    cap = ctx.batch_rules.filter(F.col("enabled")).select(*FEED, "max_lookback_slices_per_run")
    s = s.join(cap, FEED, "left")
    w = Window.partitionBy(*FEED, F.col("batch_id").isNull()).orderBy("slice_from")
    s = s.withColumn("_rank", F.row_number().over(w))
    status = (
        F.when(F.col("batch_id").isNotNull(), F.lit("reconciled"))
        .when(F.col("_rank") <= F.col("max_lookback_slices_per_run"), F.lit("due"))
        .otherwise(F.lit("waiting"))
    )
    return s.select(
        *FEED,
        "slice_from",
        "slice_to",
        "batch_id",
        status.alias("status"),
        F.when(F.col("batch_id").isNotNull(), F.coalesce(F.col("source_deletes"), F.lit(0))).cast("long").alias("source_deletes"),
    )
