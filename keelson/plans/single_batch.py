"""One batch, or the batch of one arriving file, processed as a unit.

Use this as batches land; ``pipeline_jobs.run_batches`` takes a whole backlog at
once.  Only the rows that the batch touches are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import adapters, merge, quality, reconcile
from keelson.plans.context import Context
from keelson.session import materialize, work_dir
from keelson.sources import landed
from keelson.sources.commits import CommittedTables

ACTIONS = ["insert", "update", "reactivate", "duplicate", "stale"]


def process_one(ctx: Context, batch_id: str, store: CommittedTables, processed_at: dt.datetime | None = None) -> DataFrame:
    """Delete what the batch's snapshot lacks, upsert its records, and commit all tables together.

    The tables are final_game_tx, delete_history, version_history, quarantine and
    batch_outcome.  A batch that was committed before changes nothing.  Returns
    the batch's outcome row; an unknown batch is an error.
    """
    outcome = F.col("batch_id") == batch_id
    if store.has(batch_id):
        return store.read("batch_outcome").filter(outcome)
    run = ctx.batch_runs.filter(outcome)
    ledger = run.select("brand_key", "source_entity", "started_at").first()
    if ledger is None:
        raise ValueError(f"batch {batch_id} is not in the ledger")
    when = processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    start = f"{ctx.root}/final_game_tx.parquet"
    final = store.read("final_game_tx", start, "id")

    feed = (F.col("brand_key") == ledger.brand_key) & (F.col("source_entity") == ledger.source_entity)
    records = ctx.records.filter(feed & outcome)
    checked = materialize(quality.validated(records, ctx.routes), "checked")
    gate = reconcile.delete_gate(run, ctx.batch_rules, reconcile.batch_record_counts(records, ctx.routes))
    scope = reconcile.active_in_scope(reconcile.snapshot_batches(run), final)
    missing = reconcile.missing_keys(scope, reconcile.present_keys(records, ctx.routes))
    archived = materialize(reconcile.first_permitted(missing, gate), "archived")
    states = archived.select("id", "batch_id", F.lit(ledger.started_at).alias("at"), F.lit(False).alias("present"))
    deleted = reconcile.mark_states(final.join(archived, "id", "left_semi"), states, when)

    staged = adapters.adapt_game_tx(quality.valid_rows(checked), extra=["last_modified", "payload"])
    plan = materialize(merge.upsert_plan(staged, run, final), "upsert-plan")
    matched = final.join(plan.select(F.col("f_id").alias("id")), "id", "left_semi")
    upserted = merge.apply_upsert(matched, plan, when)

    actions = merge.final_upsert(staged, run, final, plan).agg(*[F.count_if(F.col("action") == name).alias(name) for name in ACTIONS])
    aside = quality.quarantine_rows(checked)
    told = run.select("batch_id", F.when(F.col("status").isin("failed", "cancelled"), F.col("status")).otherwise("completed").alias("status"))
    told = told.join(gate.select("batch_id", "skip_reason", "raw_rows"), "batch_id", "left")
    told = told.join(actions.withColumn("batch_id", F.lit(batch_id)), "batch_id")
    sizes = {"rows_deleted": archived.count(), "quarantined": aside.count()}
    store.commit(
        batch_id,
        {
            "delete_history": reconcile.delete_history(archived, final, when),
            "version_history": merge.version_history(plan),
            "quarantine": aside,
            "batch_outcome": told.withColumns({name: F.lit(n).cast("long") for name, n in sizes.items()}),
        },
        {"final_game_tx": (deleted.unionByName(upserted), "id", start)},
    )
    return store.read("batch_outcome").filter(outcome)


def file_to_final(spark: SparkSession, tables_dir: str, s3_key: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Take one arriving game file (default: the newest) to the final table: all of its batch or nothing.

    Returns the file with its batch's outcome.  A key that matches no layout is an error.
    """
    ctx = Context(spark, tables_dir)
    files = landed.lineage_files(ctx.landed_objects)
    if s3_key is None:
        known = reconcile.game_batches(ctx.batch_runs).select("batch_id")
        files = files.join(known, "batch_id", "left_semi").orderBy(F.col("last_modified").desc(), F.col("s3_key").desc())
    else:
        files = files.filter(F.col("s3_key") == s3_key)
    file = files.select("s3_bucket", "s3_key", "batch_id").first()
    if file is None:
        raise ValueError("no landed data file with a brand, entity and batch in its key")
    store = CommittedTables(spark, out_dir or work_dir(spark, "file-to-final"))
    outcome = process_one(ctx, file.batch_id, store)
    return outcome.select(F.lit(file.s3_bucket).alias("s3_bucket"), F.lit(file.s3_key).alias("s3_key"), *outcome.columns)
