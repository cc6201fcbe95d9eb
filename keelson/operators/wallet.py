"""Deposits and withdrawals brought up to date batch by batch.

Batches act on the final wallet table in the order they started.  A permitted
complete snapshot deletes the active rows of its window that it lacks; then the
batch's records add, update or bring back rows.  What a batch does to a row
depends on the state that the batches before it left, so each row gets the list
of batches that concern it (one entry per batch) and goes through it in order.
Rows of different keys do not depend on each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.accounts import TRANSACTION_TYPES, WALLET_KEY, cleaned, wallet_batches
from keelson.operators.reconcile import DELETE_REASON, range_join

KEY = WALLET_KEY[1:]
TEXTS = ["platform", "reference_id", "player_username", "payment_gateway"]
VALUES = ["amount", "status", "transaction_date", "source_updated_at"]
EVENT = ["at", "batch_id", "from", "to", "version", *VALUES, *TEXTS]


def _keys(rows: DataFrame, kind: Column) -> DataFrame:
    return rows.withColumns({"type": kind, "platform_part": cleaned("platform"), "reference_part": cleaned("reference_id")})


def _entity_type() -> Column:
    deposit, withdrawal = TRANSACTION_TYPES["deposits"], TRANSACTION_TYPES["withdrawals"]
    return F.when(F.col("source_entity") == "deposits", deposit).otherwise(withdrawal)


def _windows(permitted: DataFrame) -> DataFrame:
    columns = ["batch_id", "brand_key", "requested_from", "requested_to"]
    return permitted.select(*columns, F.col("started_at").alias("at"), _entity_type().alias("batch_type"))


def sightings(staged: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Each batch's newest record of every key, with the values it brings."""
    rows = _keys(staged.withColumnRenamed("brand_key", "brand"), _entity_type())
    rows = rows.withColumn("version", F.coalesce("source_updated_at", "source_created_at"))
    carried = ["amount", "status", F.col("source_created_at").alias("transaction_date"), "source_updated_at", *TEXTS]
    newest = F.max(F.struct("version", "s3_key", "line_no", *carried)).alias("new")
    found = rows.groupBy("batch_id", *KEY).agg(newest)
    ledger = wallet_batches(batch_runs).select("batch_id", F.col("started_at").alias("at"))
    none = F.lit(None).cast("timestamp")
    return found.join(ledger, "batch_id").select(
        *KEY, "at", "batch_id", none.alias("from"), none.alias("to"), "new.version", *[f"new.{name}" for name in VALUES + TEXTS]
    )


def absences(dates: DataFrame, permitted: DataFrame, listed: DataFrame) -> DataFrame:
    """Permitted snapshots that lack a key although their window holds one of its dates (columns: the key and date)."""
    covered = range_join(dates, _windows(permitted), "brand", "date").filter("type = batch_type")
    lacking = covered.select(*KEY, "at", "batch_id", F.col("requested_from").alias("from"), F.col("requested_to").alias("to"))
    return lacking.distinct().join(listed, WALLET_KEY, "left_anti")


def _step(row: Column, event: Column) -> Column:
    """The state of a row after a batch that lacks its key (from and to are set) or delivers it."""
    false = F.lit(False)
    gone = event["from"].isNotNull()
    inside = (row["transaction_date"] >= event["from"]) & (row["transaction_date"] < event["to"])
    deletes = gone & row["known"] & ~row["deleted"] & F.coalesce(inside, false)
    # A record from before the deletion says nothing about the time after it.
    outdated = row["deleted"] & F.coalesce(event["at"] < row["deleted_at"], false)
    matches = ~gone & row["known"] & ~outdated
    returns = matches & row["deleted"]
    version = F.coalesce(row["source_updated_at"], row["transaction_date"])
    newer = event["version"].isNotNull() & (version.isNull() | (event["version"] > version))
    adds = ~gone & ~row["known"]
    replaces = adds | (matches & newer)
    image = F.struct(event["batch_id"].alias("batch_id"), event["at"].alias("at"), *[row[name].alias(name) for name in VALUES])

    def kept(name: str, *changes: tuple[Column, Column]) -> Column:
        value = row[name]
        for condition, new in changes:
            value = F.when(condition, new).otherwise(value)
        return value.alias(name)

    nothing = F.lit(None)
    return F.struct(
        (row["known"] | adds).alias("known"),
        kept("deleted", (deletes, F.lit(True)), (returns, false)),
        kept("deleted_at", (deletes, event["at"]), (returns, nothing)),
        kept("deleted_batch", (deletes, event["batch_id"]), (returns, nothing)),
        kept("returned_at", (returns, event["at"])),
        kept("returned_batch", (returns, event["batch_id"])),
        kept("seen_batch", (adds | matches, event["batch_id"])),
        *[kept(name, (replaces, event[name])) for name in VALUES],
        *[kept(name, (adds, event[name])) for name in TEXTS],
        kept("images", (deletes, F.concat(row["images"], F.array(image)))),
    )


def sync(final: DataFrame, staged: DataFrame, batch_runs: DataFrame, permitted: DataFrame, listed: DataFrame) -> DataFrame:
    """The final wallet table after all batches, with the images of its rows before each deletion.

    ``staged`` holds the valid wallet records, ``permitted`` the snapshot batches
    that may delete and ``listed`` the keys in each batch.  Returns the columns of
    ``final`` and ``images``, an array with batch_id, at and the values that the
    batch found.  Added rows have a null id.  Rows without a reference id match
    no record: the first snapshot of their window deletes them.
    """
    kind = cleaned("transaction_type")
    rows = _keys(final.drop("type"), kind)
    keyed = rows.filter("reference_part <> ''")
    seen = sightings(staged, batch_runs)
    dates = keyed.select(*KEY, F.col("transaction_date").alias("date")).unionByName(seen.select(*KEY, F.col("transaction_date").alias("date")))
    empty = {name: F.lit(None).cast(seen.schema[name].dataType) for name in EVENT[4:]}
    lacking = absences(dates.distinct(), permitted, listed).withColumns(empty)
    events = seen.select(*KEY, *EVENT).unionByName(lacking.select(*KEY, *EVENT))
    events = events.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct(*EVENT))).alias("events"))

    image = "array<struct<batch_id:string,at:timestamp,amount:decimal(18,4),status:string,transaction_date:timestamp,source_updated_at:timestamp>>"
    start = F.struct(
        F.col("old").isNotNull().alias("known"),
        F.coalesce("old.is_source_deleted", F.lit(False)).alias("deleted"),
        F.col("old.source_deleted_at").alias("deleted_at"),
        F.col("old.source_deleted_batch_id").alias("deleted_batch"),
        F.col("old.source_reactivated_at").alias("returned_at"),
        F.col("old.source_reactivated_batch_id").alias("returned_batch"),
        F.col("old.last_seen_batch_id").alias("seen_batch"),
        *[F.col(f"old.{name}").alias(name) for name in VALUES + TEXTS],
        F.array().cast(image).alias("images"),
    )
    old = keyed.select(*KEY, F.struct(*final.columns).alias("old"))
    both = old.join(events, KEY, "full").withColumn("new", F.aggregate(F.coalesce("events", F.array()), start, _step))
    # A key that only snapshots lack and no batch delivers is no row.
    both = both.filter("new.known")
    changed = {
        "brand": F.col("brand"),
        "transaction_type": F.coalesce("old.transaction_type", "type"),
        "last_seen_batch_id": F.col("new.seen_batch"),
        "is_source_deleted": F.col("new.deleted"),
        "source_deleted_at": F.col("new.deleted_at"),
        "source_deleted_batch_id": F.when(F.col("new.deleted"), F.col("new.deleted_batch")),
        "source_delete_reason": F.when(F.col("new.deleted"), F.coalesce("old.source_delete_reason", F.lit(DELETE_REASON))),
        "source_reactivated_at": F.col("new.returned_at"),
        "source_reactivated_batch_id": F.col("new.returned_batch"),
    } | {name: F.col(f"new.{name}") for name in VALUES + TEXTS}
    synced = both.select(*[changed.get(name, F.col(f"old.{name}")).alias(name) for name in final.columns], "new.images")

    # Without a key there may be any number of rows; they are never gathered.
    unkeyed = rows.filter("reference_part = ''")
    active = unkeyed.filter("NOT is_source_deleted").select("id", *KEY, F.col("transaction_date").alias("date"))
    first = range_join(active, _windows(permitted), "brand", "date").filter("type = batch_type")
    first = first.groupBy("id").agg(F.min(F.struct("at", "batch_id")).alias("first"))
    hit = F.col("first").isNotNull()
    before = F.array(F.struct("first.batch_id", "first.at", *VALUES))
    marks = {
        "images": F.when(hit, before).otherwise(F.array()).cast(image),
        "is_source_deleted": F.col("is_source_deleted") | hit,
        "source_deleted_at": F.when(hit, F.col("first.at")).otherwise(F.col("source_deleted_at")),
        "source_deleted_batch_id": F.when(hit, F.col("first.batch_id")).when(F.col("is_source_deleted"), F.col("source_deleted_batch_id")),
        "source_delete_reason": F.when(hit, F.lit(DELETE_REASON)).otherwise(F.col("source_delete_reason")),
    }
    return synced.unionByName(unkeyed.join(first, "id", "left").withColumns(marks).select(*final.columns, "images"))

