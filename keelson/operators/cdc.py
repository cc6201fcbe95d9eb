"""Change-log (CDC) events for game rows.

A change event names a game record by brand and payload (platform,
external_id); ``c`` and ``u`` events carry the new version and its
``source_updated_at``, ``d`` events only the key.  A repeated delivery of
an event has the same log position (``sequence``) and counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import payload as P
from keelson.functions.keys import platform_key
from keelson.operators.reconcile import GAME_ENTITY, active_final

CDC_DELETE_REASON = "cdc_delete_event"


def game_events(change_events: DataFrame) -> DataFrame:
    """Distinct gameTx events with their key and version time."""
    ev = change_events.filter(F.col("source_entity") == GAME_ENTITY).dropDuplicates(["sequence"])
    doc = P.json_object(F.col("payload"))
    ev = ev.withColumn("_doc", doc)
    return ev.select(
        "brand_key",
        "op",
        "sequence",
        "event_time",
        P.text(F.col("_doc"), "$.platform").alias("platform"),
        P.text(F.col("_doc"), "$.external_id").alias("external_id"),
        F.when(F.col("op") == "d", F.col("event_time"))
        .otherwise(P.timestamp(F.col("_doc"), "$.source_updated_at"))
        .alias("version_time"),
    )


def delete_events(change_events: DataFrame) -> DataFrame:
    return game_events(change_events).filter((F.col("op") == "d") & F.col("external_id").isNotNull())


def cdc_delete_matches(final: DataFrame, deletes: DataFrame) -> DataFrame:
    """Active final rows named by a delete event, with the first such event.

    The smallest matching sequence wins; ``min`` of a struct aggregates
    partially, so many repeats of one event stay cheap.
    """
    rows = active_final(final).filter(F.col("external_id").isNotNull()).select(
        "id", "brand", platform_key(F.col("platform")).alias("pk"), "external_id"
    )
    d = deletes.select(
        F.col("brand_key").alias("brand"), platform_key(F.col("platform")).alias("pk"), "external_id", "sequence", "event_time"
    )
    m = rows.join(d, ["brand", "pk", "external_id"], "inner")
    first = m.groupBy("id").agg(F.min(F.struct("sequence", "event_time")).alias("_e"))
    return first.select(
        "id",
        F.col("_e.sequence").alias("sequence"),
        F.col("_e.event_time").alias("event_time"),
        F.lit(CDC_DELETE_REASON).alias("delete_reason"),
    )


def cdc_history(matches: DataFrame, final: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """History rows (pre-delete images) of the rows a delete event flags."""
    when = F.lit(processed_at) if processed_at is not None else F.current_timestamp()
    image = F.to_json(F.struct(*[F.col(c) for c in final.columns]), {"ignoreNullFields": "false"})
    rows = final.join(matches.select("id", "sequence"), "id", "inner")
    return rows.select(
        F.concat(F.lit("cdc-"), F.col("sequence").cast("string")).alias("batch_id"),
        F.col("id").alias("final_game_tx_id"),
        F.col("brand").alias("brand_key"),
        "platform",
        "external_id",
        "player_id",
        "player_username",
        "creation_date",
        "settled_date",
        F.lit(CDC_DELETE_REASON).alias("delete_reason"),
        F.lit("cdc_delete_event").alias("delete_method"),
        image.alias("old_row"),
        when.cast("timestamp").alias("deleted_detected_at"),
    )


def flag_cdc_deletes(final: DataFrame, matches: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    when = F.lit(processed_at).cast("timestamp") if processed_at is not None else F.current_timestamp()
    m = matches.select("id", F.col("sequence").alias("_seq"))
    joined = final.join(m, "id", "left")
    hit = F.col("_seq").isNotNull()
    return joined.withColumns(
        {
            "is_source_deleted": F.when(hit, F.lit(True)).otherwise(F.col("is_source_deleted")),
            "source_deleted_at": F.when(hit, when).otherwise(F.col("source_deleted_at")),
            "source_deleted_batch_id": F.when(hit, F.concat(F.lit("cdc-"), F.col("_seq").cast("string"))).otherwise(
                F.col("source_deleted_batch_id")
            ),
            "source_delete_reason": F.when(hit, F.lit(CDC_DELETE_REASON)).otherwise(F.col("source_delete_reason")),
        }
    ).drop("_seq")


def cdc_api_merge(events: DataFrame, latest: DataFrame) -> DataFrame:
    """One current version per exact key from change events and API pulls.

    The newest version time wins; ties prefer a change event, then the
    larger sequence, then the later batch.
    """
    cdc = events.filter(F.col("external_id").isNotNull()).select(
        "brand_key",
        platform_key(F.col("platform")).alias("pk"),
        "external_id",
        "version_time",
        F.lit(1).alias("src_rank"),
        F.col("sequence"),
        F.lit(None).cast("timestamp").alias("batch_started_at"),
        F.lit(None).cast("string").alias("batch_id"),
        (F.col("op") == "d").alias("is_deleted"),
        F.lit("cdc").alias("source"),
    )
    api = latest.select(
        "brand_key",
        "pk",
        "external_id",
        "version_time",
        F.lit(0).alias("src_rank"),
        F.lit(None).cast("long").alias("sequence"),
        "batch_started_at",
        "batch_id",
        F.lit(False).alias("is_deleted"),
        F.lit("api").alias("source"),
    )
    both = cdc.unionByName(api)
    order = ["version_time", "src_rank", "sequence", "batch_started_at", "batch_id", "is_deleted", "source"]
    agg = both.groupBy("brand_key", "pk", "external_id").agg(F.max(F.struct(*order)).alias("w"))
    return agg.select(
        "brand_key",
        F.col("pk").alias("platform"),
        "external_id",
        F.col("w.source").alias("source"),
        F.col("w.version_time").alias("version_time"),
        F.col("w.is_deleted").alias("is_deleted"),
    )


def delete_status_lookup(final: DataFrame, deletes: DataFrame) -> DataFrame:
    """Current delete marks of the final rows named by delete events."""
    listed = deletes.select(F.col("brand_key").alias("brand"), "external_id").distinct()
    return final.join(listed, ["brand", "external_id"], "left_semi").select(
        "id", "brand", "external_id", "is_source_deleted", "source_deleted_at", "source_delete_reason"
    )
