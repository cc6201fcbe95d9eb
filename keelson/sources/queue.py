"""Object-created notifications received from the landing queue.

A delivery's body is JSON with a ``Records`` array, optionally wrapped in
an envelope whose string field ``Message`` holds that JSON.  Each record
names one landed object by bucket and URL-encoded key.  A message can be
delivered several times (``receive_count``), and one object can be named
by several messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import payload as P

OBJECT = ["s3_bucket", "s3_key"]
DEAD_LETTER_AFTER = 5


def _string_at(doc, path: str):
    sub = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(doc, path, "string"))


def object_events_flatten(deliveries: DataFrame) -> DataFrame:
    """One row per object-created record of every delivery, redeliveries included; ``delivery`` numbers the deliveries."""
    body = P.json_object(F.col("body"))
    d = deliveries.withColumns({"_body": body, "delivery": F.monotonically_increasing_id()})
    inner = P.json_object(_string_at(F.col("_body"), "$.Message"))
    d = d.withColumn(
        "_doc", F.when(_string_at(F.col("_body"), "$.Message").isNotNull(), inner).otherwise(F.col("_body"))
    )
    records = F.try_variant_get(F.col("_doc"), "$.Records", "array<variant>")
    e = d.select(
        "delivery", "message_id", "receive_count", "received_at", "outcome", "error_message", F.explode(records).alias("_r")
    )
    bucket = _string_at(F.col("_r"), "$.s3.bucket.name")
    raw_key = _string_at(F.col("_r"), "$.s3.object.key")
    e = e.withColumns(
        {
            "s3_bucket": bucket,
            "_raw_key": raw_key,
            "event_name": P.text(F.col("_r"), "$.eventName"),
            "event_time": P.timestamp(F.col("_r"), "$.eventTime"),
        }
    )
    e = e.filter(F.col("s3_bucket").isNotNull() & (F.col("s3_bucket") != "") & F.col("_raw_key").isNotNull() & (F.col("_raw_key") != ""))
    return e.withColumn("s3_key", F.try_url_decode(F.col("_raw_key"))).drop("_raw_key", "_r")


EVENT_COLUMNS = ["message_id", "receive_count", "s3_bucket", "s3_key", "event_name", "event_time"]


def arrival_log(events: DataFrame) -> DataFrame:
    """First arrival per object, with message and delivery counts.

    The first event has the earliest event time (missing times last), then
    the earliest receipt, then the smallest message id.
    """
    first = F.min(F.struct(F.col("event_time").isNull(), "event_time", "received_at", "message_id"))
    agg = events.groupBy(*OBJECT).agg(
        first.alias("_f"),
        F.countDistinct("message_id").alias("messages"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select(
        *OBJECT,
        F.col("_f.message_id").alias("first_message_id"),
        F.col("_f.event_time").alias("first_event_time"),
        "messages",
        (F.col("messages") - 1).alias("duplicate_messages"),
        "deliveries",
    )


def dead_letter(events: DataFrame, max_failures: int = DEAD_LETTER_AFTER) -> DataFrame:
    """done, retry or dead per notified object; dead ones keep their last error.

    A delivery that names an object several times counts once.
    """
    events = events.dropDuplicates(["delivery", *OBJECT])
    last_error = F.max_by(
        "error_message", F.when(F.col("error_message").isNotNull(), F.struct("received_at", "receive_count"))
    )
    agg = events.groupBy(*OBJECT).agg(
        F.count_if(F.col("outcome") == "failed").alias("failures"),
        F.coalesce(F.bool_or(F.col("outcome") == "ok"), F.lit(False)).alias("_ok"),
        last_error.alias("_err"),
    )
    state = F.when(F.col("_ok"), F.lit("done")).when(F.col("failures") >= max_failures, F.lit("dead")).otherwise(F.lit("retry"))
    return agg.select(
        *OBJECT, "failures", state.alias("state"), F.when(state == "dead", F.col("_err")).alias("last_error")
    )


def duplicate_delivery_report(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day: deliveries, distinct messages, redeliveries, repeated object events."""
    day = F.to_date(F.col("received_at"))
    daily = deliveries.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("message_id").alias("messages"),
        F.count_if(F.col("receive_count") > 1).alias("redeliveries"),
    )
    first_seen = deliveries.groupBy("message_id").agg(F.min("received_at").alias("first_received"))
    pairs = events.select("message_id", *OBJECT).distinct().join(first_seen, "message_id", "inner")
    original = pairs.groupBy(*OBJECT).agg(F.min(F.struct("first_received", "message_id")).alias("_o"))
    repeats = pairs.join(original, OBJECT, "inner").filter(F.col("message_id") != F.col("_o.message_id"))
    per_day = repeats.groupBy(F.to_date(F.col("first_received")).alias("day")).agg(
        F.count(F.lit(1)).alias("repeated_object_events")
    )
    return daily.join(per_day, "day", "left").select(
        "day", "deliveries", "messages", "redeliveries", F.coalesce(F.col("repeated_object_events"), F.lit(0)).alias("repeated_object_events")
    )
