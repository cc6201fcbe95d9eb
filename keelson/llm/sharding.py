"""Two-pass external shuffle of a corpus into equally long shards.

Pass one scatters the records uniformly over buckets that fit in memory, by a
seeded hash.  Pass two loads one bucket at a time, puts it in the order of a
Fisher-Yates permutation and writes it.  Reading the buckets one after another
gives a uniformly random order of the whole corpus; each shard is one
contiguous piece of it, and the shards' row counts differ by at most one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.text import utf8_bytes
from keelson.session import materialize


def _permute(seed: int):
    """Arrow mapper that shuffles its whole partition, one memory-sized bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        bucket = pa.Table.from_batches(held)
        number = TaskContext.get().partitionId()
        # Shuffle files arrive in any order: start from the order of the keys, so that a seed always gives one result.
        start = np.argsort(bucket.column("key").to_numpy(), kind="stable")
        order = start[np.random.default_rng([seed, number]).permutation(len(start))]
        place = np.arange(len(order), dtype=np.int64)
        for low in range(0, len(order), 2000):
            rows = bucket.take(pa.array(order[low : low + 2000])).combine_chunks()
            part = pa.array(np.full(len(rows), number, dtype=np.int32))
            columns = [rows.column("record").combine_chunks(), part, pa.array(place[low : low + 2000])]
            yield from pa.Table.from_arrays(columns, ["record", "bucket", "place"]).to_batches()

    return run


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 20, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Place every row of a corpus with the columns doc_id and text in a shard.

    Returns ``record`` (the row with all its columns), ``shard`` (from 0) and
    ``slot`` (the place in the shard, gapless from 0).  Rows with null ids or
    texts, repeated rows and equal texts are placed like any others; an empty
    table gives no rows; other columns may have any name.

    The scattering hash takes in the number of the input partition, so copies
    of one row, however many, spread over the buckets as well.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(utf8_bytes(F.col("text")) + 64)).first()[0] or 0
    keyed = docs.select(F.struct("*").alias("record"), F.spark_partition_id().alias("origin")).select(
        "record", F.xxhash64(F.lit(seed), "origin", "record.doc_id", "record.text").alias("key")
    )
    schema = T.StructType(
        [keyed.schema["record"], T.StructField("bucket", T.IntegerType()), T.StructField("place", T.LongType())]
    )
    buckets = max(1, math.ceil(size / bucket_bytes))
    written = materialize(keyed.repartition(buckets, "key").mapInArrow(_permute(seed), schema), "shuffled")

    # One count per bucket: a corpus of 100 TB has under two million.
    starts, total = [], 0
    for bucket, rows in sorted(written.groupBy("bucket").count().collect()):
        starts.append((bucket, total))
        total += rows
    offsets = spark.createDataFrame(starts, "bucket int, start long")
    short, longer = divmod(total, shards)
    rank = F.col("start") + F.col("place")
    in_longer = rank < longer * (short + 1)
    rest = rank - longer
    return (
        written.join(F.broadcast(offsets), "bucket")
        .withColumn("shard", F.when(in_longer, F.floor(rank / (short + 1))).otherwise(F.floor(rest / max(short, 1))).cast("int"))
        .withColumn("slot", F.when(in_longer, rank % (short + 1)).otherwise(rest % max(short, 1)).cast("long"))
        .select("record", "shard", "slot")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the shards as Parquet folders shard=0, shard=1, ...; each file holds one run of slots."""
    placed.select("record.*", "slot", "shard").write.partitionBy("shard").parquet(path)
