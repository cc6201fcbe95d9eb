"""Appending mapped rows to staging tables without rewriting staged ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import append_table, materialize, written

LINE = ["s3_bucket", "s3_key", "line_no"]


def append_batches(mapped: DataFrame, path: str) -> DataFrame:
    """Append the mapped rows whose raw event (file, line) the staging table at the path lacks.

    Returns, per batch with mapped rows, how many of them were inserted.
    """
    spark = mapped.sparkSession

    def counted(rows: DataFrame, sign: int, offered: bool = False) -> DataFrame:
        return rows.groupBy("batch_id").agg((sign * F.count(F.lit(1))).alias("rows"), F.lit(offered).alias("offered"))

    # What the table holds after the append less what it held before: counts of batches, no second search for lines.
    changes = counted(mapped, 0, offered=True)
    if written(spark, path):
        changes = changes.unionByName(counted(spark.read.parquet(path), -1))
    changes = materialize(changes, "staged-before").unionByName(counted(append_table(mapped, path, LINE), 1))
    totals = changes.groupBy("batch_id").agg(F.sum("rows").alias("inserted"), F.max("offered").alias("offered"))
    return materialize(totals.filter("offered").drop("offered"), "inserted")
