"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mixture divided by its
share of the corpus.  Every document draws a number of copies from the Poisson
distribution with that mean, by inverting the distribution at a uniform number
hashed from the document, so a rerun draws the same copies.  The copies are
then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import unit_interval, utf8_bytes
from keelson.session import materialize

#: A larger mean is drawn as a sum of independent parts no larger than this, so exp(-mean) keeps its precision.
LARGEST_PART = 16.0


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, 2, ... as far as a double tells them from 1."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("c"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(acc["c"], F.element_at(acc["c"], -1) + p).alias("c"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, step, lambda acc: acc["c"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """Mean copies per document of each source: columns source and rate.

    ``weights`` holds source and weight (any positive scale; a source without
    one gets no copies).  Without it a source weighs its bytes to the power
    ``temperature``, which lifts small sources.  ``epochs`` is the size of the
    mixture as a multiple of the corpus.  Documents without a source are a
    source of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum(utf8_bytes(F.col("text")) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").na.fill(0.0, ["weight"])
    weighted = materialize(weighted.select("source", "size", F.col("weight").cast("double")), "source-weights")
    size, weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(float(weight or 1.0) or 1.0)
    return weighted.select("source", (F.lit(epochs * float(size or 0)) * share / F.col("size")).alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 9) -> DataFrame:
    """Every document as often as its draw says, in a random order of the whole mixture.

    ``docs`` has doc_id, text and source; returns ``record`` (the whole row)
    and ``copy`` (from 1).  Rows alike in id and text draw alike; null ids and
    texts are hashed as such; an empty table gives no rows; other columns may
    have any name.
    """
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_PART), F.lit(1)).cast("int")
    table = rates.select(
        F.col("source").alias("rated"), parts.alias("parts"), _distribution(F.col("rate") / parts).alias("cumulative")
    )
    # A written table has a known size, by which Spark chooses to broadcast it.
    table = materialize(table, "poisson")
    keyed = docs.select(F.struct("*").alias("record"), F.spark_partition_id().alias("origin"))
    keyed = keyed.withColumn("identity", F.xxhash64("record.doc_id", "record.text"))
    joined = keyed.join(table, F.col("record.source").eqNullSafe(F.col("rated")))

    def draw(total: Column, part: Column) -> Column:
        u = unit_interval(F.lit(seed), part, F.col("identity"))
        return total + F.size(F.filter("cumulative", lambda c: c <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), draw)
    drawn = joined.withColumn("copies", copies).filter("copies > 0")
    exploded = drawn.select("record", "origin", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    mixed = exploded.withColumn("order", F.xxhash64(F.lit(seed + 1), "identity", "copy", "origin"))
    return mixed.repartition("order").sortWithinPartitions("order").select("record", "copy")
