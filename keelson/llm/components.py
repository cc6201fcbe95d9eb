"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import materialize

#: The centres of nodes with more links are sent to the links, which else would meet in one task.
MOST_LINKS = 1000


def _star(links: DataFrame, keep: Column) -> DataFrame:
    """Link the chosen neighbours of every node, and the node itself, to the smallest of them."""
    smallest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("centre"), F.count(F.lit(1)).alias("n"))
    large = F.broadcast(smallest.filter(f"n > {MOST_LINKS}").select("node", F.col("centre").alias("sent")))
    small = smallest.filter(f"n <= {MOST_LINKS}").select("node", "centre")
    known = links.join(large, "node", "left")
    rest = known.filter("sent IS NULL").select("node", "other").join(small, "node")
    joined = known.filter("sent IS NOT NULL").select("node", "other", F.col("sent").alias("centre")).unionByName(rest)
    moved = joined.filter(keep).select(F.col("other").alias("node"), F.col("centre").alias("other"))
    return moved.filter("node <> other")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns node and component.

    ``links`` has two long columns, node and other, in any direction; repeated
    links and links to oneself do no harm.  Alternates between linking larger
    neighbours and smaller neighbours to the smallest one, which takes a few
    rounds even for long chains; each round is written to the shared folder.
    """

    def downwards(df: DataFrame) -> DataFrame:
        pair = df.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        return pair.filter("node <> other").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())

    current = materialize(downwards(links), "links")
    before, now = None, state(current)
    while now != before:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = materialize(downwards(_star(both, F.col("other") > F.col("node"))), "links")
        small = _star(large, F.lit(True)).unionByName(large.groupBy("node").agg(F.min("other").alias("other")))
        current = materialize(downwards(small), "links")
        before, now = now, state(current)
    roots = current.select(F.col("other").alias("node")).distinct()
    return current.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
