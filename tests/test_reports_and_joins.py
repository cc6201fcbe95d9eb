"""Distributed ranking and the binned range join against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from keelson.operators.reconcile import range_join
from keelson.operators.reports import global_rank


def test_global_rank_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50), f"k{rng.randint(0, 9)}") for i in range(500)]
    df = spark.createDataFrame(rows, "id int, score int, tag string").repartition(5)
    got = {r.id: r.rank for r in global_rank(df, [F.col("score").desc(), F.col("tag"), F.col("id")]).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_range_join_equals_brute_force(spark):
    base = dt.datetime(2026, 3, 1)
    rng = random.Random(3)
    rows = [(f"r{i}", rng.choice(["a", "b"]), base + dt.timedelta(minutes=rng.randint(0, 60 * 30))) for i in range(400)]
    rows.append(("null-time", "a", None))
    wins = []
    for i in range(40):
        start = base + dt.timedelta(minutes=rng.randint(0, 60 * 30))
        wins.append((f"w{i}", rng.choice(["a", "b"]), start, start + dt.timedelta(minutes=rng.choice([0, 5, 60, 200]))))
    r = spark.createDataFrame(rows, "id string, brand string, t timestamp")
    w = spark.createDataFrame(wins, "batch_id string, brand_key string, requested_from timestamp, requested_to timestamp")
    got = {(x.batch_id, x.id) for x in range_join(r, w, "brand", "t").collect()}
    expected = {
        (wi[0], ri[0]) for wi in wins for ri in rows if ri[2] is not None and ri[1] == wi[1] and wi[2] <= ri[2] < wi[3]
    }
    assert got == expected
