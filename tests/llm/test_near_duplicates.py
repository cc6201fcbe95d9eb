"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from keelson.llm import components as graph
from keelson.llm import jobs, lsh_forest
from keelson.llm.components import components
from tests.llm.corpus import empty_documents, odd_documents, prose, save

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute_force(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {doc_id: shingle_set(text) for doc_id, text in docs}
    holders: dict[tuple, list[int]] = {}
    for doc_id, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(doc_id)
    group = {doc_id: doc_id for doc_id in sets}

    def root(x: int) -> int:
        while group[x] != x:
            x = group[x]
        return x

    for doc_id, found in sets.items():
        shared = Counter(other for shingle in found for other in holders[shingle] if other > doc_id)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(found) + len(sets[other]) - n):
                low, high = sorted((root(doc_id), root(other)))
                group[high] = low
    return {doc_id: (len(found), root(doc_id)) for doc_id, found in sets.items()}


def groups(spark, folder) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.group_near_duplicates(spark, folder).collect()}


def test_given_documents(spark, small_dir):
    docs = [(d.doc_id, d.text) for d in jobs.table(spark, small_dir, "documents").collect()]
    assert groups(spark, small_dir) == brute_force(docs)


@pytest.mark.parametrize("window", [256, 32])
def test_large_family_of_borderline_copies(spark, window):
    rng = random.Random(4)
    base, rows = prose(1, 300).split(" "), []
    for i in range(400):
        words = list(base)
        for place in rng.sample(range(len(words)), rng.randint(2, 12)):
            words[place] = f"changed{rng.random()}"
        rows.append((i, " ".join(words)))
    rows += [(400 + i, prose(50 + i, 40)) for i in range(50)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grouped = lsh_forest.near_duplicates(docs, window=window).select("record.doc_id", "n_shingles", "component_id")
    got, expected = {r[0]: tuple(r[1:]) for r in grouped.collect()}, brute_force(rows)
    wrong = [d for d in expected if got[d] != expected[d]]
    assert not wrong


def test_small_groups_that_share_a_passage(spark):
    # Made-up texts: two of a group are alike by 0.765, two of different groups by 0.7.
    passage = prose(7, 251)
    rows = [(i, " ".join([passage, prose(1000 + i % 200, 13), prose(2000 + i, 40)])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grouped = lsh_forest.near_duplicates(docs, window=8).select("record.doc_id", "n_shingles", "component_id")
    got, expected = {r[0]: tuple(r[1:]) for r in grouped.collect()}, brute_force(rows)
    assert {component for _, component in expected.values()} == set(range(200))
    assert got == expected


def test_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    rows = lsh_forest.near_duplicates(docs).select("record.doc_id", "n_shingles", "component_id", "first").collect()
    assert len(rows) == 12
    assert [(r.component_id, r.first) for r in rows if r.doc_id in (1, 2)].count((1, True)) == 1
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}
    assert all(r.component_id == r.doc_id and r.first for r in rows if r.doc_id not in (1, 2))
    assert {r.n_shingles for r in rows if r.doc_id in (3, 4, None)} == {0}
    assert jobs.group_near_duplicates(spark, save(empty_documents(spark), tmp_path)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, n) for n in range(900, 1100)] + [(5000, 5000), (7, 3), (2000, 2001)] * 2
    got = dict(tuple(r) for r in components(spark.createDataFrame(links, "node long, other long")).collect())
    expected = {n: 0 for n in range(301)} | {n: 900 for n in range(900, 1100)} | {2000: 2000, 2001: 2000}
    assert got == expected


def test_centres_of_large_stars_are_sent_without_copying_nodes(spark, monkeypatch, capsys):
    monkeypatch.setattr(graph, "MOST_LINKS", 20)
    links = [(n, 0) for n in range(1, 200)] + [(n, n + 1) for n in range(300, 310)] + [(199, 305)]
    table = spark.createDataFrame(links, "node long, other long")
    assert dict(tuple(r) for r in components(table).collect()) == {n: 0 for n in [*range(200), *range(300, 311)]}
    graph._star(table, table.other > -1).explain()
    assert "Generate" not in capsys.readouterr().out


def test_only_rows_that_may_be_joined_are_marked(spark):
    rows = spark.range(0, 5000).selectExpr("id AS row", "string(id) AS text")
    marked = lsh_forest._marked(rows, spark.range(0, 5000, 100).selectExpr("id AS row"), "row")
    likely = {r.row for r in marked.filter("likely").collect()}
    assert marked.count() == 5000 and likely >= set(range(0, 5000, 100)) and len(likely) < 60
    assert not lsh_forest._marked(rows, rows.select("row").limit(0), "row").filter("likely").count()
