"""Document measures, host verdicts and fingerprints against brute force over whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.llm import host_rules, jobs, syncmers
from tests.llm.corpus import empty_documents, odd_documents, prose, save

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


@pytest.mark.parametrize("corpus", ["odd", "given"])
def test_measures_match_brute_force(spark, tiny_dir, tmp_path, corpus):
    folder = tiny_dir if corpus == "given" else save(odd_documents(spark), tmp_path)
    got = jobs.judge_documents(spark, folder).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    expected = Counter((d.doc_id, *measures(d.text)) for d in jobs.table(spark, folder, "documents").collect())
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == expected
    assert not any(r.kept and r.base_failed for r in got)


def test_borderline_documents_follow_their_host(spark):
    clean = prose(5, 100)
    border = clean + " " + "* " * 20
    rows = [("good", clean)] * 80 + [("good", border)] * 3 + [("bad", border)] * 60 + [("bad", clean)] * 4
    rows += [("tiny", border), (None, clean)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    judged = host_rules.judge(host_rules.measure(docs)).select("record.text", "record.source", "kept", "host_rate").collect()
    assert len(judged) == len(rows)
    assert all(r.kept for r in judged if r.text == clean)
    assert {r.source: r.kept for r in judged if r.text == border and r.source != "tiny"} == {"good": True, "bad": False}
    rate = {r.source: r.host_rate for r in judged}
    # One failing document does not make a host as bad as sixty do.
    assert rate["good"] < rate["tiny"] < rate["bad"]


def test_a_host_worse_than_the_others_loses_its_borderline_documents(spark, large_dir):
    # The host "poor" is made up: it takes half of the failing and a quarter of the other given documents.
    _, clear, fails = host_rules._failures("measured")
    poor = F.expr("pmod(xxhash64(record.doc_id), 4)") < F.when(fails, 2).otherwise(1)
    measured = host_rules.measure(jobs.table(spark, large_dir, "documents").select("doc_id", "source", "text"))
    source = F.when(poor, "poor").otherwise(F.col("record.source"))
    dealt = measured.select(F.struct("record.doc_id", source.alias("source")).alias("record"), "measured")
    judged = host_rules.judge(dealt.localCheckpoint()).withColumn("by_host", ~clear & ~F.col("kept"))
    labels = jobs.table(spark, large_dir, "labels").select("doc_id", "quality")
    rows = judged.select("record.*", "by_host", "host_rate").join(labels, "doc_id", "left").filter("by_host").collect()
    assert len(rows) > 100
    assert {r.source for r in rows} == {"poor"} and rows[0].host_rate < 0.5
    assert not any(r.quality == 1 for r in rows)


def test_no_documents(spark, tmp_path):
    folder = save(empty_documents(spark), tmp_path)
    assert jobs.judge_documents(spark, folder).count() == 0
    assert jobs.fingerprint_documents(spark, folder).count() == 0


def test_edited_texts_use_the_next_document(spark, tiny_dir):
    docs = sorted(jobs.table(spark, tiny_dir, "documents").collect(), key=lambda d: -d.doc_id)
    got = {r.doc_id: r for r in jobs.fingerprint_documents(spark, tiny_dir).collect()}
    assert len(got) == len(docs)
    for doc, following in zip(docs, docs[1:] + docs[:1]):
        cut = len(doc.text) // 3
        edited = doc.text[: len(doc.text) - cut] + following.text[:cut]
        row = got[doc.doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(doc.text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_next <= 1
    by_text = {}
    for doc in docs:
        assert by_text.setdefault(doc.text, got[doc.doc_id].fingerprint) == got[doc.doc_id].fingerprint
    long_ones = [got[d.doc_id] for d in docs if len(d.text) > 1000]
    assert sum(r.near_edited > 0.4 for r in long_ones) > 0.95 * len(long_ones)


def test_blocks_of_neighbouring_ids_join_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(syncmers, "BLOCK_BYTES", 300)
    rows = [(i * i - 50, f"text {i}") for i in range(200)] + [(None, "last")]
    followed = syncmers.with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    following = {r.text: r.next_text for r in followed}
    assert len(followed) == 201
    assert all(following[f"text {i}"] == f"text {i - 1}" for i in range(1, 200))
    assert following["text 0"] == "last" and following["last"] == "text 199"


def test_fingerprints_of_odd_rows(spark, tmp_path):
    rows = jobs.fingerprint_documents(spark, save(odd_documents(spark), tmp_path)).collect()
    assert len(rows) == 12
    assert all(r.fingerprint is not None and r.near_next is not None for r in rows)
    assert [r.fingerprint for r in rows if r.doc_id == 3] == [""]


def test_short_texts_have_fingerprints_of_their_own(spark):
    rows = [(prose(100 * n + i, n, n), prose(100 * n + i + 50, n, n)) for n in range(1, 15) for i in range(40)]
    one, other = syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b"))
    compared = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", F.size(one).alias("n"), syncmers.likeness(one, other).alias("likeness")
    )
    for row in compared.collect():
        assert row.n > 0
        assert row.likeness < 1 or set(row.a.split()) == set(row.b.split())


def test_anchors_do_not_depend_on_context(spark):
    middle = prose(9, 200)
    one, other = prose(10, 50) + " " + middle, prose(11, 77) + " " + middle
    row = spark.createDataFrame([(one, other)], "a string, b string").select(
        syncmers.shared_passages(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b"))).alias("shared"),
        syncmers.anchors(F.col("a")).alias("all"),
    ).first()
    assert {b.other - b.one for b in row.shared} == {27}
    assert len(row.shared) == sum(a.position >= 50 for a in row.all) > 30
