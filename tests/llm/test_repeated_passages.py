"""Suffix arrays against sorting, and repeated passages against a count of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelson.llm import jobs, repeated_passages
from keelson.llm.suffix_array import suffix_array
from tests.llm.corpus import empty_documents, odd_documents, save


@given(st.text("abc", max_size=40) | st.text(max_size=20))
def test_suffix_arrays_equal_sorted_suffixes(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plainly(texts, length=400):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    found = []
    for text in texts:
        marks = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                marks[i : i + length] = b"\1" * length
        kept = bytes(byte for byte, mark in zip(text, marks) if not mark)
        found.append((len(text), sum(marks), len([m for m in bytes(marks).split(b"\0") if m]), hashlib.sha256(kept).hexdigest()))
    return found


def corpus():
    rng = random.Random(5)

    def noise(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    shared, short, long = noise(500), noise(330), noise(3000)
    texts = [noise(300) + shared + noise(200) for _ in range(60)] + [noise(50) + short + noise(60) for _ in range(5)]
    texts += [long, long, long[:1500] + "X" + long[1501:], long[700:2200], shared, shared[:450], noise(399)]
    return texts + [None, "", "a" * 3000, "ab" * 900, "same line again\n" * 80]


@pytest.mark.parametrize("compared", [200, 10])
def test_passages_equal_a_count_of_all_strings(spark, tmp_path, monkeypatch, compared):
    """With few stretches compared in a task, crowded anchors take the way that counts strings one by one."""
    monkeypatch.setattr(repeated_passages, "COMPARED_STRETCHES", compared)
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r[0]: tuple(r)[1:] for r in jobs.remove_repeated_passages(spark, save(docs, tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == plainly(texts)


def test_few_strings_of_near_copies_are_counted_alone(spark, monkeypatch):
    # Made-up copies of one text with an edit each.
    rng = random.Random(8)
    base, texts = "".join(rng.choices("abcdefgh ", k=1_500)), []
    for _ in range(60):
        place = rng.randrange(1_500)
        texts.append(base[:place] + "".join(rng.choices("XYZ", k=12)) + base[place + 12 :])
    monkeypatch.setattr(repeated_passages, "COMPARED_STRETCHES", 5)
    settle, counts = repeated_passages._settled_in_runs, []

    def counted(pieces):
        settled, strings = settle(pieces)
        counts.append((strings.count(), pieces.selectExpr("sum(strings)").first()[0]))
        return settled, strings

    monkeypatch.setattr(repeated_passages, "_settled_in_runs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept_sha256 for r in repeated_passages.repeated_passages(docs).collect()}
    assert [got[i] for i in range(60)] == [kept for *_, kept in plainly(texts)]
    (alone, strings), = counts
    assert 0 < alone < strings / 2


def test_long_texts_are_read_in_lots(spark, monkeypatch):
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefgh", k=5_000))
    monkeypatch.setattr(repeated_passages, "LOT", 1_000)
    data = repeated_passages.np.frombuffer(text.encode(), dtype="uint8")
    start, strings, *_ = repeated_passages.stretches(data)
    covered = [place for low, n in zip(start, strings) for place in range(low, low + n)]
    assert covered == list(range(5_000 - repeated_passages.LENGTH + 1))


def test_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    got = Counter(tuple(r)[1:] for r in jobs.remove_repeated_passages(spark, save(docs, tmp_path)).collect())
    texts = [r.text for r in docs.collect() if len(r.text or "") < 10_000]
    expected = Counter(plainly(texts))
    assert not expected - got and sum((got - expected).values()) == 1
    assert jobs.remove_repeated_passages(spark, save(empty_documents(spark), tmp_path / "none")).count() == 0
