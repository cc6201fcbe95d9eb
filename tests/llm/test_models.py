"""The quality classifier on held-out labels, and model losses against counting in plain Python."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from keelson.llm import cross_entropy, jobs, passage_model
from tests.llm.corpus import empty_documents, odd_documents, prose, save


def ranking_quality(scores: np.ndarray, labels: np.ndarray) -> float:
    """The chance that a row of label 1 scores above one of label 0."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    return float((ones[:, None] > zeros[None, :]).mean() + 0.5 * (ones[:, None] == zeros[None, :]).mean())


def test_held_out_accuracy(spark, large_dir):
    rows = {r.doc_id: r for r in jobs.score_quality(spark, large_dir).collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows.values())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    tested = [(rows[r.doc_id].score, r.quality) for r in jobs.table(spark, large_dir, "labels").collect() if rows[r.doc_id].held_out]
    scores, labels = map(np.array, zip(*tested))
    assert ranking_quality(scores, labels) > 0.97
    assert ((scores >= 0.7) == labels).mean() > 0.97


def test_attention_finds_the_passage_that_decides():
    """One passage of capitals among clean ones makes a document bad."""
    bags, labels = [], []
    for i in range(240):
        text = prose(i, 600)
        if i % 2:
            at = i * 7 % 3000
            text = text[:at] + text[at : at + 1200].upper() + text[at + 1200 :]
        bags.append(text)
        labels.append(1.0 - i % 2)
    model = passage_model.train([passage_model.encode_passages(t.encode()) for t in bags[:160]], np.array(labels[:160]))
    scores = np.array([model.score(t) for t in bags[160:]])
    assert ((scores > 0.5) == np.array(labels[160:])).mean() > 0.95


def test_long_texts_score_alike_in_chunks(monkeypatch):
    text = prose(1, 4000) + prose(2, 1500).upper()
    rng = np.random.default_rng(0)
    model = passage_model.train([passage_model.encode_passages(prose(i, 200).encode()) for i in range(40)], rng.integers(0, 2, 40))
    whole = model.score(text)
    monkeypatch.setattr(passage_model, "CHUNK", 3)
    assert model.score(text) == pytest.approx(whole, abs=1e-6)


def test_scoring_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    folder = save(docs, tmp_path)
    save(spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    assert {r.score for r in jobs.score_quality(spark, folder).collect()} == {0.5}
    assert jobs.compare_losses(spark, folder).count() == 12
    save(spark.createDataFrame([(1, 1, 0), (6, 1, 0), (7, 0, 0), (5, None, 0)], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    rows = jobs.score_quality(spark, folder).collect()
    assert len(rows) == 12 and all(0 <= r.score <= 1 for r in rows)
    losses = jobs.compare_losses(spark, folder).collect()
    assert len(losses) == 12
    assert {(r.n_words, r.difference) for r in losses if r.doc_id in (3, 4)} == {(0, 0.0)}
    empty = save(empty_documents(spark), tmp_path / "none")
    save(spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_path / "none", "labels")
    assert jobs.score_quality(spark, empty).count() == jobs.compare_losses(spark, empty).count() == 0


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_losses_match_plain_counting(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(cross_entropy, "BROADCAST_ROWS", broadcast_rows)
    rows = [(i, prose(i % 90, 80) + " the end of the text", i % 3 == 0) for i in range(300)]
    got = cross_entropy.loss_difference(spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()

    words, pairs = (Counter(), Counter()), (Counter(), Counter())
    split = {i: re.split(r"\s+", text.lower()) for i, text, _ in rows}
    for i, _, target in rows:
        for model in (0, 1) if target else (1,):
            words[model].update(split[i])
            pairs[model].update(zip(split[i], split[i][1:]))
    vocabulary = {w for w, n in words[1].items() if n >= cross_entropy.WORD_COUNT}

    def loss(model: int, text: list[str]) -> float:
        total = sum(words[model].values())
        unknown = total - sum(words[model][w] for w in vocabulary)

        def count(word):
            return words[model][word] if word in vocabulary else unknown

        def single(word):
            return (count(word) + 0.5) / (total + 0.5 * (len(vocabulary) + 1))

        result = -math.log(single(text[0]))
        for history, word in zip(text, text[1:]):
            known = {history, word} <= vocabulary and pairs[1][history, word] >= cross_entropy.PAIR_COUNT
            together = pairs[model][history, word] if known else 0
            result -= math.log((together + cross_entropy.STRENGTH * single(word)) / (count(history) + cross_entropy.STRENGTH))
        return result / len(text)

    assert len(got) == 300
    for row in got:
        target, background = (loss(model, split[row.doc_id]) for model in (0, 1))
        assert row.difference == pytest.approx(background - target)
    in_target = [r.difference for r in got if r.doc_id % 3 == 0]
    assert np.mean(in_target) > np.mean([r.difference for r in got if r.doc_id % 3])
