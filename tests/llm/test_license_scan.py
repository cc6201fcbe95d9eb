"""License phrases and template matches against plain searches through every block."""

from __future__ import annotations

import random
import re

import pytest

from keelson.llm import jobs, license_scan
from tests.llm.corpus import empty_documents, odd_documents, prose, save

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def places(text: str | None) -> list[tuple[int, str]]:
    found, all_words = [], words(text)
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(all_words)) if all_words[i : i + len(parts)] == parts]
    return sorted(found)


def check(rows, docs):
    texts = sorted(((d.doc_id is None, d.doc_id or 0, words(d.text), places(d.text)) for d in docs), key=str)
    got = sorted(((r.doc_id is None, r.doc_id or 0, r) for r in rows), key=lambda r: (str(r[:2]), r[2].n_words))
    texts.sort(key=lambda t: (str(t[:2]), len(t[2])))
    assert len(got) == len(texts)
    for (_, _, all_words, found), (_, _, row) in zip(texts, got):
        starts = [i for i, _ in found]
        assert (row.n_words, row.n_base) == (len(all_words), len(found))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score >= 0.9) == bool(row.labels)


def test_given_documents(spark, small_dir):
    rows = jobs.scan_licenses(spark, small_dir).collect()
    docs = jobs.table(spark, small_dir, "documents").collect()
    check(rows, docs)
    labels = {r.doc_id: r.labels for r in rows}
    for doc in docs:
        assert ("gpl" in labels[doc.doc_id]) == ("GNU General Public License" in doc.text)


def test_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    more = [(20, "x under the MIT license under the\nMIT-License. CC BY NC cc.by.nc é"), (21, "apache license version 2")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    check(jobs.scan_licenses(spark, save(docs, tmp_path)).collect(), docs.collect())
    assert jobs.scan_licenses(spark, save(empty_documents(spark), tmp_path / "none")).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9, 1.0])
def test_filters_lose_no_block(threshold):
    rng = random.Random(8)
    pool = sorted({w for _, t in license_scan.TEMPLATES for w in license_scan.tokens(t)})
    frequencies = {word: rng.randint(0, 50) for word in pool}
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, frequencies, threshold, block=16)
    for seed in range(60):
        noise = license_scan.tokens(prose(seed, 40))
        text = rng.choices(pool + noise, k=150)
        text[50:50] = license_scan.tokens(rng.choice(license_scan.TEMPLATES)[1])
        expected = set()
        for start in range(0, len(text), 8):
            held = set(text[start : start + 16])
            for label, template in license_scan.TEMPLATES:
                wanted = set(license_scan.tokens(template))
                if len(held & wanted) / len(wanted) >= threshold - 1e-9:
                    expected.add((label, start, len(held & wanted) / len(wanted)))
        assert {(label, first, c) for label, first, _, c in index.matches(text)} == expected
