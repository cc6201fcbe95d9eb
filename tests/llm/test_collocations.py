"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelson.llm import collocations, jobs
from tests.llm.corpus import empty_documents, odd_documents, save


def plainly(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) if i + n <= len(words))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * around[p] < 80 * a:
                score, cut = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("budget", [1_500_000, 3_000])
def test_phrases_equal_a_plain_count_for_any_number_of_groups(spark, monkeypatch, budget):
    rng = random.Random(3)
    words, ends = ["the", "of", "New", "york", "a", "é", "X", "\x1cq", "to", "be"], [" ", " ", " ", "  ", "\t", ". ", "\n", "!"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 300))) for _ in range(300)]
    rows = [(rng.choice(["en", "de", None]), text) for text in texts] + [("en", None), ("fr", ""), ("xx", "one")]
    counted = collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: counted(docs, least, budget))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(tuple(r) for r in collocations.collocations(docs, 30, 50).collect()) == plainly(rows, 30, 50)


def test_groups_keep_to_the_budget():
    counts = np.random.default_rng(1).integers(0, 900, (3, 500))
    counts[0, 7] = 5_000
    groups = collocations.group_prefixes(counts, 1_000)
    assert groups[0, 7] == -1 and (groups < 0).sum() == 1
    assert np.bincount(groups[groups >= 0], weights=counts[groups >= 0]).max() <= 1_000


def test_odd_and_empty_tables(spark, tmp_path):
    rows = jobs.mine_collocations(spark, save(odd_documents(spark), tmp_path)).collect()
    assert [(r.phrase, r.a, r.n) for r in rows if "same" in r.phrase] == [("same line again", 40, rows[0].n)]
    assert jobs.mine_collocations(spark, save(empty_documents(spark), tmp_path / "none")).count() == 0
