"""Two tokenizers over one text against a plain pass over their tokens."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelson.llm import jobs, token_alignment
from tests.llm.corpus import empty_documents, odd_documents, prose, save

RANKS, PIECES = jobs.tokenizer_file("byte_bpe_50k.tiktoken"), jobs.tokenizer_file("piece_bpe_32k.model")


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 300)))
def test_common_ends_are_found_from_either_side(one, other):
    one, other = sorted(one), sorted(other)
    expected = [(one.index(x), other.index(x)) for x in one if x in other]
    assert token_alignment.common_ends(one, other) == expected
    assert token_alignment.common_ends(other, one) == [(j, i) for i, j in expected]


def plainly(texts):
    """Groups, token counts, links, best links and their counts of each text, one text and one byte end at a time."""
    import sentencepiece

    first = Tokenizer.from_str(jobs.tokenizer_json("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    sizes = token_alignment.TokenPair(RANKS, PIECES).first_sizes
    found, counts = [], Counter()
    for text in texts:
        spaced = (" " + (text or "")).encode()
        a = first.encode(spaced.decode(), add_special_tokens=False).ids
        b = second.encode(text or "")
        names = [second.id_to_piece(i) for i in b]
        parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names)]
        if not text or b"".join(parts) != spaced:
            found.append(None)
            continue
        ends = [{}, {}]
        for side, ids, lengths in ((0, a, [int(sizes[i]) for i in a]), (1, b, map(len, parts))):
            end = 0
            for token, length in zip(ids, lengths):
                end += length
                ends[side][end] = token
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = []
        for low, high in zip([0, *common], common):
            groups.append("|".join(",".join(str(t) for e, t in side.items() if low < e <= high) for side in ends))
        links = [(ends[0][end], ends[1][end]) for end in common]
        counts.update(links)
        found.append((";".join(groups), len(a), len(b), links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (*f[:3], len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3])) if f else ("", 0, 0, 0, 0, 0)
        for f in found
    ]


def test_alignments_equal_a_plain_pass(spark):
    rng = random.Random(1)
    parts = ["a", "b ", "\n", "  ", "\r\n", " ▁", "é", "don't", "<s>", "<|endoftext|>", "\t", "😀", " ", "3rd ", "...", "the "]
    texts = ["".join(rng.choices(parts, k=9)) for _ in range(500)] + [prose(i, 60) for i in range(40)]
    texts += [None, "", " ", "\n", "▁", "\x00a", "\nThe", "a \nb", "a\n\nb", "a\n b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {row[0]: tuple(row)[1:] for row in token_alignment.align(docs, RANKS, PIECES).collect()}
    assert [got[i] for i in range(len(texts))] == plainly(texts)


def test_odd_and_empty_tables(spark, tmp_path):
    rows = jobs.align_tokenizers(spark, save(odd_documents(spark), tmp_path)).collect()
    assert len(rows) == 12
    assert {(r.n_a, r.n_groups, r.groups_sha256) for r in rows if r.doc_id == 3} == {(0, 0, "")}
    assert len({tuple(r) for r in rows if r.doc_id == 1}) == 1
    assert jobs.align_tokenizers(spark, save(empty_documents(spark), tmp_path / "none")).count() == 0
