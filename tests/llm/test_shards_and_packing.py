"""Sharding, packing and mixing against exact laws and brute force."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import jobs, packing, replication, sharding
from tests.llm.corpus import empty_documents, odd_documents, prose, save


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 5 + i % 70), "en", f"s{min(i % 40, 7)}") for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5, "doc_id")


def test_shards_hold_every_row_once_in_gapless_slots(spark, docs):
    placed = sharding.shuffled_shards(docs, shards=7, bucket_bytes=20_000).select("record.doc_id", "shard", "slot").collect()
    assert sorted(r.doc_id for r in placed) == list(range(900))
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shuffle_is_uniform_and_depends_on_the_seed_only(docs):
    def order(seed):
        placed = sharding.shuffled_shards(docs, shards=3, seed=seed, bucket_bytes=20_000)
        return [r.doc_id for r in placed.orderBy("shard", "slot").select("record.doc_id").collect()]

    first = order(1)
    assert first == order(1) and first != order(2)
    assert abs(np.corrcoef(np.arange(900), first)[0, 1]) < 0.15


def test_shards_of_odd_rows(spark, tmp_path):
    rows = jobs.shard_documents(spark, save(odd_documents(spark), tmp_path)).collect()
    assert len(rows) == 12 and len({(r.shard, r.slot) for r in rows}) == 12
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 3} == {(1, 0)}
    text = "naïve 😀 text with spaces \U0001d54f".encode()
    assert [(r.size, r.text_crc32) for r in rows if r.doc_id == 8] == [(len(text) + 1, zlib.crc32(text))]
    assert jobs.shard_documents(spark, save(empty_documents(spark), tmp_path / "none")).count() == 0


def test_written_shards_read_back(docs, tmp_path):
    placed = sharding.shuffled_shards(docs, shards=4)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    back = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert back.groupBy("shard").count().count() == 4
    assert back.select(docs.columns).exceptAll(docs).count() == 0 and back.count() == 900


def test_best_fit_takes_the_fullest_bin_with_room():
    assert packing.best_fit(np.array([5, 6, 4, 3, 2]), 10).tolist() == [1, 0, 0, 1, 1]


def check_layout(rows, capacity):
    """Sequences are gapless from 0 and never overfull."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_rounds_lose_nothing_and_fill_sequences(spark):
    rng = np.random.default_rng(3)
    lengths = [int(x) for x in rng.integers(1, 600, 3000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "n long, length long")
    packed = packing.pack(items, capacity=1000, items_per_task=300)
    rows = packed.select("item.n", "item.length", "sequence_id", "offset").collect()
    assert sorted((r.n, r.length) for r in rows) == list(enumerate(lengths))
    assert check_layout(rows, 1000) <= 1.03 * sum(lengths) / 1000


def test_token_pieces_of_odd_rows_equal_plain_tokenizing(spark, tmp_path):
    from tokenizers import Tokenizer

    docs = odd_documents(spark)
    rows = jobs.pack_documents(spark, save(docs, tmp_path)).collect()
    check_layout(rows, 4096)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc in docs.collect():
        ids = plain.encode(doc.text or "", add_special_tokens=False).ids + [1]
        for piece, low in enumerate(range(0, len(ids), 4096)):
            part = np.asarray(ids[low : low + 4096], dtype="<u4")
            expected[doc.doc_id, piece, low, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    assert jobs.pack_documents(spark, save(empty_documents(spark), tmp_path / "none")).count() == 0


def test_words_are_tokenized_alike_alone_and_in_texts():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's  the\tcat's 3rd\r\nÉTÉ́ <|endoftext|>x ΑΣ ́a\x0bb\x1cc d 'S", "", "İstanbul ≠ don't!!"]
    got = list(packing.WordTokens(jobs.tokenizer_json()).encode(texts))
    assert got == [np.asarray(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]


def test_tokenizing_needs_less_memory_than_a_large_batch():
    words = prose(7, 20_000).split()
    texts = [" ".join(words[i % 9_000 :][:1_000]) for i in range(4_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4_000)), "text": texts})
    del texts
    cut = packing._cut_pieces(jobs.tokenizer_json(), 4096, 1)
    assert sum(len(pieces) for pieces in cut([batch.slice(0, 20)])) >= 20
    tracemalloc.start()
    try:
        assert sum(len(set(pieces["doc_id"].to_pylist())) for pieces in cut([batch])) == 4_000
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes
    finally:
        tracemalloc.stop()


def test_mixture_meets_the_target_weights(spark, docs):
    sources = sorted(r.source for r in docs.select("source").distinct().collect())
    weights = spark.createDataFrame([(s, 1.0 + i % 3) for i, s in enumerate(sources)], "source string, weight double")
    mixed = replication.replicate(docs, replication.repetition_rates(docs, weights, epochs=20.0))
    size = F.octet_length("record.text") + 1
    got = {r.source: r.n for r in mixed.groupBy("record.source").agg(F.sum(size).alias("n")).collect()}
    share = sum(1.0 + i % 3 for i in range(len(sources)))
    for i, source in enumerate(sources):
        assert got[source] / sum(got.values()) == pytest.approx((1.0 + i % 3) / share, rel=0.12)
    order = [r.doc_id for r in mixed.select("record.doc_id").limit(200).collect()]
    assert order != sorted(order)


def test_copy_counts_follow_the_poisson_distribution(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 2 = 0, 'low', 'high') AS source")
    rates = spark.createDataFrame([("low", 0.8), ("high", 40.0)], "source string, rate double")
    counts = replication.replicate(docs, rates).groupBy("record.doc_id").count().toPandas()
    high = counts[counts["doc_id"] % 2 == 1]["count"]
    assert high.mean() == pytest.approx(40, rel=0.02) and high.var() == pytest.approx(40, rel=0.1)
    low = counts[counts["doc_id"] % 2 == 0]["count"]
    assert low.sum() / 10_000 == pytest.approx(0.8, rel=0.05)
    assert len(low) / 10_000 == pytest.approx(1 - np.exp(-0.8), rel=0.05)


def test_mixing_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    first = jobs.mix_documents(spark, save(docs, tmp_path)).collect()
    again = jobs.mix_documents(spark, str(tmp_path)).collect()
    assert Counter(first) == Counter(again)
    assert {r.doc_id for r in first} <= {r.doc_id for r in docs.collect()}
    assert jobs.mix_documents(spark, save(empty_documents(spark), tmp_path / "none")).count() == 0
