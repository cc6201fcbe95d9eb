"""Phrases whose words keep together, counted in suffix subtrees that each fit in memory.

Every word of the corpus starts a suffix of up to ``DEPTH`` words.  The first
words of the suffixes are grouped so that each group's suffixes fit the memory
of a task; first words that are too frequent are told apart by their second
word, and so on.  A group's suffixes form subtrees that need nothing from other
groups: sorted, each prefix is a node, and its count is the sum of its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import materialize

DEPTH = 4
PREFIX = pa.schema({"lang": pa.string(), "depth": pa.int32(), "bucket": pa.int32(), "n": pa.int64()})
CHUNK = pa.schema(
    {"group": pa.int64(), "lang": pa.string()} | dict.fromkeys(["words", "suffixes", "levels", "times"], pa.binary())
)
PHRASE = pa.schema({"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()})
#: Characters of a language's texts that are read together.
LOT = 4_000_000
#: Upper case to lower, what ends a piece to a line feed, tabs to spaces.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def _suffixes(texts: list[str], lang: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, their hashes, and every suffix as numbers of words (0: none, as at the end of a piece)."""
    data = "\n".join(texts).encode().translate(_LETTERS)
    tokens = data.replace(b"\n", b" \n ").split(b" ")
    numbers = {word: n for n, word in enumerate(dict.fromkeys([b"\n", b"", *tokens]))}
    ids = np.fromiter(map(numbers.__getitem__, tokens), dtype=np.int32, count=len(tokens))
    ids = np.append(ids[ids != 1], np.zeros(DEPTH, dtype=np.int32))
    suffixes = np.stack([ids[depth : len(ids) - DEPTH + depth] for depth in range(DEPTH)])
    for depth in range(1, DEPTH):
        suffixes[depth][suffixes[depth - 1] == 0] = 0
    seed = crc32(lang.encode())
    hashes = np.fromiter((crc32(word, seed) for word in numbers), dtype=np.uint64, count=len(numbers))
    return list(numbers), hashes, suffixes[:, suffixes[0] != 0]


def _prefix_buckets(hashes: np.ndarray, suffixes: np.ndarray, buckets: int) -> Iterator[np.ndarray]:
    """A bucket for the first word of each suffix, for its first two words, and so on."""
    value = np.zeros(suffixes.shape[1], dtype=np.uint64)
    for words in suffixes:
        value = (value + hashes[words]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        yield (value % np.uint64(buckets)).astype(np.int64)


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time, in lots as large as can be."""
    lots: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            lots.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > LOT:
                yield lang, lots.pop(lang)
                sizes.pop(lang)
            elif sum(sizes.values()) > 4 * LOT:
                yield from lots.items()
                lots, sizes = {}, {}
    yield from lots.items()


def _count_prefixes(buckets: int):
    """Arrow mapper from texts to the number of suffixes in each bucket, and of words in each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((DEPTH - 1, buckets), dtype=np.int64)
        words: dict[str, int] = {}
        for lang, texts in _lots(batches):
            _, hashes, suffixes = _suffixes(texts, lang)
            words[lang] = words.get(lang, 0) + suffixes.shape[1]
            for count, bucket in zip(counts, _prefix_buckets(hashes, suffixes, buckets)):
                count += np.bincount(bucket, minlength=buckets)
        depth, bucket = np.nonzero(counts)
        none = np.zeros(len(words), dtype=np.int64)
        columns = (
            [*words, *[None] * len(depth)], np.append(none, depth + 1), np.append(none, bucket),
            np.append(np.array(list(words.values()), dtype=np.int64), counts[depth, bucket]),
        )
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, PREFIX.types)], schema=PREFIX)

    return run


def group_prefixes(counts: np.ndarray, budget: int) -> np.ndarray:
    """Groups of buckets (rows: depths) with at most ``budget`` suffixes; -1 for a bucket that alone has more."""
    groups = np.full(counts.shape, -1)
    fitting = np.flatnonzero(counts.ravel() <= budget)
    totals = np.cumsum(counts.ravel()[fitting])
    # Half a budget per step, so that a group never exceeds the whole with the bucket that crosses its edge.
    crossing = counts.ravel()[fitting] > budget // 2
    steps = totals // max(1, budget // 2)
    groups.ravel()[fitting] = np.where(crossing, steps.max(initial=0) + np.cumsum(crossing), steps)
    return groups


def _deal(groups: np.ndarray):
    """Arrow mapper from texts to the suffixes of each group, equal ones counted, with the words they are made of."""
    last = groups.max(initial=0) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _lots(batches):
            words, hashes, suffixes = _suffixes(texts, lang)
            if not suffixes.shape[1]:
                continue
            group = np.full(suffixes.shape[1], -1)
            level = np.ones(suffixes.shape[1], dtype=np.int64)
            for depth, bucket in enumerate(_prefix_buckets(hashes, suffixes, groups.shape[1])):
                known = groups[depth][bucket] if depth < DEPTH - 1 else last + bucket
                group = np.where(group < 0, known, group)
                level += group < 0
            pairs = suffixes.astype(np.int64)
            order = np.lexsort(((pairs[2] << 32) + pairs[3], (pairs[0] << 32) + pairs[1], group))
            suffixes, group, level = suffixes[:, order], group[order], level[order]
            new = np.append(True, (np.diff(suffixes) != 0).any(axis=0) | (np.diff(group) != 0))
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(group)))
            suffixes, group, level = suffixes[:, first], group[first], level[first]
            edges = np.flatnonzero(np.diff(group, prepend=-2, append=-2))
            rows = []
            for low, high in zip(edges, edges[1:]):
                used, index = np.unique(np.append(0, suffixes[:, low:high]), return_inverse=True)
                kind = np.uint16 if len(used) < 1 << 16 else np.uint32
                rows.append((
                    int(group[low]), lang, b" ".join(words[n] for n in used), index[1:].astype(kind).tobytes(),
                    level[low:high].astype(np.uint8).tobytes(), times[low:high].astype(np.uint32).tobytes(),
                ))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), CHUNK.types)], schema=CHUNK)

    return run


def _count_nodes(least: int):
    """Arrow function from the suffixes of a group to the phrases of its subtrees and their counts."""

    def subtrees(chunks: list[dict]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        numbers: dict[bytes, int] = {b"\n": 0}
        parts = []
        for chunk in chunks:
            own = np.array([numbers.setdefault(word, len(numbers)) for word in chunk["words"].split(b" ")], dtype=np.int64)
            kind = np.uint16 if len(own) < 1 << 16 else np.uint32
            parts.append(own[np.frombuffer(chunk["suffixes"], dtype=kind)].reshape(DEPTH, len(chunk["levels"])))
        suffixes = np.concatenate(parts, axis=1)
        order = np.lexsort(((suffixes[2] << 32) + suffixes[3], (suffixes[0] << 32) + suffixes[1]))
        levels = np.frombuffer(b"".join(chunk["levels"] for chunk in chunks), dtype=np.uint8)
        times = np.frombuffer(b"".join(chunk["times"] for chunk in chunks), dtype=np.uint32)
        return list(numbers), suffixes[:, order], levels[order], times[order].astype(np.int64)

    def run(group: pa.Table) -> pa.Table:
        found = []
        of_lang: dict[str, list[dict]] = {}
        for chunk in group.to_pylist():
            of_lang.setdefault(chunk["lang"], []).append(chunk)
        for lang, chunks in of_lang.items():
            words, suffixes, levels, times = subtrees(chunks)
            new = np.zeros(suffixes.shape[1], dtype=bool)
            new[0] = True
            for depth in range(1, DEPTH + 1):
                own = suffixes[depth - 1]
                new[1:] |= own[1:] != own[:-1]
                first = np.flatnonzero(new)
                counts = np.add.reduceat(times, first)
                # A prefix that several groups share is counted in all of them.
                chosen = (own[first] != 0) & ((counts >= least) | (levels[first] > depth))
                for nodes, count in zip(suffixes[:depth, first[chosen]].T.tolist(), counts[chosen].tolist()):
                    found.append((lang, b" ".join([words[n] for n in nodes]).decode(), depth, count))
        columns = zip(*found) if found else [()] * len(PHRASE)
        return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(columns, PHRASE.types)], schema=PHRASE)

    return run


def phrase_counts(docs: DataFrame, least: int = 30, budget: int = 1_500_000) -> tuple[DataFrame, DataFrame]:
    """How often every phrase of up to DEPTH words stands in the texts of each language, and the words of each language.

    Returns (lang, phrase, words, n) for phrases found at least ``least`` times
    and (lang, n).  ``budget`` is the number of suffixes that a task holds; choose
    it by the memory of the executors, since the table that assigns prefixes to
    groups, which all tasks get, has 16 buckets for each group.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text <> ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << max(12, (16 * size // (6 * budget)).bit_length())
    counted = texts.mapInArrow(_count_prefixes(buckets), "lang string, depth int, bucket int, n long")
    counted = materialize(counted.groupBy("lang", "depth", "bucket").agg(F.sum("n").alias("n")), "prefixes")
    counts = np.zeros((DEPTH - 1, buckets), dtype=np.int64)
    listed = counted.filter("depth > 0").toPandas()
    counts[listed["depth"] - 1, listed["bucket"]] = listed["n"]
    dealt = texts.mapInArrow(
        _deal(group_prefixes(counts, budget)),
        "group long, lang string, words binary, suffixes binary, levels binary, times binary",
    )
    nodes = dealt.groupBy("group").applyInArrow(_count_nodes(least), "lang string, phrase string, words int, n long")
    nodes = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return materialize(nodes, "phrases"), counted.filter("depth = 0").select("lang", "n")


def _part(first: str, last: str):
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {last} - {first} + 1), ' ')")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of 2 to DEPTH words that keep together best, in each language.

    Words are lower-case and separated by spaces and tabs; punctuation and line
    ends part them.  A phrase found a times scores floor(2000000 a / (l + r)) at
    the cut where that is lowest, l and r being the counts of its parts.  One that
    stands inside a longer phrase in 80 percent of its places or more is left out.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, for
    the first ``top`` phrases of each language.  Null texts are empty, a null lang
    is `und`, repeated rows count as often as they stand there, and an empty
    table gives no row.
    """
    phrases, totals = phrase_counts(docs, least)
    candidates = phrases.filter("words > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"left": _part("1", "cut"), "right": _part("cut + 1", "words")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(2000000BD * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(lowest.alias("best"))

    spans = [(first, size) for size in range(2, DEPTH) for first in range(1, DEPTH - size + 2)]
    inside = [F.when(F.lit(first + size - 1) <= F.col("words"), _part(str(first), str(first + size - 1))) for first, size in spans]
    parts = candidates.filter("words > 2").select("lang", "phrase", F.col("a").alias("n"), F.explode(F.array_compact(F.array(*inside))).alias("part"))
    longest = parts.filter("part <> phrase").groupBy("lang", F.col("part").alias("phrase")).agg(F.max("n").alias("around"))
    scored = scored.join(longest, ["lang", "phrase"], "left").filter("around IS NULL OR 100BD * around < 80BD * a")

    order = Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
