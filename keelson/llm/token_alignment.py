"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into tokens.  Where a token of one and a
token of the other end at the same byte, the text falls into groups that both
cover whole.  The common ends come from a galloping intersection: each end of
the shorter list is searched in the longer one from the last place found, in
steps that double, then by halving.

Words are aligned once and put together: at a single space or line feed between
other characters neither tokenizer joins what stands on both sides.
"""

from __future__ import annotations

import base64
import gc
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How piece tokenizers write a space.
SPACE = "\u2581"
#: Distinct words that a task aligns at once when it counts, and remembers when it aligns texts.
COUNTED_WORDS, REMEMBERED_WORDS = 400_000, 150_000
#: Characters of text that are handled together.
LOT = 4_000_000


def common_ends(one: list[int], other: list[int]) -> list[tuple[int, int]]:
    """Where two strictly rising lists hold the same values, as pairs of indexes."""
    if len(one) > len(other):
        return [(i, j) for j, i in common_ends(other, one)]
    found, low, size = [], 0, len(other)
    for i, end in enumerate(one):
        if low == size:
            break
        if other[low] < end:
            step = 1
            while low + step < size and other[low + step] < end:
                low += step
                step *= 2
            low = bisect_left(other, end, low + 1, min(low + step, size))
            if low == size:
                break
        if other[low] == end:
            found.append((i, low))
            low += 1
    return found


class Alignment(NamedTuple):
    """Two tokenizers over one text: their ids, the index of each group's last token, and the groups before each word's end."""

    first: np.ndarray
    second: np.ndarray
    first_last: np.ndarray
    second_last: np.ndarray
    word_ends: np.ndarray

    def links(self) -> np.ndarray:
        """Of the two tokens that end each group: id of the first times 2 ** 20, plus that of the second."""
        return (self.first[self.first_last] << 20) + self.second[self.second_last]


class TokenPair:
    """A byte-level tokenizer (as ranks) and a piece tokenizer (as a model) that puts a space before a text and keeps it as it is."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.first_sizes = np.zeros(max(ids.values()) + 1, dtype=np.int64)
        self.first_sizes[list(ids.values())] = [len(token) for token in ids]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.second_bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.second_sizes = np.array([len(piece) for piece in self.second_bytes])

    def align(self, words: list[str]) -> Alignment | None:
        """Align parts from ``split_text``, of any texts; None where the pieces do not give back their bytes."""
        words = [word if word[0] in "\n " else " " + word for word in words]
        text = "".join(words)
        first = self.encoding.encode_ordinary(text)
        # The model puts a space before the text; it is one too many where a line feed comes first.
        second = self.model.encode(text)[1:] if text[0] == "\n" else self.model.encode(text[1:])
        if b"".join(map(self.second_bytes.__getitem__, second)) != text.encode():
            return None
        first, second = np.array(first), np.array(second)
        first_ends = np.cumsum(self.first_sizes[first])
        common = np.array(common_ends(first_ends.tolist(), np.cumsum(self.second_sizes[second]).tolist()))
        sizes = np.array([len(word.encode()) for word in words])
        word_ends = np.searchsorted(first_ends[common[:, 0]], np.cumsum(sizes)) + 1
        return Alignment(first, second, common[:, 0], common[:, 1], word_ends)


def _without_cycles(run: Callable) -> Callable:
    """Run a mapper without Python's search for reference cycles: it makes none, but millions of tuples to search."""

    def quietly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()
        try:
            yield from run(batches)
        finally:
            gc.enable()

    return quietly


@lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, pieces: bytes) -> TokenPair:
    """One pair per worker process, kept from task to task."""
    return TokenPair(ranks, pieces)


def printed(aligned: Alignment) -> list[str]:
    """The groups of each word, with a semicolon after each group: `a1,a2|b1;a3|b2;`."""
    sides = []
    for side, (ids, last) in enumerate([(aligned.first, aligned.first_last), (aligned.second, aligned.second_last)]):
        ends = np.zeros(len(ids), dtype=np.int64)
        ends[last] = 1
        sides.append((2 * (np.cumsum(ends) - ends) + side, ids, ends * (side + 1)))
    group, ids, mark = (np.concatenate(column) for column in zip(*sides))
    order = np.argsort(group, kind="stable")
    texts = [f"{i}{',|;'[m]}" for i, m in zip(ids[order].tolist(), mark[order].tolist())]
    tokens = np.searchsorted(group[order], 2 * aligned.word_ends).tolist()
    return ["".join(texts[low:high]) for low, high in zip([0, *tokens], tokens)]


def split_text(text: str) -> list[str]:
    """Parts that both tokenizers treat alike alone and in the text.

    These are words, without the space before them or with the line feed before
    them.  Where white space meets, or the text holds the sign by which pieces
    write a space, it is the whole text after a space.
    """
    if not text:
        return []
    # Single spaces and line feeds only, none of them at an end.
    if SPACE not in text and " ".join(text.split()) == text.replace("\n", " "):
        return text.replace("\n", " \n").split(" ")
    return [" " + text]


def _lots(texts: Iterable[str | None]) -> Iterator[list[list[str]]]:
    """The parts of each text, for as many texts as are handled together."""
    lot, size = [], 0
    for text in texts:
        lot.append(split_text(text or ""))
        size += len(text or "")
        if size > LOT:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def _together(words: Iterable[str]) -> Iterator[list[str]]:
    """Words in groups that are aligned in one go; a whole text stands alone."""
    group: list[str] = []
    for word in words:
        if word[0] == " ":
            yield [word]
            continue
        group.append(word)
        if len(group) == 2_000:
            yield group
            group = []
    if group:
        yield group


def _link_counts(ranks: bytes, pieces: bytes):
    """Arrow mapper from texts to pairs of ids and how often its partition links them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, waiting = _tokenizers(ranks, pieces), Counter()

        def counted() -> pa.RecordBatch:
            links, times = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            for words in _together(waiting):
                if aligned := pair.align(words):
                    links.append(aligned.links())
                    times.append(np.repeat([waiting[word] for word in words], np.diff(aligned.word_ends, prepend=0)))
            waiting.clear()
            distinct, index = np.unique(np.concatenate(links), return_inverse=True)
            sums = np.zeros(len(distinct), dtype=np.int64)
            np.add.at(sums, index, np.concatenate(times))
            return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(sums)], names=["link", "times"])

        for lot in (lot for batch in batches for lot in _lots(batch["text"].to_pylist())):
            waiting.update(chain.from_iterable(lot))
            if len(waiting) > COUNTED_WORDS:
                yield counted()
        yield counted()

    return _without_cycles(run)


def _alignments(ranks: bytes, pieces: bytes, links: np.ndarray, times: np.ndarray):
    """Arrow mapper from doc_id and text to the alignment of each text, given the sorted links of the corpus and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(ranks, pieces)
        second = links & ((1 << 20) - 1)
        highest = np.zeros(1 << 20, dtype=np.int64)
        np.maximum.at(highest, second, times)
        best = (times == highest[second]).astype(np.int64)

        def learn(words: list[str]) -> Iterator[tuple]:
            """Groups, tokens of both, links, best links and their counts for each word."""
            aligned = pair.align(words)
            if aligned is None:
                return iter([None] * len(words))
            ends = np.append(0, aligned.word_ends)
            index = np.searchsorted(links, aligned.links())
            sums = (np.append(0, np.cumsum(values))[ends] for values in (best[index], times[index]))
            tokens = (np.append(0, last + 1)[ends] for last in (aligned.first_last, aligned.second_last))
            return zip(printed(aligned), *(np.diff(column).tolist() for column in (*tokens, ends, *sums)))

        known: dict[str, tuple | None] = {}
        for batch in batches:
            rows = []
            for lot in _lots(batch["text"].to_pylist()):
                words = Counter(chain.from_iterable(lot))
                for new in _together([word for word in words if word not in known]):
                    known.update(zip(new, learn(new)))
                for text in lot:
                    parts = [known[word] for word in text]
                    if not parts or parts[0] is None:
                        rows.append(("", 0, 0, 0, 0, 0))
                    else:
                        groups, *numbers = zip(*parts)
                        rows.append(("".join(groups)[:-1], *map(sum, numbers)))
                if len(known) > REMEMBERED_WORDS:
                    known = {word: known[word] for word, n in words.items() if n > 1 and word[0] != " "}
            groups, *numbers = zip(*rows) if rows else [()] * 6
            columns = [batch["doc_id"], pa.array(groups, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "groups", "n_a", "n_b", "n_links", "n_best", "count_sum"])

    return _without_cycles(run)


def align(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Align two tokenizers over every text (column text, with doc_id) and weigh their links by the whole corpus.

    Returns one row per document: doc_id, groups (ids of both tokenizers as
    `a1,a2|b1;a3|b2`), n_a and n_b (tokens), n_links (pairs of tokens that end at
    the same byte; as many as groups), n_best (links that are the corpus's most
    frequent for their second id, ties included) and count_sum (how often the
    corpus has the text's links).  Null and empty texts, and those that the piece
    tokenizer does not give back byte for byte, have no tokens.  Repeated rows
    count as often as they stand there; an empty table gives none.  White space
    that meets white space makes a text be tokenized as one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = texts.select("text").mapInArrow(_link_counts(ranks, pieces), "link long, times long")
    # Of two tokens that end together one ends with the other, so the vocabularies bound the number of pairs:
    # there are at most as many as their tokens have bytes.
    counts = counts.groupBy("link").agg(F.sum("times").alias("times")).toPandas().sort_values("link")
    links, times = counts["link"].to_numpy(dtype=np.int64), counts["times"].to_numpy(dtype=np.int64)
    schema = "doc_id long, groups string, n_a long, n_b long, n_links long, n_best long, count_sum long"
    return texts.mapInArrow(_alignments(ranks, pieces, links, times), schema)
