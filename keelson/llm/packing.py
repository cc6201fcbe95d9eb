"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces no longer than a sequence.  The
pieces are packed by hierarchical best fit: every partition packs its own
items, gives out the sequences that are nearly full, and passes the underfull
ones on as items of the next round, in which fewer partitions pack them again.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import materialize

PIECE = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})
#: Words whose tokens a worker process remembers.
REMEMBERED_WORDS = 500_000
_TAIL = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"


class WordTokens:
    """Token ids of texts, as little-endian 32-bit integers, tokenizing each distinct word once.

    Right for tokenizers that ignore case, drop white space, mark the end of a
    word, and never join words across white space or letters with the
    punctuation behind them.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closing[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain, rest = [], []
        for word in words:
            (plain if word.isascii() and word.isalpha() and word.islower() else rest).append(word)
        for low in range(0, len(plain), 5_000):
            some = plain[low : low + 5_000]
            # Such words are never split, so one call serves many: each ends with its only closing token.
            ids = np.asarray(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = 4 * (np.flatnonzero(self.closing[ids]) + 1)
            data, start = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end
        for low in range(0, len(rest), 5_000):
            some = rest[low : low + 5_000]
            for word, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = array("I", encoding.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self.known
        split = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for text in texts]
        parts = {}
        for word in set().union(*split).difference(known):
            stem = word.rstrip(_TAIL)
            # A special token's text is not to be taken apart, nor letters whose case depends on their neighbours.
            parts[word] = (stem.lower(), word[len(stem) :]) if stem.isascii() and stem.isalnum() else (word, "")
        new = {part for pair in parts.values() for part in pair}.difference(known)
        self._learn(list(new))
        for word, (stem, tail) in parts.items():
            known[word] = known[stem] + known[tail]
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        if len(known) > REMEMBERED_WORDS:
            # Common words come early; the latest ones make room.
            for word in new.union(parts):
                del known[word]
        return encoded


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordTokens:
    """One tokenizer per worker process, kept from task to task."""
    return WordTokens(tokenizer_json)


def _text_groups(texts: Iterable[pa.StringScalar], characters: int = 500_000) -> Iterator[list[str]]:
    """The texts in order, taken out of their Arrow batch a few at a time."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > characters:
            yield group
            group, size = [], 0
    yield group


def _cut_pieces(tokenizer_json: str, capacity: int, end_id: int):
    """Arrow mapper from doc_id and text to pieces; only a few texts at a time become Python objects."""
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            rows = []
            encoded = (ids for group in _text_groups(batch["text"]) for ids in encoder.encode(group))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += end
                for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[low : low + 4 * capacity]
                    rows.append((doc_id, piece, low // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * len(PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, PIECE.types)], schema=PIECE)

    return run


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize every whole text, add the end token, and cut what exceeds the capacity.

    Returns one row per piece: doc_id, piece (from 0), start (tokens before it
    in its document), length and ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers).  A null or empty text is a piece holding the end
    token alone.  Repeated rows give repeated pieces.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut_pieces(tokenizer_json, capacity, end_id), schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: longest first, each into the fullest bin that still has room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has exactly r free places
    bins = np.empty(len(lengths), dtype=np.int64)
    used = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = room[free].pop()
            if not room[free]:
                open_rooms &= ~(1 << free)
        else:
            free, number = capacity, used
            used += 1
        free -= length
        if free:
            room[free].append(number)
            open_rooms |= 1 << free
        bins[item] = number
    return bins


def _pack_partition(capacity: int, slack: int, level: int):
    """Pandas mapper that packs the items of its partition, themselves sequences of earlier rounds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        items = pd.concat(held, ignore_index=True)
        sequences: dict[int, tuple[list, list]] = {}
        filled: dict[int, int] = {}
        bins = best_fit(items["filled"].to_numpy(), capacity)
        for number, size, members, offsets in zip(bins, items["filled"], items["members"], items["offsets"]):
            start = filled.get(number, 0)
            all_members, all_offsets = sequences.setdefault(number, ([], []))
            all_members.extend(members)
            all_offsets.extend(offsets + start)
            filled[number] = start + size
        first = (level << 56) + (TaskContext.get().partitionId() << 32)
        rows = [(first + n, filled[n], *sequences[n], filled[n] >= capacity - slack) for n in sequences]
        for low in range(0, len(rows), 2000):
            yield pd.DataFrame(rows[low : low + 2000], columns=["sequence_id", "filled", "members", "offsets", "done"])

    return run


def pack(items: DataFrame, capacity: int = 4096, slack: int = 4, items_per_task: int = 20_000) -> DataFrame:
    """Pack rows with a column ``length`` from 1 to ``capacity`` into as few sequences as possible.

    Returns ``item`` (the whole row), ``sequence_id`` and ``offset`` (the place
    in the sequence, gapless from 0).  A sequence is nearly full, and leaves
    the rounds, when at most ``slack`` places are free.  Every task packs about
    ``items_per_task`` items, whatever the input's size; the rounds end when one
    task holds all that is left, or when a round joins almost no sequences.
    """
    # Only the items' numbers and lengths travel through the rounds.
    numbered = items.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("item"))
    numbered = materialize(numbered, "items")
    filled = F.col("item.length").cast("long")
    left = numbered.select(filled.alias("filled"), F.array("number").alias("members"), F.array(F.lit(0).cast("long")).alias("offsets"))
    schema = "sequence_id long, filled long, members array<long>, offsets array<long>, done boolean"
    rows = numbered.count()
    packed, level = [items.sparkSession.createDataFrame([], schema)], 0
    while rows:
        tasks = math.ceil(rows / items_per_task)
        bins = materialize(left.repartition(tasks).mapInPandas(_pack_partition(capacity, slack, level), schema), "sequences")
        remaining = bins.filter("NOT done").count()
        if tasks == 1 or remaining > 0.98 * rows:
            packed.append(bins)
            break
        packed.append(bins.filter("done"))
        left, rows, level = bins.filter("NOT done").select("filled", "members", "offsets"), remaining, level + 1
    sequences = reduce(DataFrame.unionByName, packed)
    places = sequences.select("sequence_id", F.explode(F.arrays_zip("members", "offsets")).alias("place"))
    places = places.select("sequence_id", F.col("place.members").alias("number"), F.col("place.offsets").alias("offset"))
    return numbered.join(places, "number").select("item", "sequence_id", "offset")
