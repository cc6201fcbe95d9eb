"""Removal of long passages that occur more than once in a corpus, by suffix arrays.

Texts are byte strings; a byte goes when a string of ``LENGTH`` bytes that
covers it also starts anywhere else, in its own or another text.

Equal strings are brought together by an anchor: of the runs of ``CORE`` bytes in
a string of LENGTH, the one with the smallest hash.  It depends on the string
alone, so strings with different anchors differ.  The strings of one text that
share an anchor form a stretch.  A stretch that occurs twice as a whole needs no
closer look, however often it occurs.  Where an anchor has different stretches,
which happens at the ends of a repeated passage and around edits, a suffix array
over them finds the strings that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.suffix_array import suffix_array
from keelson.session import materialize

LENGTH, CORE = 400, 256
#: Different stretches of one anchor that a single task compares.
COMPARED_STRETCHES = 200
#: Neighbouring strings of a crowded anchor that are first looked at as one.
RUN = 16
#: Characters of a suffix array.
BLOCK = 30_000
#: Strings of a long text that are looked at together.
LOT = 1 << 19

TEXT = ["text_hash", "n_bytes"]
STRETCH = ["start", "strings", "lead"]

_random = np.random.default_rng(400)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 ** 64."""
    factors = np.full(LOT + LENGTH, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_PLACE = np.uint64((1 << 20) - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def stretches(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of a text of at least LENGTH bytes: start, number of strings, distance to the anchor, hashes of both."""
    found = []
    for low in range(0, len(text) - LENGTH + 1, LOT):
        part = text[low : low + LOT + LENGTH - 1]
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[part] * _POWERS[: len(part)]))
        anchors = _mixed((sums[CORE:] - sums[:-CORE]) * _INVERSES[: len(part) - CORE + 1])
        # Of equal hashes the last one wins.
        ranked = (anchors & ~_PLACE) | (_PLACE - np.arange(len(anchors), dtype=np.uint64))
        places = (_PLACE - (_sliding_minimum(ranked, LENGTH - CORE + 1) & _PLACE)).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(places)) - 1
        whole = _mixed((sums[last + LENGTH] - sums[first]) * _INVERSES[first])
        found.append((first + low, last - first + 1, places[first] - first, anchors[places[first]], whole))
    return tuple(np.concatenate(column) for column in zip(*found))


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow mapper from text_hash, n_bytes and text to one row per stretch."""
    for batch in batches:
        keys, rows = [], []
        for number, text in enumerate(batch["text"]):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            rows.append(stretches(data))
            keys.append(np.full(len(rows[-1][0]), number))
        if rows:
            start, strings, lead, anchor, whole = (np.concatenate(column) for column in zip(*rows))
            of_text = batch.select(TEXT).take(pa.array(np.concatenate(keys)))
            ints = [pa.array(x, pa.int32()) for x in (start, strings, lead)]
            hashes = [pa.array(x.view(np.int64)) for x in (anchor, whole)]
            yield pa.RecordBatch.from_arrays([*of_text.columns, *ints, *hashes], names=[*TEXT, *STRETCH, "anchor", "whole"])


def _shared_strings(pieces: list[dict]) -> Iterator[tuple[dict, int, int]]:
    """Runs of strings that also start elsewhere in the given stretches: the stretch, first and last string."""
    width = LENGTH - CORE + 1
    cores: dict[int, str] = {}
    parts, starts, end = [], [], 0
    for piece in pieces:
        text = piece["bytes"].decode("latin-1")
        # All strings compared hold their anchor whole, so one character stands for it.
        core = cores.setdefault(piece["anchor"], chr(0x10000 + len(cores)))
        parts.append(text[: piece["lead"]] + core + text[piece["lead"] + CORE :] + "Ā")
        starts.append(end)
        end += len(parts[-1])
    text = "".join(parts)
    repeated = bytearray(len(text))
    before, string_before = -1, ""
    for place in suffix_array(text):
        string = text[place : place + width]
        if string == string_before:
            repeated[before] = repeated[place] = 1
        before, string_before = place, string
    for piece, start in zip(pieces, starts):
        marks = np.frombuffer(repeated, dtype=np.int8, count=piece["strings"], offset=start)
        edges = np.flatnonzero(np.diff(marks, prepend=0, append=0))
        for first, after in zip(edges[::2], edges[1::2]):
            yield piece, int(first), int(after) - 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow mapper over stretches in the order of their anchors; returns byte ranges of texts."""

    def blocks() -> Iterator[list[dict]]:
        block, size = [], 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, same in groupby(rows, lambda row: row["anchor"]):
            for row in same:
                block.append(row)
                size += len(row["bytes"]) - CORE
            if size > BLOCK:
                yield block
                block, size = [], 0
        yield block

    for block in blocks():
        found = [
            (p["text_hash"], p["n_bytes"], p["start"] + first, p["start"] + last + LENGTH)
            for p, first, last in _shared_strings(block)
        ]
        columns = list(zip(*found)) or [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        yield pa.RecordBatch.from_arrays(arrays, names=[*TEXT, "from", "to"])


def _hashes(data: Column) -> Column:
    return F.struct(F.xxhash64(data).alias("one"), F.xxhash64(F.lit(1), data).alias("two"))


def _settled_in_runs(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that runs of strings settle, and the strings that must still be counted.

    Up to RUN neighbouring strings, whose distances to the anchor have the same
    quotient by RUN, form a run.  They all repeat if the bytes of the whole run
    do, and none does if the bytes that they have in common occur once.  What is
    left stands next to edits and the ends of passages.
    """
    first, last = f"greatest(0, lead - run * {RUN} - {RUN - 1})", f"least(strings - 1, lead - run * {RUN})"
    numbers = F.explode(F.expr(f"sequence((lead - strings + 1) div {RUN}, lead div {RUN})"))
    runs = pieces.withColumn("run", numbers).withColumns({"first": F.expr(first), "last": F.expr(last)})
    common = F.expr(f"substring(bytes, lead - run * {RUN} + 1, {LENGTH - RUN + 1})")
    whole = F.expr(f"substring(bytes, first + 1, last - first + {LENGTH})")
    runs = runs.select(
        "anchor", "run", _hashes(common).alias("common"), _hashes(whole).alias("whole"), F.struct(*TEXT, "start").alias("place"),
        (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + LENGTH).alias("to"),
    )
    runs = materialize(runs, "runs")
    key = ["anchor", "run", "common"]
    kinds = runs.groupBy(*key, "whole").agg(F.count(F.lit(1)).alias("times"), F.min("place").alias("place"))
    settled = runs.join(kinds.filter("times > 1"), [*key, "whole"], "left_semi")
    settled = settled.select("place.text_hash", "place.n_bytes", "from", "to")

    # One run of each kind is compared with the other kinds.
    mixed = kinds.groupBy(key).count().filter("count > 1")
    asked = kinds.join(mixed, key, "left_semi").select("run", "place.*").join(pieces, [*TEXT, "start"])
    strings = asked.withColumn("n", F.explode(F.expr(f"sequence({first}, {last})"))).select(
        *TEXT, (F.col("start") + F.col("n")).alias("from"), "anchor", _hashes(F.expr(f"substring(bytes, n + 1, {LENGTH})")).alias("string")
    )
    return settled, strings


def _compared_in_runs(pieces: DataFrame) -> DataFrame:
    """The same ranges as ``_compare`` finds, for anchors with any number of stretches, by the hashes of strings."""
    settled, strings = _settled_in_runs(pieces)
    repeated = strings.groupBy("anchor", "string").count().filter("count > 1")
    found = strings.join(repeated, ["anchor", "string"], "left_semi").select(*TEXT, "from", (F.col("from") + LENGTH).alias("to"))
    return settled.unionByName(found)


def _covered(size: int, ranges: list[dict]) -> np.ndarray:
    """The edges of the covered parts: start, end, start, end, ..."""
    depth = np.zeros(size + 1, dtype=np.int32)
    for part in ranges or ():
        depth[part["from"]] += 1
        depth[part["to"]] -= 1
    return np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))


def without(text: bytes, removed: list[dict]) -> bytes:
    """The text without the given ranges, which are in order and apart."""
    edges = [0, *(edge for part in removed for edge in (part["from"], part["to"])), len(text)]
    return b"".join(text[low:high] for low, high in zip(edges[::2], edges[1::2]))


_RANGES = "array<struct<from:int,to:int>>"


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow mapper that merges the ranges of each text and, unless stretches of it are still compared, removes them."""
    part = pa.struct([("from", pa.int32()), ("to", pa.int32())])
    for batch in batches:
        removed, kept, waiting = [], [], []
        compared = batch["compared"].to_pylist()
        for text, ranges, more in zip(batch["text"], batch["ranges"].to_pylist(), compared):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            edges = _covered(len(data), ranges).tolist() if ranges else []
            removed.append([{"from": low, "to": high} for low, high in zip(edges[::2], edges[1::2])])
            kept.append(None if more else hashlib.sha256(without(data, removed[-1])).hexdigest())
            waiting.append(data if more else None)
        arrays = [batch["doc_id"], batch["text_hash"], batch["n_bytes"], pa.array(removed, pa.list_(part)), pa.array(kept, pa.string())]
        names = ["doc_id", *TEXT, "removed", "kept_sha256", "text", "compared"]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(waiting, pa.binary()), batch["compared"]], names=names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The parts of every text (column text, with doc_id) that repeat elsewhere, and a checksum of what is left.

    Returns one row per document: doc_id, n_bytes, removed (ranges of bytes,
    from and to, in order and apart) and kept_sha256; ``without`` removes the
    ranges from a text.  A null text is empty.  Texts shorter than LENGTH keep
    everything; of repeated rows, each removes what the others hold as well.  An
    empty table gives none.  Stretches are told apart by two hashes of 64 bits,
    the strings of different stretches by their bytes.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("n_bytes"), "text")
    schema = "text_hash long, n_bytes int, start int, strings int, lead int, anchor long, whole long"
    long_texts = texts.filter(F.col("n_bytes") >= LENGTH).select(*TEXT, "text")
    listed = materialize(long_texts.mapInArrow(_list_stretches, schema), "stretches")

    anchors = listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    anchors = anchors.filter("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ"))
    shared = materialize(listed.join(anchors, "anchor"), "shared-stretches")

    # Equal stretches of different texts are compared with others once.
    kinds = shared.filter("differ").groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct(*TEXT, *STRETCH)).alias("place")
    )
    kinds = materialize(kinds, "different-stretches")
    crowds = kinds.groupBy("anchor").count().select("anchor", (F.col("count") > COMPARED_STRETCHES).alias("crowded"))
    compared = kinds.join(crowds, "anchor").select("place.*", "anchor", "crowded")
    alone = kinds.filter("times = 1").select("anchor", "whole")
    settled = shared.filter("NOT differ").unionByName(shared.filter("differ").join(alone, ["anchor", "whole"], "left_anti"))
    settled = settled.select(*TEXT, F.col("start").alias("from"), F.expr(f"start + strings + {LENGTH - 1}").alias("to"))

    ranges = settled.distinct().groupBy(TEXT).agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    asked = compared.groupBy(TEXT).agg(F.collect_list(F.struct(*STRETCH, "anchor", "crowded")).alias("compared"))
    notes = ranges.join(asked, TEXT, "full")
    judged = texts.join(notes, TEXT, "left").select("doc_id", *TEXT, "text", "ranges", "compared")
    stretch = "array<struct<start:int,strings:int,lead:int,anchor:long,crowded:boolean>>"
    schema = f"doc_id long, text_hash long, n_bytes int, removed {_RANGES}, kept_sha256 string, text binary, compared {stretch}"
    judged = materialize(judged.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(_judge, schema), "judged-texts")

    waiting = judged.filter("text IS NOT NULL")
    pieces = waiting.select(*TEXT, "text", F.explode("compared").alias("stretch")).select(*TEXT, "stretch.*", _bytes_of_stretch())
    # Several documents may hold the same text.
    pieces = pieces.groupBy(*TEXT, *STRETCH, "anchor", "crowded").agg(F.first("bytes").alias("bytes"))
    pieces = materialize(pieces, "compared-stretches")
    ordered = pieces.filter("NOT crowded").repartition("anchor").sortWithinPartitions("anchor")
    found = ordered.mapInArrow(_compare, "text_hash long, n_bytes int, from int, to int")
    found = found.unionByName(_compared_in_runs(pieces.filter("crowded")))
    found = found.groupBy(TEXT).agg(F.collect_list(F.struct("from", "to")).alias("found"))
    rest = waiting.join(found, TEXT, "left").select(
        "doc_id", *TEXT, "text", F.concat("removed", F.coalesce("found", F.array().cast(_RANGES))).alias("ranges"),
        F.lit(None).cast(stretch).alias("compared"),
    )
    finished = judged.filter("text IS NULL").unionByName(rest.mapInArrow(_judge, schema))
    return finished.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), "removed", "kept_sha256")


def _bytes_of_stretch() -> Column:
    return F.expr(f"substring(text, stretch.start + 1, stretch.strings + {LENGTH - 1})").alias("bytes")
