"""Near-duplicate documents through a MinHash LSH forest.

Every distinct set of five-word shingles gets a signature of MinHash values,
which is cut into parts, one per tree.  Each tree is an order of all
signatures by its part; documents next to each other in it share the longest
prefixes and become candidates.  How deep the shared prefix must be adapts to
the region: where few documents share ``MIN_DEPTH`` values all of them are
compared, where many do each is first compared with its nearest neighbours in
the order.  That links most of a large group; what may still connect different
groups there is found by an exact join on the rarest shingles.  Candidates are
confirmed on their full shingle sets, and groups are the connected components
of the confirmed links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.components import components
from keelson.session import materialize

SHINGLE = 5
TREES, DEPTH, MIN_DEPTH = 20, 6, 3
#: Shingles are counted in 2**COUNTER_BITS counters to tell rare ones from common ones.
COUNTER_BITS = 18
#: Rows to be joined are marked by the hash of their key in a table of so many bits.
MARKS = 1 << 24

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, TREES * DEPTH, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; A-Z count as lower case.

    Fewer than five words make one shingle; no words make none.
    """
    # Bytes know only ASCII letters and white space.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        mixed = (mixed ^ hashes[place : len(hashes) - size + 1 + place]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> bytes:
    """The MinHash values of a shingle set, 4 bytes each."""
    lowest = np.full(TREES * DEPTH, 2**64 - 1, dtype=np.uint64)
    for low in range(0, len(hashes), 4096):
        part = hashes[low : low + 4096, None] * _FACTORS + _SHIFTS
        lowest = np.minimum(lowest, part.min(axis=0))
    return (lowest >> np.uint64(32)).astype(">u4").tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, signatures = [], [], []
        record = batch.column("record")
        for text in record.field("text"):
            hashes = shingles(text.as_py())
            sizes.append(len(hashes))
            keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            signatures.append(signature(hashes) if len(hashes) else None)
        columns = [record, batch.column("row"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(signatures, pa.binary())], ["record", "row", "key", "n_shingles", "signature"])


def _neighbours(window: int):
    """Arrow mapper that cuts sorted signature parts into blocks of candidates, named by what they hold.

    Blocks that are windows of a longer run are marked as crowded.
    """
    def blocks(run: np.ndarray) -> Iterator[np.ndarray]:
        if len(run) <= window:
            yield np.sort(run)
            return
        for low in [*range(0, len(run) - window, window // 2), len(run) - window]:
            yield np.sort(run[low : low + window])

    def cut(parts: np.ndarray, rows: np.ndarray, closed: bool) -> tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray]]:
        prefix = parts[:, : MIN_DEPTH + 1]
        starts = np.flatnonzero(np.append(len(rows) > 0, (prefix[1:] != prefix[:-1]).any(axis=1)))
        ends = np.append(starts[1:], len(rows)) if len(rows) else starts
        # The last run may go on in the next batch.
        rest = len(rows) if closed or not len(rows) else starts[-1]
        names, members, crowded = [], [], []
        for low, high in zip(starts, ends):
            if high - low > 1 and high <= rest:
                for block in blocks(rows[low:high]):
                    names.extend([xxhash.xxh3_64_intdigest(block.tobytes()) >> 1] * len(block))
                    members.extend(block.tolist())
                    crowded.extend([high - low > window] * len(block))
        columns = [pa.array(names, pa.int64()), pa.array(members, pa.int64()), pa.array(crowded, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, ["block", "row", "crowded"]), (parts[rest:], rows[rest:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty((0, DEPTH + 1), dtype=">u4"), np.empty(0, dtype=np.int64))
        for batch in batches:
            parts = np.frombuffer(b"".join(batch.column("part").to_pylist()), dtype=">u4").reshape(-1, DEPTH + 1)
            parts, rows = np.concatenate([held[0], parts]), np.concatenate([held[1], batch.column("row").to_numpy()])
            found, held = cut(parts, rows, closed=False)
            yield found
        yield cut(*held, closed=True)[0]

    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have an intersection of at least ``percent`` of the union: a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = times[columns] > 1
    numbers = np.cumsum(times > 1) - 1
    owners, columns = owners[shared], numbers[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, 8192):
        first, last = np.searchsorted(columns, [low, low + 8192])
        holds = np.zeros((len(sets), 8192), dtype=np.float32)
        holds[owners[first:last], columns[first:last] - low] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _confirm(percent: int):
    """Arrow mapper over texts sorted by block: links that connect whatever is similar within each block."""

    def links(rows: list[int], texts: list[str]) -> Iterator[tuple[int, int]]:
        linked = similar([shingles(text) for text in texts], percent)
        waiting = np.ones(len(rows), dtype=bool)
        for start in range(len(rows)):
            if not waiting[start]:
                continue
            waiting[start], reached = False, [start]
            while reached:
                near = np.flatnonzero(linked[reached.pop()] & waiting)
                waiting[near] = False
                reached.extend(near)
                yield from ((rows[n], rows[start]) for n in near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, texts, found = None, [], [], []
        for batch in batches:
            for block, row, text in zip(*(batch.column(name).to_pylist() for name in ("block", "row", "text"))):
                if block != current:
                    found.extend(links(rows, texts) if rows else ())
                    current, rows, texts = block, [], []
                rows.append(row)
                texts.append(text)
        found.extend(links(rows, texts) if rows else ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["node", "other"]
        )

    return run


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow mapper from texts to the number of their shingles in every counter."""
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for text in batch.column("text"):
            np.add.at(counts, shingles(text.as_py()) >> np.uint64(64 - COUNTER_BITS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _rarest(percent: int, counts: np.ndarray):
    """Arrow mapper from texts to their rarest shingles, with each one's place in the order from rare to common.

    Two sets of the wanted likeness share one of these: all others together are too few.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch.column("text")]
            sizes = np.array([len(hashes) for hashes in found], dtype=np.int64)
            lengths = sizes - (percent * sizes + 99) // 100 + 1
            ordered = [h[np.lexsort((h, counts[h >> np.uint64(64 - COUNTER_BITS)]))][:n] for h, n in zip(found, lengths)]
            columns = [np.concatenate([*ordered, np.empty(0, dtype=np.uint64)]).view(np.int64)]
            columns += [np.repeat(batch.column(name).to_numpy(), lengths) for name in ("row", "component")]
            columns += [np.repeat(sizes, lengths), np.concatenate([*map(np.arange, lengths), np.empty(0, dtype=np.int64)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns], ["shingle", "row", "component", "size", "place"]
            )

    return run


def _across_groups(texts: DataFrame, percent: int, window: int) -> DataFrame:
    """Blocks with every pair of texts from different components that can be similar.

    ``texts`` has row, component and text.  Both texts of a similar pair hold
    their rarest common shingle early enough that the shingles from there on
    suffice for the likeness.
    """
    texts = materialize(texts, "crowded-texts")
    counted = texts.select("text").mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counts, table = np.zeros(1 << COUNTER_BITS, dtype=np.int64), counted.toArrow()
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    rare = materialize(
        texts.mapInArrow(_rarest(percent, counts), "shingle long, row long, component long, size long, place long"), "rare-shingles"
    )
    one, other = rare.alias("one"), rare.alias("other")
    possible = F.expr(
        f"one.shingle = other.shingle AND one.row < other.row AND one.component <> other.component AND {100 + percent}"
        f" * least(one.size - one.place, other.size - other.place) >= {percent} * (one.size + other.size)"
    )
    pairs = materialize(one.join(other, possible).select("one.row", F.col("other.row").alias("other")).distinct(), "pairs")
    shares = pairs.groupBy("row").agg(F.ceil(F.count(F.lit(1)) / window).alias("shares"))
    blocks = pairs.join(shares, "row").withColumn("block", F.expr("xxhash64(row, pmod(xxhash64(other), shares))"))
    return blocks.select("block", "row").distinct().unionByName(blocks.select("block", F.col("other").alias("row")))


def _marked(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows with a column ``likely``: false only where ``wanted`` certainly lacks the row's key.

    The marks are a small table of fixed size, so texts that take no part in a
    join need not be moved for it, however many keys there are.  The joins that
    follow are sort-merge joins at any size: the lists of keys grow with the
    corpus, so none of them is sent whole to every executor.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    bit = F.expr("shiftleft(1L, int(mark % 64))")
    marks = wanted.select(mark.alias("mark")).groupBy(F.expr("mark div 64").alias("place")).agg(F.bit_or(bit).alias("bits"))
    found = rows.withColumn("mark", mark).withColumn("place", F.expr("mark div 64")).join(F.broadcast(marks), "place", "left")
    return found.withColumn("likely", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("mark", "place", "bits")


def near_duplicates(docs: DataFrame, percent: int = 75, window: int = 256) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    A run of at most ``window`` neighbours is compared as a whole, a longer one
    in half-overlapping windows, after which an exact join finds the links that
    are still missing between the groups in longer runs.

    Returns ``record`` (the whole row), ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable through links, its own included) and ``first``
    (true for exactly one row of each group, of that doc_id).  Equal sets are
    one node of the graph, however many rows have them.  A null text or one
    without words is linked with nothing.  Null ids count as larger than any
    other; an empty table gives no rows; other columns may have any name.
    """
    source = docs.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row"))
    extra = "key binary, n_shingles long, signature binary"
    schema = T.StructType([*source.schema.fields, *T.StructType.fromDDL(extra).fields])
    sketched = materialize(source.mapInArrow(_sketch, schema), "sketches")

    # The representative of a set is its row with the smallest id.
    identity = F.struct(F.coalesce(F.col("record.doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), "row")
    sets = sketched.filter("key IS NOT NULL").groupBy("key").agg(F.min(identity).alias("best"), F.count(F.lit(1)).alias("copies"))
    sets = materialize(sets, "shingle-sets")
    copied = sets.filter("copies > 1").select("key", F.col("best.row").alias("chosen"))
    signed = _marked(sketched.filter("key IS NOT NULL").select("row", "key", "signature"), copied, "key")
    chosen = signed.filter("likely").join(copied.hint("merge"), "key", "left").filter("chosen IS NULL OR chosen = row")
    chosen = chosen.select("row", "signature").unionByName(signed.filter("NOT likely").select("row", "signature"))

    def part(tree):
        return F.concat(F.unhex(F.lpad(F.hex(tree), 8, "0")), F.substring("signature", tree * (4 * DEPTH) + 1, F.lit(4 * DEPTH)))

    parts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), part)).alias("part")
    forest = chosen.select("row", parts)
    ordered = forest.repartitionByRange("part", "row").sortWithinPartitions("part", "row")
    found = ordered.mapInArrow(_neighbours(window), "block long, row long, crowded boolean").distinct()
    candidates = materialize(found, "candidates")

    def texts_of(rows: DataFrame) -> DataFrame:
        texts = _marked(sketched.select("row", F.col("record.text").alias("text")), rows, "row")
        return texts.filter("likely").drop("likely").join(rows.hint("merge"), "row")

    def confirmed(blocks: DataFrame) -> DataFrame:
        by_block = texts_of(blocks.select("block", "row")).repartition("block").sortWithinPartitions("block")
        return materialize(by_block.mapInArrow(_confirm(percent), "node long, other long"), "confirmed")

    links = confirmed(candidates)
    groups = components(links)
    crowded = candidates.filter("crowded").select("row").distinct()
    if not crowded.isEmpty():
        grouped = crowded.join(groups.withColumnRenamed("node", "row"), "row", "left")
        texts = texts_of(grouped.select("row", F.coalesce("component", "row").alias("component")))
        across = materialize(_across_groups(texts, percent, window), "across-groups")
        groups = components(links.unionByName(confirmed(across)))

    members = groups.join(sets.withColumn("node", F.col("best.row")), "node")
    firsts = members.groupBy("component").agg(F.min("best").alias("group_best"))
    linked = members.join(firsts, "component").select("key", "group_best")
    labels = sets.join(linked, "key", "left").filter("copies > 1 OR group_best IS NOT NULL")
    labels = materialize(labels.select("key", F.coalesce("group_best", "best").alias("best")), "groups")
    # Most sets have one row and no links; such a row is its own group and stays where it is.
    marked = _marked(sketched.select("record", "n_shingles", "row", "key"), labels, "key")
    grouped = marked.filter("likely").join(labels.hint("merge"), "key", "left")
    grouped = grouped.select("record", "n_shingles", "row", F.coalesce("best", identity).alias("best"))
    alone = marked.filter("NOT likely").select("record", "n_shingles", "row", identity.alias("best"))
    return grouped.unionByName(alone).select(
        "record",
        "n_shingles",
        F.when(F.col("best.doc_id") < 2**63 - 1, F.col("best.doc_id")).alias("component_id"),
        (F.col("row") == F.col("best.row")).alias("first"),
    )
