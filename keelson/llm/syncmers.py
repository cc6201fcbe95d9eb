"""Document fingerprints from closed syncmers.

Every run of ``K`` words is split into runs of ``S`` words; the run of K is an
anchor when the smallest hash among its inner runs is that of the first or the
last.  Whether it is one depends on its own words only, so an edit elsewhere in
the text leaves an anchor where it was, and equal passages of two texts share
their anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import let, utf8_bytes, words
from keelson.session import materialize

#: Words of an anchor and of its inner runs.
K, S = 8, 2
#: Texts are put in the order of their ids in blocks of about this many bytes; there are at most so many blocks.
BLOCK_BYTES, MOST_BLOCKS = 2 << 20, 10_000


def anchors(text: Column) -> Column:
    """The anchors of a whole text in order: structs of position (in words, from 0) and hash.

    In a text too short to hold such a run every word is an anchor; a text
    without words, or null, has none.
    """

    def of_words(h: Column) -> Column:
        def of_runs(s: Column) -> Column:
            def anchor(first: Column, i: Column) -> Column:
                inside = F.least(*[F.get(s, i + j) for j in range(1, K - S)])
                at_edge = F.least(first, F.get(s, i + (K - S))) <= inside
                whole = F.xxhash64(*[F.get(h, i + j) for j in range(K)])
                return F.when(at_edge, F.struct(i.alias("position"), whole.alias("hash")))

            starts = F.slice(s, F.lit(1), F.greatest(F.size(h) - (K - 1), F.lit(0)))
            return F.filter(F.transform(starts, anchor), lambda a: a.isNotNull())

        every_word = F.transform(h, lambda x, i: F.struct(i.alias("position"), x.alias("hash")))
        runs = F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))
        return let(let(runs, of_runs), lambda found: F.when(F.size(found) == 0, every_word).otherwise(found))

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), of_words)


def fingerprint(text: Column) -> Column:
    """The 32 low bits of every anchor's hash, in the order of the text."""
    return F.transform(anchors(text), lambda a: a["hash"].bitwiseAND(0xFFFFFFFF))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits per anchor."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Shared anchors of two fingerprints as a share of their mean number of distinct anchors, from 0 to 1.

    Two empty fingerprints are alike (1).
    """
    sizes = F.size(F.array_distinct(one)) + F.size(F.array_distinct(other))
    return F.when(sizes == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / sizes)


def shared_passages(one: Column, other: Column) -> Column:
    """Where two texts agree: structs of the positions of each shared anchor in one and the other, from ``anchors``."""
    return F.flatten(
        F.transform(
            one,
            lambda a: F.transform(
                F.filter(other, lambda b: b["hash"] == a["hash"]),
                lambda b: F.struct(a["position"].alias("one"), b["position"].alias("other")),
            ),
        )
    )


def with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and set beside it the next one in descending order of doc_id.

    Returns doc_id, text ('' for null), fingerprint, next_text and
    next_fingerprint; the first document follows the last one.  Null ids come
    last.  The rows are dealt into blocks of neighbouring ids, so the texts are
    shuffled once and no task holds more than a block.
    """
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    size = known.agg(F.sum(utf8_bytes(F.col("text")) + 1)).first()[0] or 0
    blocks = max(1, min(MOST_BLOCKS, size // BLOCK_BYTES))
    splits = F.array(*[F.lit(n / blocks) for n in range(1, blocks + 1)])
    # Each bound is an id of the table, so every block has a row.
    bounds = known.agg(F.array_sort(F.array_distinct(F.percentile_approx(key, splits, 10 * blocks)))).first()[0] or [0]
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    halves = F.array(*[F.lit(1 << n) for n in reversed(range(len(bounds).bit_length()))])

    def advance(block: Column, step: Column) -> Column:
        return block + F.when(F.get(listed, block + step - 1) < key, step).otherwise(0)

    # Ids above the last bound, which an approximate percentile may leave, belong to the last block.
    block = F.least(F.aggregate(halves, F.lit(0), advance), F.lit(len(bounds) - 1))
    ordered = known.select("doc_id", "text", key.alias("key"), block.alias("block"))
    tie = F.xxhash64("text")
    firsts = ordered.groupBy(((F.col("block") + 1) % len(bounds)).alias("before")).agg(
        F.max_by("text", F.struct("key", (-tie).alias("tie"))).alias("first_text")
    )
    in_block = Window.partitionBy("block").orderBy(F.col("key").desc(), F.col("tie"))
    followed = (
        ordered.withColumns({"fingerprint": fingerprint(F.col("text")), "tie": tie})
        .withColumn("next", F.lead(F.struct("text", "fingerprint")).over(in_block))
        .join(materialize(firsts, "first-texts"), F.col("next").isNull() & (F.col("block") == F.col("before")), "left")
    )
    next_fingerprint = F.coalesce("next.fingerprint", fingerprint(F.col("first_text")))
    return followed.select(
        "doc_id", "text", "fingerprint", F.coalesce("next.text", "first_text").alias("next_text"),
        next_fingerprint.alias("next_fingerprint"),
    )


def edit_tail(text: Column, other: Column) -> Column:
    """The text with its last third replaced by as many characters from the start of the other (or all it has)."""
    cut = F.floor(F.char_length(text) / 3).cast("int")
    return F.concat(F.left(text, F.char_length(text) - cut), F.left(other, cut))
