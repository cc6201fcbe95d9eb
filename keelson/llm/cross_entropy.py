"""Scoring documents by the difference of two language models' losses.

Two word-pair models are matched: one of the target documents, one of the whole
corpus as background, with one vocabulary, the same smoothing and the same
pairs.  A document whose words cost the target model less than the background
model resembles the target.

Both models smooth a pair's count towards the single word's probability:
P(w | h) = (count(h w) + STRENGTH * P(w)) / (count(h) + STRENGTH).  The loss of
a text is then a sum of one term per word, one per word that has a follower,
and a correction for each pair the models know, so it comes from one join of
the words and pairs with a table of terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import let, words
from keelson.session import materialize

STRENGTH = 8.0
#: Occurrences in the corpus from which a word is in the vocabulary and a pair in the models.
WORD_COUNT, PAIR_COUNT = 20, 5
#: Tables of one or two numbers a row are broadcast up to this many rows; larger ones are joined by a shuffle.
BROADCAST_ROWS = 4_000_000


def sized(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if its counted rows are few enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _hashed_words(text: Column) -> Column:
    """A word is known by the 32 bits of its hash, so that a pair fits in one number."""
    return F.transform(words(F.lower(text)), lambda w: F.hash(w).cast("long").bitwiseAND(0xFFFFFFFF))


def _pairs(h: Column) -> Column:
    """Every word but the last together with the word behind it: one hash above the other."""
    followed = F.slice(h, F.lit(1), F.greatest(F.size(h) - 1, F.lit(0)))
    return F.transform(followed, lambda x, i: F.shiftleft(x, 32).bitwiseOR(F.get(h, i + 1)))


def _counts() -> list[Column]:
    return [F.count_if("target").alias("target"), F.count(F.lit(1)).alias("background")]


def terms(docs: DataFrame) -> tuple[DataFrame, float, float]:
    """What words and pairs of whole texts (text, target) add to the difference of the losses.

    Columns key and value.  A word's key is its hash w for its own loss and
    -1 - w for what it adds when another word follows; a pair's key is the
    pair.  Also returns both values for words outside the vocabulary.
    """
    texts = docs.select(_hashed_words(F.col("text")).alias("h"), F.coalesce("target", F.lit(False)).alias("target"))
    single = texts.select("target", F.explode("h").alias("word")).groupBy("word").agg(*_counts())
    vocabulary = materialize(single, "words")
    total = vocabulary.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("target", "background")]).first()
    vocabulary = vocabulary.filter(F.col("background") >= WORD_COUNT)
    known = vocabulary.agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("target", "background")]
    ).first()

    def probability(count: Column, model: str) -> Column:
        return (count + 0.5) / (total[model] + 0.5 * (known["n"] + 1))

    def following(count: Column) -> Column:
        return F.log((count + STRENGTH) / STRENGTH)

    def word_value(target: Column, background: Column) -> Column:
        return F.log(probability(target, "target")) - F.log(probability(background, "background"))

    def next_value(target: Column, background: Column) -> Column:
        return F.log((background + STRENGTH) / (target + STRENGTH))

    counts = F.col("target"), F.col("background")
    word_terms = vocabulary.select(F.col("word").alias("key"), word_value(*counts).alias("value"))
    next_terms = vocabulary.select((-1 - F.col("word")).alias("key"), next_value(*counts).alias("value"))
    rest = [F.lit(float(total[m] - known[m])) for m in ("target", "background")]
    unknown = vocabulary.sparkSession.range(1).select(word_value(*rest), next_value(*rest)).first()

    word_list = materialize(vocabulary, "vocabulary")
    history, word = F.shiftrightunsigned("key", 32), F.col("key").bitwiseAND(0xFFFFFFFF)
    pairs = texts.select("target", F.explode(_pairs(F.col("h"))).alias("key"))
    known_words = sized(word_list.select(F.col("word").alias("known")))
    for part in (history, word):
        pairs = pairs.join(known_words, part == F.col("known"), "left_semi")
    counted = pairs.groupBy("key").agg(*_counts()).filter(F.col("background") >= PAIR_COUNT).withColumn("word", word)
    models = ("target", "background")
    single = word_list.select("word", *[probability(F.col(m), m).alias(f"{m}_p") for m in models])
    target, background = (F.log(1 + F.col(m) / (STRENGTH * F.col(f"{m}_p"))) for m in models)
    pair_terms = counted.join(single, "word").select("key", (target - background).alias("value"))
    return word_terms.unionByName(next_terms).unionByName(pair_terms), *unknown


def loss_difference(docs: DataFrame) -> DataFrame:
    """Score every whole text of docs (doc_id, text, target: whether the row belongs to the target).

    Returns doc_id, n_words and difference: the background model's loss less the
    target model's, as a mean per word in nats, higher for texts that resemble
    the target.  It is 0 for a null text or one without words.  Repeated rows
    count and are scored as often as they occur; without target rows the target
    model knows no counts.
    """
    table, unknown, unknown_next = terms(docs)
    table = sized(materialize(table, "loss-terms"))

    def keys(h: Column) -> Column:
        def part(key: Column, value: float, word: bool) -> Column:
            return F.struct(key.alias("key"), F.lit(value).alias("unknown"), F.lit(word).alias("word"))

        followed = F.slice(h, F.lit(1), F.greatest(F.size(h) - 1, F.lit(0)))
        return F.concat(
            F.transform(h, lambda x: part(x, unknown, True)),
            F.transform(followed, lambda x: part(-1 - x, unknown_next, False)),
            F.transform(_pairs(h), lambda x: part(x, 0.0, False)),
        )

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _hashed_words(F.col("text")).alias("h"))
    parts = numbered.select("doc_id", "row", F.explode_outer(let(F.col("h"), keys)).alias("part")).select("doc_id", "row", "part.*")
    joined = parts.join(table, "key", "left")
    summed = joined.groupBy("row", "doc_id").agg(
        F.count_if("word").alias("n_words"), F.sum(F.coalesce("value", "unknown")).alias("total")
    )
    difference = F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).otherwise(0.0)
    return summed.select("doc_id", "n_words", difference.alias("difference"))
