"""Quality rules judged per document and per host.

Every document is measured by a few surface rules.  A clear failure rejects the
document.  A borderline failure is decided by its host: failures are counted
per host, each host's failure rate is shrunk towards the rate of all hosts by
an empirical beta prior, so that a host with few documents is not judged by
chance, and borderline documents go if most of their host's documents fail or
if it surely fails more often than the average host.  A document that fails no
rule stays, whatever its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import let, without_whitespace, words
from keelson.session import materialize

SYMBOLS = "#*$%&|<>"
#: Standard errors by which a host's rate lies above the average when chance explains it in one case of 20.
SURE = 1.645
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice, the first time included."""

    def windows(w: Column) -> Column:
        hashed = F.transform(
            w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
        )
        return F.sort_array(F.slice(hashed, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))))

    def places(s: Column) -> Column:
        again = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return let(windows(tokens), lambda s: let(places(s), covered))


def measure(docs: DataFrame) -> DataFrame:
    """Add a struct ``measured`` with the surface measures of every whole text to ``record``, the row.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words in repeated
    three-word windows).  All are 0 for a null or empty text.
    """
    text = F.coalesce(F.col("record.text"), F.lit(""))
    bare = without_whitespace(text)
    lines = F.filter(F.split(text, "\n"), lambda line: without_whitespace(line) != "")
    counts = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("r")))
    kept = docs.select(F.struct("*").alias("record"))
    measured = kept.select(
        "record",
        counts.alias("counts"),
        F.char_length(bare).cast("long").alias("word_chars"),
        (F.char_length(bare) - F.char_length(F.translate(bare, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    )
    return measured.select(
        "record",
        F.struct(
            F.col("counts.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("counts.r").alias("n_repeat_words")
        ).alias("measured"),
    )


def _failures(m: str) -> tuple[Column, Column, Column]:
    """Base, clear and borderline failure, from the measures of one document."""
    n_words, word_chars, symbols, dup_lines, repeated = (F.col(f"{m}.{name}") for name in MEASURES)
    base = (n_words < 50) | (100 * repeated > 50 * n_words)
    # A symbol for every second word, or words of 15 characters on average, are not prose.
    clear = base | (2 * symbols > n_words) | (word_chars > 15 * n_words) | (word_chars < 2 * n_words)
    border = (10 * symbols > n_words) | (100 * repeated > 30 * n_words) | (5 * dup_lines > n_words) | (word_chars > 12 * n_words)
    return base, clear, clear | border


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of every host (``record.source``), and whether it is ``worse``.

    The beta prior has the mean and the spread of the hosts' own rates; a host
    is worse if its rate is above that mean by more than chance explains.  Null
    sources form one host.
    """
    _, _, fails = _failures("measured")
    hosts = measured.groupBy(F.col("record.source").alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(fails).alias("failures")
    )
    hosts = materialize(hosts, "hosts")
    rate = F.col("failures") / F.col("documents")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    # Part of the spread is chance; the rest gives the strength of the prior in documents.
    between = max((spread or 0.0) - mean * (1 - mean) * (noise or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("documents") + strength + 1))
    return hosts.withColumn("rate", shrunk).withColumn("worse", F.col("rate") - mean > SURE * error)


def judge(measured: DataFrame, highest_rate: float = 0.5) -> DataFrame:
    """Join the hosts' verdicts back: ``record``, ``measured``, ``base_failed``, ``host_rate`` and ``kept``.

    ``measured`` should be a written table, as it is read twice.  Repeated rows
    are judged one by one; an empty table gives no rows.
    """
    base, clear, fails = _failures("measured")
    hosts = host_rates(measured).select("host", F.col("rate").alias("host_rate"), "worse")
    joined = measured.join(hosts, F.col("record.source").eqNullSafe(F.col("host")))
    kept = ~clear & (~fails | ((F.col("host_rate") <= highest_rate) & ~F.col("worse")))
    return joined.select("record", "measured", base.alias("base_failed"), "host_rate", kept.alias("kept"))
