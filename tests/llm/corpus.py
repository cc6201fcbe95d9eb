"""Small corpora made up for the tests: near copies, odd rows and clashing column names."""

from __future__ import annotations

import random

SYLLABLES = ["ta", "ri", "mon", "vel", "sha", "kor", "ni", "pel", "du", "os", "ém", "ß"]


def prose(seed: int, n_words: int, per_line: int = 12) -> str:
    """Invented words in lines and sentences."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    lines = [" ".join(words[i : i + per_line]) + "." for i in range(0, n_words, per_line)]
    return "\n".join(lines)


def odd_documents(spark):
    """Null ids, texts and sources, empty and white texts, repeated rows, a long text, and names that clash."""
    base = prose(1, 120)
    rows = [
        (1, base, "en", "a"),
        (1, base, "en", "a"),
        (2, base, "en", None),
        (3, None, None, "b"),
        (None, "", "en", "b"),
        (None, None, None, None),
        (4, " \t\r\n\x0b\x0c ", "en", "a"),
        (5, "one", "en", "a"),
        (6, prose(2, 30_000), "en", "a"),
        (7, "\n".join(["same line again"] * 40), "en", "b"),
        (8, "naïve 😀 text with spaces \U0001d54f", "en", "b"),
        (-9, prose(3, 60) + " *** ### $$$", "en", "c"),
    ]
    clashing = "kept boolean, n_words string, shard int, length string, record string, score double, copy int, host string"
    rows = [row + (None, "x", 1, "y", "z", 0.5, 3, "h") for row in rows]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {clashing}")


def empty_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")


def save(df, folder, name="documents") -> str:
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
