"""License statements in texts, by phrase and by an exact set-similarity join with templates.

Every text is covered by half-overlapping blocks of words.  A block matches a
template when it holds at least the threshold's share of the template's
distinct tokens.  Tokens are ordered by their frequency in the whole corpus,
rarest first; a matching block must hold one of a template's few first tokens
(prefix filter), enough tokens at all (length filter), and enough tokens from
the shared one on (positional filter), so almost no block is compared in full.
None of the filters loses a match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Statements by which works declare their license.
TEMPLATES = [
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
]

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = (
    "n_words long, phrases array<struct<label string, word long>>, "
    "blocks array<struct<label string, first long, last long, containment double>>"
)


def tokens(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters; A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


def token_frequencies(docs: DataFrame, templates: list[tuple[str, str]]) -> dict[bytes, int]:
    """How often each token of the templates occurs in all texts."""
    wanted = {token for _, text in templates for token in tokens(text)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(filter(wanted.__contains__, tokens(text)))
        yield pd.DataFrame(found.items(), columns=["token", "n"])

    counts = docs.select("text").mapInPandas(count, "token binary, n long").groupBy("token").agg(F.sum("n"))
    return {token: 0 for token in wanted} | {bytes(token): n for token, n in counts.collect()}


class TemplateIndex:
    """Templates as token lists in global frequency order, found by the tokens of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], frequencies: dict[bytes, int], threshold: float, block: int):
        self.block, self.rank = block, {t: i for i, t in enumerate(sorted(frequencies, key=lambda t: (frequencies[t], t)))}
        self.templates, self.by_prefix = [], {}
        for label, text in templates:
            ordered = sorted(set(tokens(text)), key=self.rank.__getitem__)
            needed = math.ceil(threshold * len(ordered) - 1e-9)
            for place, token in enumerate(ordered[: len(ordered) - needed + 1]):
                self.by_prefix.setdefault(token, []).append((len(self.templates), place))
            self.templates.append((label, ordered, needed))

    def matches(self, words: list[bytes]) -> Iterator[tuple[str, int, int, float]]:
        """Label, first and last word and containment of every matching block, in order."""
        half = self.block // 2
        rare = [i for i, word in enumerate(words) if word in self.by_prefix]
        starts = {start for i in rare for start in (i // half * half, i // half * half - half) if start >= 0}
        for start in sorted(starts):
            held = set(words[start : start + self.block])
            known = sorted(filter(self.rank.__contains__, held), key=self.rank.__getitem__)
            seen = set()
            for at, token in enumerate(known):
                for number, place in self.by_prefix.get(token, ()):
                    label, ordered, needed = self.templates[number]
                    # The first shared token is the rarest one, so all others follow it in both orders.
                    if number in seen or min(len(known) - at, len(ordered) - place) < needed:
                        continue
                    seen.add(number)
                    shared = len(held.intersection(ordered))
                    if shared >= needed:
                        yield label, start, min(start + self.block, len(words)) - 1, shared / len(ordered)


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> Iterator[tuple[str, int]]:
    """Label and first word of every place where a phrase's words stand one after another."""
    joined = b" " + b" ".join(words) + b" "
    for phrase, label in phrases.items():
        at = joined.find(b" " + phrase.encode() + b" ")
        while at >= 0:
            yield label, joined.count(b" ", 0, at)
            at = joined.find(b" " + phrase.encode() + b" ", at + 1)


def scan(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    phrases: dict[str, str] | None = None,
    threshold: float = 0.9,
    block: int = 64,
) -> DataFrame:
    """Find license phrases and blocks in every whole text of docs (doc_id, text).

    Returns doc_id, n_words, phrases (label, word) and blocks (label, first and
    last word, containment), words counted from 0.  A null text has no words
    and no findings; repeated rows are scanned one by one; templates and
    phrases travel to every task, so they should number thousands at most.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    index = TemplateIndex(templates, token_frequencies(docs, templates), threshold, block)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = tokens(text)
                places = [{"label": label, "word": word} for label, word in phrase_places(words, phrases)]
                found = [dict(zip(("label", "first", "last", "containment"), match)) for match in index.matches(words)]
                rows.append((doc_id, len(words), places, found))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "phrases", "blocks"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, f"doc_id long, {FOUND}")
