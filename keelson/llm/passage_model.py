"""A document quality classifier by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage of the whole text is encoded
from its bytes, gated attention weighs the passages, and the weighted sum of
their encodings is scored.  Only documents carry labels: which passages matter
is learned from them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_BYTES = 1024
PAIR_BINS = 256
FEATURES = 256 + PAIR_BINS + 4
HIDDEN, GATE = 32, 16
#: Passages encoded at once, so that a very long text takes no more memory than a short one.
CHUNK = 2048


def encode_passages(data: bytes) -> np.ndarray:
    """Features of consecutive passages: bytes, hashed byte pairs, how well they compress, length; one passage at least."""
    starts = range(0, max(len(data), 1), PASSAGE_BYTES)
    rows = np.zeros((len(starts), FEATURES), dtype=np.float32)
    for row, start in zip(rows, starts):
        part = data[start : start + PASSAGE_BYTES]
        if part:
            codes = np.frombuffer(part, dtype=np.uint8)
            row[:256] = np.bincount(codes, minlength=256) / len(part)
            pairs = (codes[:-1].astype(np.uint32) * 256 + codes[1:]) * np.uint32(2654435761) >> np.uint32(24)
            row[256 : 256 + PAIR_BINS] = np.bincount(pairs, minlength=PAIR_BINS) / len(part)
            row[-4] = len(zlib.compress(part, 1)) / (len(part) + 20)
            row[-3] = len(set(part.split())) / (len(part.split()) + 1)
        row[-2] = len(part) / PASSAGE_BYTES
        row[-1] = np.log1p(len(data)) / 10
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Feature scales and the weights of encoder, attention and score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, passages: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = (passages - self.mean) * self.scale
        encoded = np.tanh(x @ w["encode"] + w["encode_0"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        return x, encoded, content, gate, (content * gate) @ w["attention"]

    def score(self, text: str | None) -> float:
        """The probability of label 1, from all passages of a text ('' for null)."""
        data = (text or "").encode()
        top, total, pooled = -np.inf, 0.0, np.zeros(HIDDEN)
        for start in range(0, max(len(data), 1), CHUNK * PASSAGE_BYTES):
            passages = encode_passages(data[start : start + CHUNK * PASSAGE_BYTES])
            passages[:, -1] = np.log1p(len(data)) / 10
            _, encoded, _, _, logits = self._forward(passages)
            highest = max(top, float(logits.max()))
            share = np.exp(logits - highest)
            kept = np.exp(top - highest)
            pooled = pooled * kept + share @ encoded
            total, top = total * kept + share.sum(), highest
        return float(_sigmoid(pooled / total @ self.weights["score"] + self.weights["score_0"])[0])


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, rate: float = 0.003, seed: int = 8) -> PassageModel:
    """Fit the model to encoded documents with the Adam method on the log loss."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate(bags)
    sizes = np.array([len(bag) for bag in bags])
    starts = np.cumsum(sizes) - sizes
    shapes = {
        "encode": (FEATURES, HIDDEN), "encode_0": (HIDDEN,), "content": (HIDDEN, GATE), "gate": (HIDDEN, GATE),
        "attention": (GATE,), "score": (HIDDEN, 1), "score_0": (1,),
    }
    w = {n: rng.normal(0, shape[0] ** -0.5, shape) if not n.endswith("_0") else np.zeros(shape) for n, shape in shapes.items()}
    w["score"] *= 0
    model = PassageModel(everything.mean(axis=0), 1 / (everything.std(axis=0) + 1e-3), w)
    first, second, step = {n: 0.0 for n in w}, {n: 0.0 for n in w}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for low in range(0, len(bags), 64):
            chosen = order[low : low + 64]
            places = np.concatenate([np.arange(starts[b], starts[b] + sizes[b]) for b in chosen])
            bounds = np.cumsum(sizes[chosen]) - sizes[chosen]
            owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
            x, encoded, content, gate, logits = model._forward(everything[places])
            share = np.exp(logits - np.maximum.reduceat(logits, bounds)[owner])
            share /= np.add.reduceat(share, bounds)[owner]
            pooled = np.add.reduceat(share[:, None] * encoded, bounds)
            error = (_sigmoid(pooled @ w["score"] + w["score_0"])[:, 0] - labels[chosen]) / len(chosen)

            d_pooled = (error[:, None] * w["score"][:, 0])[owner]
            d_logits = share * ((d_pooled * encoded).sum(axis=1) - (d_pooled * pooled[owner]).sum(axis=1))
            d_content = d_logits[:, None] * w["attention"] * gate * (1 - content**2)
            d_gate = d_logits[:, None] * w["attention"] * content * gate * (1 - gate)
            d_encoded = share[:, None] * d_pooled + d_content @ w["content"].T + d_gate @ w["gate"].T
            d_encoded *= 1 - encoded**2
            slopes = {
                "encode": x.T @ d_encoded, "encode_0": d_encoded.sum(axis=0), "content": encoded.T @ d_content,
                "gate": encoded.T @ d_gate, "attention": (content * gate).T @ d_logits,
                "score": pooled.T @ error[:, None], "score_0": error.sum(keepdims=True),
            }
            step += 1
            for name, slope in slopes.items():
                slope = slope + 1e-4 * w[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                w[name] -= rate * (1 - epoch / epochs) * change
    return model


def fit(docs: DataFrame, labels: DataFrame, documents: int = 6000, longest: int = 1 << 18, seed: int = 8) -> PassageModel:
    """Train on a bounded sample of the documents (doc_id, text) that have a label (doc_id, label 0 or 1).

    The sample is the ``documents`` labelled ids that come first by a hash,
    without texts of over ``longest`` bytes.  Only these ids are sent to the
    documents, whose texts stay where they are read.  Other labels are left
    out; of repeated ids the smallest text and label count.  Without any rows
    the model gives every text 0.5.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [encode_passages(text.encode()).astype(np.float16).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bag": bags, "label": batch["label"]})

    usable = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.col("label").cast("int")).alias("label"))
    chosen = usable.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(documents)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.filter(F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    sample = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = sample.mapInPandas(encode, "doc_id long, bag binary, label int").collect()
    if not rows:
        bags, labels = [encode_passages(b"")] * 2, np.array([0.0, 1.0])
        return train(bags, labels, epochs=0)
    # The tasks may return the rows in any order.
    rows.sort(key=lambda r: (r.doc_id, bytes(r.bag), r.label))
    bags = [np.frombuffer(r.bag, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    return train(bags, np.array([r.label for r in rows], dtype=float))


def score(docs: DataFrame, model: PassageModel) -> DataFrame:
    """Score every whole text: ``record`` (the whole row) and ``score`` (0 to 1, higher for label 1).

    Null and empty texts are scored as one empty passage; equal texts score
    alike; an empty table gives no rows; other columns may have any name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            record = batch.column("record")
            scores = [model.score(text.as_py()) for text in record.field("text")]
            yield pa.RecordBatch.from_arrays([record, pa.array(scores, pa.float64())], ["record", "score"])

    records = docs.select(F.struct("*").alias("record"))
    return records.mapInArrow(run, T.StructType([records.schema["record"], T.StructField("score", T.DoubleType())]))
