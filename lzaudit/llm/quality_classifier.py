"""Quality of texts by their nearest labelled neighbours.

Texts become counts of their words, hashed into a fixed number of columns, of
letter-class patterns (how letters, capitals, digits, signs and breaks follow
each other) and of repeats. Singular vectors of the labelled texts' counts span
a small latent space; every document is placed in it and compared with all
labelled vectors. The nearest vote with their similarity as weight.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.samples import fetch_texts, held_out, pick, row_key
from lzaudit.llm.text import content_words, read, utf8

# Labelled documents of each label to learn from: what every task holds in memory.
SAMPLE_DOCUMENTS = 1500
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK = 512
GOOD = 0.7

# Classes of bytes: letters 0 (also all beyond ASCII), capitals 1, digits 2, space 3, line break 4, signs 5 to 15.
_CLASS = np.array([
    4 if b == 10 else 3 if b < 33 else 2 if 48 <= b <= 57 else 1 if 65 <= b <= 90 else 0 if b >= 128 or 97 <= b <= 122 else 5 + b % 11
    for b in range(256)
], np.uint16)
_PATTERNS = 16**3
_REPEATS = ["repeated word", "repeated line", "word seen before"]
# Columns that words are hashed into.
WORD_COLUMNS = 4096
FEATURES = _PATTERNS + len(_REPEATS) + WORD_COLUMNS


def features(raw: bytes) -> np.ndarray:
    """Square roots of how often each pattern, repeat and word occurs, per character, word or line."""
    out = np.zeros(FEATURES, np.float32)
    c = _CLASS[np.frombuffer(raw, np.uint8)]
    if len(c) > 2:
        out[:_PATTERNS] = np.bincount(c[:-2] * 256 + c[1:-1] * 16 + c[2:], minlength=_PATTERNS) / len(c)
    words, lines = raw.split(), raw.split(b"\n")
    if words:
        out[_PATTERNS] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        out[_PATTERNS + 1] = 1 - len(set(lines)) / len(lines)
        out[_PATTERNS + 2] = max(0.0, 1 - len(set(words)) / len(words) - 0.5)
    if own := content_words(raw):
        columns = np.fromiter(map(zlib.crc32, own), np.uint32, len(own)) % WORD_COLUMNS
        out[_PATTERNS + len(_REPEATS) :] = np.bincount(columns, minlength=WORD_COLUMNS) / len(own)
    return np.sqrt(out)


@dataclass
class Neighbours:
    """Labelled documents in the latent space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, labels: np.ndarray) -> Neighbours:
        seen = (rows > 0).sum(0)
        weights = np.where(seen > 0, np.log1p(len(rows) / np.maximum(seen, 1)), 0).astype(np.float32)
        # Subspace iteration: the leading singular vectors of a matrix much wider than the space sought.
        m = rows * weights
        axes = np.random.default_rng(0).standard_normal((m.shape[1], min(DIMENSIONS, *m.shape))).astype(np.float32)
        for _ in range(6):
            axes, _ = np.linalg.qr(m.T @ (m @ axes))
        self = cls(weights, axes.astype(np.float32), np.empty(0), labels.astype(np.float32))
        self.vectors = self.place(rows)
        return self

    def place(self, rows: np.ndarray) -> np.ndarray:
        v = (rows * self.weights) @ self.axes
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest, weighted by similarity; without any, the share among all."""
        near = self.place(rows) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8
        total = weight.sum(1)
        share = (weight * self.labels[best]).sum(1) / np.maximum(total, 1e-9)
        return np.where(total > 0, share, self.labels.mean()).clip(0, 1)


def fit_neighbours(docs: DataFrame, labels: DataFrame) -> Neighbours | None:
    """Learn from a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) covers; None without any.

    The sample is picked by ids, labels and hashes of texts; only its own texts are moved. A document
    labelled both ways counts once for each, repeated rows count once, and null ids or labels not at all.
    """
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([features(raw).tobytes() for raw in utf8(texts)], pa.binary())

    keys = docs.select("doc_id", row_key().alias("_key")).join(labels.select("doc_id", "label").dropna(), "doc_id")
    rows = fetch_texts(docs, pick(keys.select("_key", "label"), "label", "_key", SAMPLE_DOCUMENTS))
    got = rows.select("_key", "label", F.arrow_udf(count, "binary")("text").alias("features")).collect()
    if not got:
        return None
    got.sort(key=lambda r: (r["_key"], r.label))
    return Neighbours.of(np.stack([np.frombuffer(r.features, np.float32) for r in got]), np.array([r.label for r in got]))


def quality_score(text: str | Column, model: Neighbours | None) -> Column:
    """The likelihood of label 1 for a text column; 0.5 where nothing was learned.

    Null counts as empty. Equal texts score alike; neighbours that tie for the last place are taken in a fixed order.
    """
    def score(texts: pa.Array) -> pa.Array:
        raw, out = utf8(texts), [np.empty(0)]
        for i in range(0, len(raw), BLOCK):
            own = np.stack([features(r) for r in raw[i : i + BLOCK]])
            out.append(model.score(own) if model else np.full(len(own), 0.5))
        return pa.array(np.concatenate(out).astype(np.float64))

    return F.arrow_udf(score, "double")(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three in four of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
    model = fit_neighbours(docs.filter(~held_out("doc_id")), labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
