"""Quality scores by votes of similar labelled documents.

Texts become latent-semantic vectors: hashed character trigrams and a term
for words said again at once, weighted by rarity and projected on the leading directions of a labelled sample. Every
document is compared with every labelled vector by exact cosine, in blocks,
and its nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.labels import labelled_sample
from aerolake.llm.text import held_out, slices, word_hashes, words
from aerolake.sources.tables import read_table

FEATURES = 4096
# The term "same word again" fills this many columns, so that it weighs as much as a text's wording.
AGAIN = 64


def term_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed counts of each document's byte trigrams and of its words that equal the word before."""
    n = len(bounds) - 1
    counts = np.zeros((n, FEATURES + AGAIN), np.float32)
    if len(data) < 3:
        return counts
    starts, ends, by_doc = words(data, bounds)
    hashes = word_hashes(data, starts, ends)
    doc = np.repeat(np.arange(n), np.diff(by_doc))
    again = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    counts[:, FEATURES:] = np.bincount(doc[1:][again], minlength=n)[:, None]
    code = data[:-2].astype(np.uint32) * np.uint32(65793) + data[1:-1] * np.uint32(257) + data[2:]
    bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(bounds))
    same = row[2:] == row[:-2]
    counts[:, :FEATURES] = np.bincount((row[:-2] * FEATURES + bucket)[same], minlength=n * FEATURES).reshape(n, FEATURES)
    return counts


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    rarity: np.ndarray       # weight per feature
    directions: np.ndarray   # features by latent dimensions
    vectors: np.ndarray      # unit vectors of the labelled documents
    labels: np.ndarray
    neighbours: int
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(unit_rows(np.log1p(counts) * self.rarity) @ self.directions)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among each document's nearest labelled ones; the prior if none is similar."""
        found = []
        for a in range(0, len(bounds) - 1, 256):
            part = bounds[a:a + 257]
            near = self.embed(term_counts(data[part[0]:part[-1]], part - part[0])) @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            top = np.argpartition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k:]
            weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 4
            total = weight.sum(1)
            share = (weight * self.labels[top]).sum(1) / np.maximum(total, 1e-12)
            found.append(np.where(total > 1e-6, share, self.prior))
        return np.clip(np.concatenate(found), 0.0, 1.0).astype(np.float64)


def fit(texts: pa.Array, labels: np.ndarray, *, dims: int = 64, neighbours: int = 15, seed: int = 3) -> NeighbourModel:
    """Latent directions of the labelled texts by subspace iteration, and their vectors."""
    rows = [term_counts(data, bounds) for _, _, data, bounds in slices(texts, lower=False)]
    counts = np.concatenate(rows) if rows else np.zeros((0, FEATURES + AGAIN), np.float32)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    x = unit_rows(np.log1p(counts) * rarity)
    basis = np.random.default_rng(seed).normal(size=(FEATURES + AGAIN, dims)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(x.T @ (x @ basis))[0] if len(x) else basis
    prior = (labels.sum() + 1) / (len(labels) + 2)
    # One vector without similarity to any text keeps an empty sample usable.
    vectors = unit_rows(x @ basis) if len(x) else np.zeros((1, dims), np.float32)
    return NeighbourModel(rarity, basis.astype(np.float32), vectors.astype(np.float32),
                          labels if len(labels) else np.zeros(1), neighbours, float(prior))


def score_quality(docs: DataFrame, labels: DataFrame, *, usable: Column | None = None, per_class: int = 1500) -> DataFrame:
    """Score every document's whole text by its labelled neighbours.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1). At most ``per_class`` labelled rows of each class
    that meet ``usable``, a condition on ``doc_id``, are compared with, so the
    broadcast stays small. Returns ``docs`` with ``quality_score`` (0 to 1),
    replacing a column of that name. NULL texts and those under three bytes
    get the labels' smoothed mean.
    """
    texts, quality = labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, per_class)
    fields = docs.sparkSession.sparkContext.broadcast(vars(fit(texts, quality)))
    kept = docs.drop("quality_score")
    schema = kept.withColumn("quality_score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = NeighbourModel(**fields.value)
        for batch in batches:
            found = [model.score(data, bounds) for _, _, data, bounds in slices(batch["text"], lower=False)]
            yield batch.append_column("quality_score", pa.array(np.concatenate(found) if found else np.zeros(0)))

    return kept.mapInArrow(score, schema)


def document_quality(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all ``documents``, learned without the held-out fifth of the labels."""
    out = held_out(F.col("doc_id"), 5, 0)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, base, "labels"), usable=~out)
    return scored.select("doc_id", out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
