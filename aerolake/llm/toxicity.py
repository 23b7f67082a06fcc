"""Toxicity scores from subword embeddings.

A word is the mean of its character n-grams' vectors, a document the mean of
its most telling words, and a linear softmax on top gives the class. Vectors
and softmax are trained together. Misspelt or inflected insults share n-grams
with known ones, so they score alike. Averaging all words instead would drown
a few insults in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.labels import labelled_sample
from aerolake.llm.text import held_out, slices, spaced_words, word_hashes, words
from aerolake.sources.tables import read_table

NGRAMS = (3, 4, 5)
BUCKET_BITS = 20
# How many words stand for a text: a few, and one more for every so many of its words.
FEWEST, PER_WORDS = 3, 100


def ngram_buckets(spaced: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of the n-gram at every byte, and whether it lies within one word and its spaces."""
    last = np.repeat(at[1:], np.diff(at))
    place = np.arange(len(last))
    code = np.zeros(len(last), dtype=np.uint32)
    padded = np.concatenate([spaced, np.zeros(max(NGRAMS), np.uint8)])
    for n in range(1, max(NGRAMS) + 1):
        code = code * np.uint32(0x01000193) + padded[n - 1:n - 1 + len(last)] + np.uint32(1)
        if n in NGRAMS:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), place + (n - 1) <= last


@dataclass
class ToxicityModel:
    """``scores``: each bucket's vector times the softmax's class difference. ``bias`` is that of the softmax."""

    scores: np.ndarray
    bias: float

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spaced, at = spaced_words(data, starts, ends)
        total, count = np.zeros(len(spaced) - 1, np.float32), np.zeros(len(spaced) - 1, np.float32)
        for buckets, valid in ngram_buckets(spaced, at):
            total += self.scores[buckets] * valid
            count += valid
        return np.add.reduceat(total, at[:-1]) / np.maximum(np.add.reduceat(count, at[:-1]), 1)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic; 0 for one without words."""
        starts, ends, by_doc = words(data, bounds)
        logits = np.full(len(bounds) - 1, -np.inf)
        filled = np.flatnonzero(np.diff(by_doc))
        if len(filled):
            scores = self.word_scores(data, starts, ends)
            top, first, count = top_words(scores, by_doc[filled], by_doc[filled + 1], FEWEST + np.diff(by_doc)[filled] // PER_WORDS)
            logits[filled] = self.bias + np.add.reduceat(scores[top], first) / count
        return np.where(np.isinf(logits), 0.0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))))


def top_words(scores: np.ndarray, first: np.ndarray, end: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each document's ``most`` highest-scored words, where each document's begin, and how many it has."""
    counts = end - first
    doc = np.repeat(np.arange(len(counts)), counts)
    # One sort for all documents: scores are squeezed into the half below the document's number.
    order = np.argsort(doc - 0.25 * scores / (1 + np.abs(scores)), kind="stable")
    take = np.minimum(counts, most)
    at = np.cumsum(take) - take
    start = np.cumsum(counts) - counts
    return first[0] + order[np.arange(int(take.sum())) + np.repeat(start - at, take)], at, take


def summed(values: np.ndarray, taken: np.ndarray, into: np.ndarray, size: int, step: int = 1 << 20) -> np.ndarray:
    """``values[taken]`` summed by ``into``, some at a time to save memory."""
    out = np.zeros(size)
    for at in range(0, len(taken), step):
        out += np.bincount(into[at:at + step], weights=values[taken[at:at + step]], minlength=size)
    return out


def train(texts: pa.Array, toxic: np.ndarray, *, dims: int = 8, epochs: int = 50, rate: float = 0.5,
          decay: float = 1e-4, seed: int = 5) -> ToxicityModel:
    """Fit n-gram vectors and the softmax together by full-batch adaptive gradient steps.

    A document's mean takes in all its words at first and ever fewer later,
    down to the number that scoring uses. With one class only, or no documents, the model is that class's smoothed share.
    """
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    empty = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(prior / (1 - prior))))
    hashes, parts, sizes = [], [], []
    for _, _, data, bounds in slices(texts):
        starts, ends, by_doc = words(data, bounds)
        found, where = np.unique(word_hashes(data, starts, ends), return_index=True)
        hashes.append(word_hashes(data, starts, ends))
        sizes.append(np.diff(by_doc))
        parts.append((found, data, starts[where], ends[where]))
    n_words = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    if not 0 < toxic.sum() < len(toxic) or not n_words.sum():
        return empty
    # Words that repeat are kept once: their n-grams, and the places where they stand.
    known, word = np.unique(np.concatenate(hashes), return_inverse=True)
    word = word.astype(np.int32)
    del hashes
    seen = np.zeros(len(known), dtype=bool)
    grams, owner = [], []
    for found, data, starts, ends in parts:
        ids = np.searchsorted(known, found)
        new = np.flatnonzero(~seen[ids])
        seen[ids] = True
        if not len(new):
            continue
        spaced, at = spaced_words(data, starts[new], ends[new])
        of = np.repeat(ids[new], np.diff(at)).astype(np.int32)
        for buckets, valid in ngram_buckets(spaced, at):
            grams.append(buckets[valid])
            owner.append(of[valid])
    del parts
    # Numbering the buckets through a table takes less memory than sorting all n-grams.
    number = np.zeros(1 << BUCKET_BITS, np.int32)
    for part in grams:
        number[part] = 1
    used = np.flatnonzero(number)
    number[used] = np.arange(len(used))
    for part in grams:
        part[:] = number[part]
    gram, owner = np.concatenate(grams), np.concatenate(owner)
    del grams
    per_word = np.maximum(np.bincount(owner, minlength=len(known)), 1)

    docs = np.flatnonzero(n_words)
    ends = np.cumsum(n_words)
    first, end, y = ends[docs] - n_words[docs], ends[docs], toxic[docs]
    fewest = FEWEST + (end - first) // PER_WORDS
    weight = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), dims)).astype(np.float32)
    classes = rng.normal(0, 0.5, (2, dims)).astype(np.float32)
    bias, steps_v, steps_c, step_b = 0.0, np.zeros((len(used), 1), np.float32), np.full(dims, 1e-8), 1e-8
    for epoch in range(epochs):
        turn = classes[1] - classes[0]
        by_word = summed(vectors @ turn, gram, owner, len(known)) / per_word
        left = max(0.0, 1 - 1.5 * epoch / epochs) ** 3
        top, at, count = top_words(by_word[word], first, end, np.maximum(fewest, (left * (end - first)).astype(int)))
        pooled = np.add.reduceat(by_word[word[top]], at) / count
        error = weight * (1 / (1 + np.exp(-np.clip(pooled + bias, -30, 30))) - y)
        to_word = np.bincount(word[top], weights=np.repeat(error / count, count), minlength=len(known)) / per_word
        slope = summed(to_word, owner, gram, len(used)).astype(np.float32)[:, None]
        if not epoch:
            # Only n-grams with about as clear a slope as the clearest learn fast; rare ones would learn texts by heart.
            steps_v += np.quantile(np.abs(slope), 0.9995) ** 2 + 1e-12
        to_class = (slope * vectors).sum(0)
        steps_v += slope ** 2
        steps_c += to_class ** 2
        step_b += error.sum() ** 2
        vectors -= rate * slope * turn / np.sqrt(steps_v) + decay * vectors
        classes[1] -= 0.1 * rate * to_class / np.sqrt(steps_c)
        classes[0] += 0.1 * rate * to_class / np.sqrt(steps_c)
        bias -= 0.3 * rate * error.sum() / np.sqrt(step_b)
    scores = np.zeros(1 << BUCKET_BITS, np.float32)
    scores[used] = vectors @ (classes[1] - classes[0])
    return ToxicityModel(scores, float(bias))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, usable: Column | None = None, per_class: int = 1200) -> DataFrame:
    """Score every document's whole text with a model learned from labelled ones.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1). Training takes at most ``per_class`` labelled rows of
    each class that meet ``usable``, a condition on ``doc_id``. Returns
    ``docs`` with ``toxicity`` (0 to 1), replacing a column of that name. NULL
    and wordless texts score 0.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, per_class)
    fields = docs.sparkSession.sparkContext.broadcast(vars(train(texts, toxic)))
    kept = docs.drop("toxicity")
    schema = kept.withColumn("toxicity", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**fields.value)
        for batch in batches:
            found = [model.score(data, bounds) for _, _, data, bounds in slices(batch["text"])]
            yield batch.append_column("toxicity", pa.array(np.concatenate(found) if found else np.zeros(0)))

    return kept.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all ``documents``, learned without the held-out quarter of the labels."""
    out = held_out(F.col("doc_id"), 4, 2)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, base, "labels"), usable=~out)
    return scored.select("doc_id", out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
