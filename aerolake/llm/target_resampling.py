"""Draw the documents that resemble a target collection most, with some chance.

Documents and target texts are described by hashed runs of words. A bucket
that is fuller in the target than in the corpus raises the weight of the
documents that use it. Adding Gumbel noise to the weights and taking the
highest sums is a weighted draw without replacement.

A run's bucket comes from its CRC-32. Each text is scanned once, its words
joined by single spaces, and the running CRC kept at every word. The CRC of
any run follows from the two running values around it: a CRC is linear over
GF(2), so shifting the first value by the run's length and adding it to the
second cancels everything before the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import slices, spaced_words, words
from aerolake.operators.versions import with_dense_id
from aerolake.session import checkpoint_dir, shared_scratch
from aerolake.sources.tables import read_table

# Digits, small letters and all bytes of longer characters make words; anything else is a space.
_WORD_BYTES = np.full(256, 32, dtype=np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _WORD_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)


class CrcShifts:
    """Moves CRC-32 values over any number of following bytes."""

    NEAR = 64  # distances with a table of their own

    def __init__(self):
        step = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            step = (step >> np.uint32(1)) ^ np.where(step & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
        self.step = step
        # What each byte of a value becomes after so many zero bytes.
        moved = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        near = [moved]
        for _ in range(self.NEAR):
            near.append(self.after_byte(near[-1], 0))
        self.near, self.far = np.stack(near[:-1]), [near[-1]]

    def after_byte(self, value: np.ndarray, byte: int) -> np.ndarray:
        return self.step[(value ^ np.uint32(byte)) & np.uint32(255)] ^ (value >> np.uint32(8))

    @staticmethod
    def _moved(table: np.ndarray, value: np.ndarray, *which: np.ndarray) -> np.ndarray:
        out = table[(*which, 0, value & np.uint32(255))]
        for place in (1, 2, 3):
            out = out ^ table[(*which, place, (value >> np.uint32(8 * place)) & np.uint32(255))]
        return out

    def __call__(self, value: np.ndarray, distance: np.ndarray) -> np.ndarray:
        out, left = self._moved(self.near, value, distance % self.NEAR), distance // self.NEAR
        bit = 0
        while (left >> bit).any():
            if bit == len(self.far):
                self.far.append(self._moved(self.far[-1], self.far[-1]))
            chosen = np.flatnonzero((left >> bit) & 1)
            out[chosen] = self._moved(self.far[bit], out[chosen])
            bit += 1
        return out


def run_crcs(data: np.ndarray, bounds: np.ndarray, longest: int, shifts: CrcShifts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For run lengths of 1 to ``longest`` words: the CRC-32 of every run within a text, and the text that it is in."""
    starts, ends, by_doc = words(_WORD_BYTES[data], bounds)
    stream, at = spaced_words(data, starts, ends)
    view, places, crc = memoryview(stream), at.tolist(), 0
    up_to = np.fromiter((crc := crc32(view[a:b], crc) for a, b in zip(places, places[1:])), np.uint32, len(starts))
    # The running value before each word, after the space in front of it.
    before = np.concatenate([np.zeros(1, np.uint32), up_to[:-1]])[:len(starts)]
    before = ~shifts.after_byte(~before, 32)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(by_doc))
    for size in range(1, longest + 1):
        first = np.flatnonzero(owner[:len(owner) - size + 1] == owner[size - 1:])
        yield up_to[first + size - 1] ^ shifts(before[first], at[first + size] - at[first] - 1), owner[first]


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """How many runs of words fall into each ``bucket``, as ``n``; buckets without one are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts, found = CrcShifts(), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, bounds in slices(batch["text"]):
                for crcs, _ in run_crcs(data, bounds, longest, shifts):
                    found += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.record_batch({"bucket": used, "n": found[used]})

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """By bucket, 1000 times the logarithm of how much likelier the target uses it than ``docs``, rounded down."""
    both = bucket_counts(docs, buckets, longest).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t")) \
        .unionAll(bucket_counts(target, buckets, longest).select("bucket", F.lit(0), "n")) \
        .groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).toArrow()  # one row a bucket at most
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[both["bucket"]], t[both["bucket"]] = both["s"], both["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that depends on the seed and the key alone, rounded down; a NULL key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_towards(docs: DataFrame, target: DataFrame, *, percent: int = 5, least_words: int = 20, longest: int = 3,
                     buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, likelier those whose word runs the target texts use more.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored. Only documents of at least ``least_words`` words can
    be drawn. Returns one row per document row: ``doc_id``, ``n_features``
    (runs of 1 to ``longest`` words), ``weight``, ``score`` (weight and
    noise) and ``rank`` (1 for the highest score; NULL if not drawn). Equal
    scores go by the smaller id, NULL ids first. NULL and wordless texts have
    weight 0. Repeated rows can all be drawn. Without a target text every
    bucket counts alike for the target.
    """
    spark = docs.sparkSession
    gains = spark.sparkContext.broadcast(bucket_gains(docs, target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = CrcShifts()
        for batch in batches:
            for first, end, data, bounds in slices(batch["text"]):
                sums, counts, n_words = np.zeros(end - first), np.zeros(end - first, np.int64), None
                for crcs, owner in run_crcs(data, bounds, longest, shifts):
                    sums += np.bincount(owner, gains.value[crcs % np.uint32(buckets)], end - first)
                    counts += (found := np.bincount(owner, minlength=end - first))
                    n_words = found if n_words is None else n_words
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, end - first), "n_features": counts,
                                       "weight": sums.astype(np.int64), "n_words": n_words})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = shared_scratch(spark, "resampling")
    docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_features long, weight long, n_words long") \
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).write.parquet(path)
    scored = spark.read.parquet(path)

    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    # A score that is surely below the last one drawn, so that only about as many rows as are drawn get sorted.
    slack = 0.01
    bound = able.approxQuantile("score", [max(0.0, 1 - percent / 100 - 2 * slack)], slack)
    high = (F.col("n_words") >= least_words) & (F.col("score") >= (bound[0] if bound else 0.0))
    checkpoint_dir(spark)
    ordered = scored.where(high).orderBy(F.desc("score"), "doc_id").checkpoint()
    ranked = with_dense_id(ordered, "rank", stable_input=True).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionAll(scored.where(~high).withColumn("rank", F.lit(None).cast("long")).select(columns))


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The twentieth of all ``documents`` drawn towards the texts of ``benchmark``."""
    return resample_towards(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
