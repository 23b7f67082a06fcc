"""Fingerprints of documents by consistent weighted sampling.

A document is a weighted set: its pairs of neighbouring words, each with the
number of times it occurs. Every sample gives each term three random numbers
that depend on the term alone: a gamma-distributed step, a gamma-distributed
cost and an offset. The term's weight is rounded down to the grid that step
and offset define on a logarithmic scale, and the term of least cost wins. Two
documents draw the same term at the same grid point with a probability equal
to their generalised Jaccard similarity, the sum of smaller weights over the
sum of greater ones. So the share of equal samples estimates it.

Documents are compared with their followers in the order of their ids. One
range shuffle brings neighbours together; only the first and last document of
each partition are paired up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import mix, slices, word_hashes, words
from aerolake.session import shared_scratch
from aerolake.sources.tables import read_table

RESULT = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def uniforms(n: int, seed: int) -> np.ndarray:
    """``n`` numbers between 0 and 1, the same on every machine."""
    return ((mix(np.arange(n, dtype=np.uint64) + np.uint64(seed << 40)) >> np.uint64(11)) + 0.5) * 2.0**-53


class WeightedSampler:
    """Draws ``samples`` terms from weighted sets, consistently from set to set.

    A term's random numbers are stretches of three long lists, beginning at
    places that its hash picks. Two terms share the number of one sample only
    if they begin at the same place.
    """

    PLACES = 18  # bits
    BLOCK = 2048  # most terms at a time

    def __init__(self, samples: int = 128):
        size = (1 << self.PLACES) + samples
        draws = [uniforms(size, seed) for seed in range(1, 6)]
        # The logarithm of two uniform numbers' product is gamma-distributed with shape 2.
        step, cost = -np.log(draws[0] * draws[1]), np.log(-np.log(draws[2] * draws[3]))
        self.samples = samples
        self.stretches = [np.lib.stride_tricks.sliding_window_view(x.astype(np.float32), samples) for x in (step, cost, draws[4])]

    def draw(self, terms: np.ndarray, counts: np.ndarray) -> bytes:
        """One 16-bit number per sample, which names the chosen term and its grid point; nothing for an empty set."""
        logs = np.log(counts.astype(np.float64)).astype(np.float32)[:, None]
        least, chosen = np.full(self.samples, np.inf, np.float32), np.zeros(self.samples, np.uint64)
        for first in range(0, len(terms), self.BLOCK):
            part = terms[first:first + self.BLOCK]
            step, cost, offset = (x[(part >> np.uint64(k * self.PLACES)) & np.uint64((1 << self.PLACES) - 1)]
                                  for k, x in enumerate(self.stretches))
            level = np.floor(logs[first:first + self.BLOCK] / step + offset)
            cost -= step * (level - offset + 1)
            best = cost.argmin(0)
            every = np.arange(self.samples)
            new = cost[best, every] < least
            least = np.where(new, cost[best, every], least)
            named = mix(part[best] + level[best, every].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            chosen = np.where(new, named, chosen)
        return (chosen >> np.uint64(48)).astype(">u2").tobytes() if len(terms) else b""

    def fingerprints(self, texts: list[str]) -> list[bytes]:
        """A fingerprint of each text; A-Z count as lower case."""
        out = []
        for _, _, data, bounds in slices(pa.array(texts, pa.large_string())):
            starts, ends, by_doc = words(data, bounds)
            hashes = word_hashes(data, starts, ends)
            pairs = mix(hashes[:-1] + np.uint64(0x9E3779B97F4A7C15) * hashes[1:])
            for a, b in zip(by_doc[:-1], by_doc[1:]):
                # A single word stands for itself.
                out.append(self.draw(*np.unique(pairs[a:b - 1] if b > a + 1 else hashes[a:b], return_counts=True)))
        return out


def likeness(one: bytes, other: bytes) -> float:
    """Share of equal samples; texts without words are like each other only."""
    if not one or not other:
        return float(one == other)
    return float((np.frombuffer(one, ">u2") == np.frombuffer(other, ">u2")).mean())


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of the following one, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame, *, samples: int = 128) -> DataFrame:
    """Fingerprint every document and compare it with an edited version and with the next document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The next
    document is the next row by ``doc_id`` (NULL ids first, rows of one id by
    their text), after the last row the first. The edited version has its last
    half replaced by the beginning of the next document.

    Returns one row per document row: ``doc_id``, ``n_chars``,
    ``edited_sha256`` of the edited text, ``fingerprint`` and
    ``edited_fingerprint`` (hexadecimal, empty for texts without words),
    ``near_edited`` and ``near_next`` (0 to 1). A NULL text counts as empty.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType
    names = ["doc_id", *[c.split()[0] for c in RESULT.split(", ")]]

    def compared(sampler: WeightedSampler, ids: pa.Array, texts: list[str], following: list[str],
                 prints: list[bytes], next_prints: list[bytes]) -> dict[str, pa.Array]:
        changed = [edited(*both) for both in zip(texts, following)]
        changed_prints = sampler.fingerprints(changed)
        return dict(zip(names, [
            ids, pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(x.encode()).digest() for x in changed], pa.binary()),
            pa.array(prints, pa.binary()), pa.array(changed_prints, pa.binary()),
            pa.array(map(likeness, prints, changed_prints), pa.float64()), pa.array(map(likeness, prints, next_prints), pa.float64())]))

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results of all documents but the last one, then the partition's first and last document."""
        sampler, part = WeightedSampler(samples), TaskContext.get().partitionId()
        ids, texts, prints, opening = None, [], [], None
        for batch in batches:
            for first, end, _, _ in slices(batch["text"]):
                column = batch["doc_id"].slice(first, end - first)
                new = [x or "" for x in batch["text"].slice(first, end - first).to_pylist()]
                opening = opening or (column[:1], new[0])
                ids = column if ids is None else pa.concat_arrays([ids, column])
                texts, prints = texts + new, prints + sampler.fingerprints(new)
                rows = compared(sampler, ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
                nothing = pa.nulls(len(texts) - 1)
                yield pa.record_batch(rows | {"part": nothing.cast(pa.int32()), "head": nothing.cast(pa.string()), "tail": nothing.cast(pa.string())})
                ids, texts, prints = ids[-1:], texts[-1:], prints[-1:]
        if opening:
            yield pa.record_batch({"doc_id": ids, **{n: pa.nulls(1, kind) for n, kind in zip(names[1:], kinds)},
                                   "part": pa.array([part], pa.int32()), "head": pa.array([opening[1]]), "tail": pa.array(texts)})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(samples)
        for batch in batches:
            texts, following = batch["tail"].to_pylist(), batch["head"].to_pylist()
            yield pa.record_batch(compared(sampler, batch["doc_id"], texts, following, sampler.fingerprints(texts), sampler.fingerprints(following)))

    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    schema = f"doc_id {id_type.simpleString()}, {RESULT}"
    path = shared_scratch(spark, "fingerprints")
    docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text") \
        .mapInArrow(along, f"{schema}, part int, head string, tail string").write.parquet(path)
    found = spark.read.parquet(path)

    # One row a partition: its last document meets the first one of the next partition that has any.
    parts = sorted(r.part for r in found.where("part IS NOT NULL").select("part").collect())
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    ends = found.where("part IS NOT NULL")
    met = ends.select("doc_id", "part", "tail").join(following, "part") \
        .join(ends.select(F.col("part").alias("next_part"), "head"), "next_part").select("doc_id", "tail", "head")
    result = found.where("part IS NULL").select(names).unionAll(met.mapInArrow(across, schema))
    return result.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all ``documents``, compared with their edited texts and their followers."""
    return fingerprint_documents(read_table(spark, base, "documents"))
