"""Groups of near-duplicate documents by the similarity of their word shingles.

Each document's set of hashed shingles gets a sketch by rounds of hashed bin
placement: in each round every shingle falls into one bin, and a bin keeps
the least value of its first round. After as many rounds as there are bins,
bins are served one by one, so that every coordinate fills however small the
set. Bands of equal coordinates propose candidates, and full sets confirm
them.

Equal sets are one node from the start, so copies cost nothing further. Nodes
that bands lead to, directly or over others, form a group. Groups are
compared in cells of bounded size, where a pair is looked at only while it is
still apart, and a cell returns no more links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.text import mix, slices, word_hashes, words
from aerolake.session import shared_scratch
from aerolake.sources.tables import read_table

BINS = 256
# One number per round, which makes that round's hash function.
ROUNDS = np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
# Most nodes of one group on either side of a cell.
CELL = 500


def rows_per_band(threshold: float, miss: float = 1e-4) -> int:
    """Most coordinates per band at which a pair of just that similarity shares no band with a chance under ``miss``."""
    return max(r for r in range(1, 33) if r == 1 or (1 - threshold ** r) ** (BINS // r) <= miss)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each document's runs of ``size`` words; all its words are one run if they are fewer."""
    starts, ends, by_doc = words(data, bounds)
    hashes = np.concatenate([word_hashes(data, starts, ends), np.zeros(size, np.uint64)])
    end = np.repeat(by_doc[1:], np.diff(by_doc))
    place = np.arange(len(end))
    run = np.zeros(len(end), np.uint64)
    for k in range(size):
        run = mix(run + np.where(place + k < end, hashes[k:k + len(end)], np.uint64(k + 1)) + np.uint64(0x9E3779B97F4A7C15))
    return [np.unique(run[a:max(a + 1, b - size + 1)]) if b > a else run[:0] for a, b in zip(by_doc[:-1], by_doc[1:])]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` coordinates per set; sets must not be empty."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sets), BINS), empty)
    for turn in range(2 * BINS):
        drawn = mix(items ^ ROUNDS[turn])
        value = (np.uint64(turn) << np.uint64(32)) | (drawn & np.uint64(0xFFFFFFFF))
        into = (drawn >> np.uint64(56)).astype(np.int64) if turn < BINS else np.int64(turn - BINS)
        np.minimum.at(out.reshape(-1), owner * BINS + into, value)
        still = (out == empty).any(1)
        if not still.any():
            break
        left = still[owner]
        owner, items = owner[left], items[left]
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates."""
    bands = BINS // rows
    parts = sketch[:, :bands * rows].reshape(len(sketch), bands, rows)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), 1))
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def set_key(hashes: np.ndarray) -> int:
    """A signed 64-bit key of a set."""
    return int(mix(np.atleast_1d(mix(hashes + np.uint64(77)).sum(dtype=np.uint64) + np.uint64(len(hashes)))).view(np.int64)[0])


def links_between(nodes: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: float) -> list[tuple[int, int]]:
    """Links that join all similar nodes of ``left`` with those of ``right`` (places in ``nodes``), none of them needless.

    Sketches sort out clearly different pairs; the others' full sets decide.
    """
    sketch = (sketches(sets) & np.uint64(0xFFFF)).astype(np.uint16)
    sizes = np.array([len(s) for s in sets])
    share = percent / 100
    # An estimate lies this far below the true similarity with a chance of about one in a million.
    least = share - 4.8 * np.sqrt(share * (1 - share) / BINS)
    part, found = np.arange(len(nodes)), []
    for a in left:
        others = right[(part[right] != part[a]) & (100 * np.minimum(sizes[right], sizes[a]) >= percent * np.maximum(sizes[right], sizes[a]))]
        alike = (sketch[others] == sketch[a]).mean(1)
        order = np.argsort(-alike, kind="stable")
        for b in others[order[:int((alike >= least).sum())]]:
            if part[b] != part[a]:
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    part[part == part[b]] = part[a]
                    found.append((int(nodes[a]), int(nodes[b])))
    return found


def group_near_duplicates(docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per document row: ``doc_id``, ``n_shingles``, ``component_id``
    (the least id that links lead to, its own included) and ``kept`` (whether
    that is its own). A-Z count as lower case. NULL and wordless texts have no
    shingles and are linked with nothing. Rows with a NULL id take part; a
    group of only such rows has a NULL ``component_id`` and keeps them.
    """
    spark = docs.sparkSession
    folder = shared_scratch(spark, "near-duplicates")
    rows = rows_per_band(threshold)
    percent = round(100 * threshold, 6)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch["text"]):
                sets = shingle_sets(data, bounds, shingle_words)
                filled = [s for s in sets if len(s)]
                keys = iter(band_keys(sketches(filled), rows).tolist() if filled else [])
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, end - first),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch["text"]):
                sets = [s for s in shingle_sets(data, bounds, shingle_words) if len(s)]
                yield pa.record_batch({"node": pa.array([set_key(s) for s in sets], pa.int64()),
                                       "hashes": pa.array([s.tobytes() for s in sets], pa.binary())})

    def confirmed(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in rows.groupby("group"):
            sets = [np.frombuffer(h, np.uint64) for h in cell["hashes"]]
            side, places = cell["side"].to_numpy(), np.arange(len(cell))
            low, high = cell["low"].iloc[0], cell["high"].iloc[0]
            found += links_between(cell["node"].to_numpy(), sets, places[side == low], places[side == high], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    described_docs = stored(docs.select("doc_id", "text").mapInArrow(
        described, f"doc_id {id_type}, n_shingles long, node long, bands array<long>"), "documents")
    nodes = described_docs.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))

    # Buckets with two nodes or more, and their nodes.
    in_bands = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members = stored(in_bands.join(shared.select("bucket"), "bucket"), "members")
    partners = members.select("node").distinct()
    wanted = nodes.select("node", "first_id").join(partners, "node", "left_semi").select("first_id").distinct()
    sets = stored(docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
                  .mapInArrow(whole_sets, "node long, hashes binary").join(partners, "node", "left_semi"), "sets")

    # Groups of nodes over shared buckets, and how many cells' sides each fills.
    lowest = members.groupBy("bucket").agg(F.min("node").alias("b"))
    groups = connected_components(members.join(lowest, "bucket").select(F.col("node").alias("a"), "b")).toDF("node", "group")
    sides = groups.groupBy("group").agg(F.ceil(F.count("*") / CELL).alias("sides"))
    sided = sets.join(groups, "node").join(sides, "group").withColumn("side", F.pmod(F.xxhash64("node"), "sides"))
    cells = sided.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))) \
        .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    # Small groups share a call.
    together = max(1, groups.count() // CELL)
    call = F.when(F.col("sides") > 1, F.xxhash64("group", "low", "high")).otherwise(F.pmod(F.xxhash64("group"), F.lit(together)))
    links = cells.select("group", "node", "hashes", "side", "low", "high", call.alias("call")) \
        .groupBy("call", "low", "high").applyInPandas(confirmed, "a long, b long")
    joined = connected_components(links)

    # The least document id of every component, for all rows.
    firsts = nodes.select("node", "first_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_component = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(by_component, "component").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return described_docs.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, similarity 0.85 or more."""
    return group_near_duplicates(read_table(spark, base, "documents"), shingle_words=3, threshold=0.85)
