"""Find phrases whose words occur together far more often than by chance.

A phrase of n + 1 words can only be frequent if its first n and its last n
words are, so phrases grow word by word. At every length the frequent phrases
are numbered by falling frequency, and the next length is a pair of numbers.
The most common numbers make up square tiles of pairs, which are counted by
direct address in a dense array; tiles with few pairs are counted as sorted
coordinates. The frequent pairs are then numbered in their turn.

Only a bounded number of phrases has numbers that tasks keep in memory. If
there are more, the rarer ones go by a 62-bit hash and are counted all the
same, in sparse tiles. Their counts are exact as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.text import known_text, mix, slices, word_hashes, words
from aerolake.session import shared_scratch
from aerolake.sources.tables import read_table

# Punctuation and line ends end a piece of text; no phrase reaches over them.
_PIECE_END = 10
_SPLIT = np.arange(256, dtype=np.uint8)
_SPLIT[[*b".,;:!?\n\x0b\x0c\r"]] = _PIECE_END
TEXT_BYTES = 4 << 20
TILE = 1024
PAIRS_AT_ONCE = 4 << 20
# Stored ids come in short rows: readers hold thousands of rows at a time, whatever their length.
ROW_IDS = 512
ROWS_AT_ONCE = 1 << 16
# Ids from here on are hashes of phrases without a number.
HASHED = 1 << 62


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two ids."""
    return mix(mix(left.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64))


@dataclass
class Numbers:
    """The numbers of the most frequent phrases by their keys; ``more`` tells that other frequent ones go by their hash."""

    keys: np.ndarray
    ranks: np.ndarray
    more: bool

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """The id of each key's phrase, -1 if it isn't frequent."""
        other = (keys & np.uint64(HASHED - 1)).astype(np.int64) | HASHED if self.more else np.full(len(keys), -1)
        if not len(self.keys):
            return other
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], other)

    def longer(self, ids: np.ndarray) -> np.ndarray:
        """The ids of the phrases one word longer that begin at each place."""
        out = np.full(len(ids), -1)
        both = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        out[both] = self.ids(pair_key(ids[both], ids[both + 1]))
        return out


def count_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs of ids and their counts, tile by tile."""
    tiles_a_side = 64
    inside = (left < TILE * tiles_a_side) & (right < TILE * tiles_a_side)
    tile = np.where(inside, left // TILE * tiles_a_side + right // TILE, tiles_a_side ** 2)
    dense = np.bincount(tile, minlength=tiles_a_side ** 2 + 1) >= TILE * TILE // 16
    dense[-1] = False
    for t in np.flatnonzero(dense):
        here = tile == t
        found = np.bincount(left[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(found)
        yield t // tiles_a_side * TILE + cell // TILE, t % tiles_a_side * TILE + cell % TILE, found[cell]
    sparse = ~dense[tile]
    left, right = left[sparse], right[sparse]
    if len(left):
        order = np.argsort(pair_key(left, right))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
        yield left[first], right[first], np.diff(first, append=len(left))


def in_rows(ids: np.ndarray) -> pa.Array:
    """The ids as rows of about ROW_IDS, each beginning with the -1 before a run, so that no run is torn."""
    opens = np.flatnonzero(ids == -1)
    first = opens[np.flatnonzero(np.diff(opens // ROW_IDS, prepend=-1))]
    at = np.append(first, len(ids)).astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(at), pa.py_buffer(ids)])


def from_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The ids of consecutive rows, about TEXT_BYTES at a time."""
    for _, _, data, _ in slices(column, TEXT_BYTES, lower=False):
        yield data.view(np.int64)


def text_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text between each start and end."""
    lengths = ends - starts
    at = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(lengths, out=at[1:])
    chars = data[np.repeat(starts - at[:-1], lengths) + np.arange(at[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(chars))


def lang_words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of a batch: its first row, bytes, each word's start, end, row in the slice, key (of word and language), and whether it begins a piece."""
    langs = batch["lang_key"].to_numpy().view(np.uint64)
    for first, _, data, bounds in slices(batch["text"], TEXT_BYTES):
        data = _SPLIT[data]
        starts, ends, by_doc = words(data, bounds)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(by_doc))
        piece = np.searchsorted(np.flatnonzero(data == _PIECE_END), starts)
        begins = np.ones(len(starts), bool)
        begins[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
        yield first, data, starts, ends, row, mix(word_hashes(data, starts, ends) ^ langs[first + row]), begins


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``phrase``, ``key``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts, ends, row, keys, _ in lang_words(batch):
                found, where, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.record_batch({"lang": batch["lang"].take(pa.array(first + row[where])), "phrase": text_at(data, starts[where], ends[where]),
                                       "key": found.view(np.int64), "n": n})

    return texts.mapInArrow(count, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def numbered(phrases: DataFrame, most: int) -> tuple[Numbers, DataFrame]:
    """Number the ``most`` frequent of the phrases; their numbers, and all phrases with their ``id``."""
    total, bound = phrases.count(), 0
    if more := total > most:
        slack = most / total / 4
        bound = phrases.approxQuantile("n", [1 - 2 * slack], slack)[0]
    top = phrases.where(F.col("n") > bound).select("key", "n").toArrow()
    keys, n = top["key"].to_numpy(), top["n"].to_numpy()
    keys = keys[np.lexsort((keys, -n))]
    order = np.argsort(keys.view(np.uint64))
    ranks = phrases.sparkSession.createDataFrame(pa.table({"key": keys, "rank": np.arange(len(keys))}))
    hashed = F.col("key").bitwiseAND(HASHED - 1).bitwiseOR(HASHED)
    return Numbers(keys.view(np.uint64)[order], order, more), \
        phrases.join(F.broadcast(ranks), "key", "left").withColumn("id", F.coalesce("rank", hashed)).drop("rank")


def mine_phrases(docs: DataFrame, *, least: int = 100, longest: int = 5, top: int = 2000, percent: int = 100,
                 most_numbers: int = 1 << 20) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together most, for each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. NULL texts
    count as empty, and a NULL language as ``und``. A-Z count as lower case.
    Phrases lie within a piece of text that ends at ``.,;:!?`` or a line end.
    Those that occur ``least`` times or more are scored: of all ways to cut
    the phrase in two, the one with the least 1000 a n / (l r) counts, where
    a, l and r are the frequencies of phrase and parts and n is the number of
    words in the language. A phrase is left out if a longer one holds it and
    is at least ``percent`` as frequent.

    Returns the first ``top`` phrases of each ``lang`` with ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` (rounded down). At
    most about ``most_numbers`` phrases of each length are kept in memory.
    """
    spark = docs.sparkSession
    folder = shared_scratch(spark, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), known_text("text").alias("text"))
    all_words = stored(count_words(texts), "all-words")
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("total"))
    numbers, phrases = numbered(all_words.where(F.col("n") >= least), most_numbers)
    known = [spark.sparkContext.broadcast(vars(numbers))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of frequent words next to another one, in order, with -1 before each unbroken run of them."""
        numbers = Numbers(**known[0].value)
        for batch in batches:
            for _, _, _, _, _, keys, begins in lang_words(batch):
                ids = numbers.ids(keys)
                follows = np.zeros(len(ids) + 1, bool)
                follows[1:-1] = (ids[:-1] >= 0) & (ids[1:] >= 0) & ~begins[1:]
                kept = np.flatnonzero(follows[:-1] | follows[1:])
                opens = ~follows[kept]
                out = np.full(len(kept) + int(opens.sum()), -1)
                out[np.arange(len(kept)) + np.cumsum(opens)] = ids[kept]
                yield pa.record_batch({"ids": in_rows(out)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of phrases that begin at neighbouring words, of the greatest length that has numbers."""
        def counted(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate(waiting)
            both = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            for left, right, n in count_pairs(ids[both], ids[both + 1]):
                found = pa.record_batch({"left": left, "right": right, "n": n})
                for first in range(0, len(n), ROWS_AT_ONCE):
                    yield found.slice(first, ROWS_AT_ONCE)

        waiting, lengths = [np.full(1, -1)], [Numbers(**x.value) for x in known[1:]]
        for batch in batches:
            for ids in from_rows(batch["ids"]):
                for numbers in lengths:
                    ids = numbers.longer(ids)
                waiting.append(ids)
                if sum(map(len, waiting)) > PAIRS_AT_ONCE:
                    yield from counted(waiting)
                    waiting = [np.full(1, -1)]
        yield from counted(waiting)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(pair_key(batch["left"].to_numpy(), batch["right"].to_numpy()).view(np.int64)))

    encoded = stored(texts.mapInArrow(encode, "ids binary"), "ids")
    parts, candidates, held = phrases.select("lang", "phrase", "n"), None, None
    for size in range(2, longest + 1):
        pairs = encoded.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least) \
            .mapInArrow(keyed, "left long, right long, n long, key long")
        named = pairs.join(phrases.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("left_phrase"), F.col("n").alias("left_n")), "left") \
            .join(phrases.select(F.col("id").alias("right"), F.col("phrase").alias("right_phrase"), F.col("n").alias("right_n")), "right")
        found = stored(named.select(
            "lang", F.concat_ws(" ", "left_phrase", F.substring_index("right_phrase", " ", -1)).alias("phrase"), "n",
            "key", "left_phrase", "left_n", "right_phrase", "right_n"), f"phrases-{size}")
        numbers, phrases = numbered(found, most_numbers)
        known.append(spark.sparkContext.broadcast(vars(numbers)))
        new = found.select("lang", "phrase", "n", F.lit(size).alias("size"))
        candidates = new if candidates is None else candidates.unionAll(new)
        parts = parts.unionAll(new.drop("size"))
        if size > 2:
            within = found.select("lang", "n", F.explode(F.array(
                F.struct(F.col("left_phrase").alias("phrase"), F.col("left_n").alias("own")),
                F.struct(F.col("right_phrase").alias("phrase"), F.col("right_n").alias("own")))).alias("part")) \
                .where(F.col("n") * 100 >= F.col("part.own") * percent).select("lang", "part.phrase")
            held = within if held is None else held.unionAll(within)

    if held is not None:
        # A phrase is never less frequent than a longer one around it, so those one word longer decide.
        candidates = candidates.join(held, ["lang", "phrase"], "left_anti")
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn("words", F.split("phrase", " ")) \
        .withColumn("head", F.array_join(F.slice("words", 1, F.col("k")), " ")) \
        .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ")).drop("words")
    scored = cut.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]) \
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]) \
        .join(totals, "lang") \
        .withColumn("score", F.expr("(1000 * cast(n AS decimal(20)) * cast(total AS decimal(20))) div (cast(l AS decimal(20)) * cast(r AS decimal(20)))"))
    least_cut = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("n").alias("a"), F.first("total").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return least_cut.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language in ``documents``."""
    return mine_phrases(read_table(spark, base, "documents"))
