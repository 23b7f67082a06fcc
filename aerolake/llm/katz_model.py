"""Word trigram model with Katz backoff, trained on and applied to a whole corpus.

Seen trigrams, bigrams and words get Good-Turing discounted shares of their
counts. What the discounts free in a context goes to the words not seen there,
in proportion to their probability after the context without its first word;
what they free among words goes to one unknown word. Each level sums to 1.

No task could hold the model of a large corpus, so its tables of n-grams are
partitioned by hash and only the entries that a batch of documents needs
travel to it. Documents are tokenised once into batches. A batch asks each
partition for the totals of its distinct words and bigrams, then of trigrams
and for the sums over one-word contexts, then for those over two-word contexts,
and scores its texts with the answers. An n-gram with a part that no other
batch has is in no other batch either, so it is counted without asking. Asked
keys are sorted and packed, at about six bytes per distinct n-gram.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.files import storage
from aerolake.llm.text import held_out, known_text, mix, slices, word_hashes, words
from aerolake.session import shared_scratch, short_lived_shuffles
from aerolake.sources.tables import read_table

# Counts up to this are discounted.
DISCOUNTED = 5
BATCH_BYTES = 16 << 20
# Stands for a NULL id in a batch.
NO_ID = -2**63
PARTITION_BYTES = 12 << 20
# Sums over contexts travel as whole multiples of 1 / UNIT, in less room than doubles and the same in any order.
UNIT = 2.0**36
END = np.uint64(0x5851F42D4C957F2D)
STRIDE = np.uint64(0x9E3779B97F4A7C15)
REQUEST = "kind string, part long, batch string, keys binary, first binary, second binary, stats array<long>"
ANSWER = "kind string, part long, batch string, answer binary, stats array<long>"


def discounts(by_count: np.ndarray) -> np.ndarray:
    """Share that a count r keeps, for r from 0 to ``DISCOUNTED`` + 1; ``by_count[r]`` n-grams occur r times.

    Small or odd corpora can make the Good-Turing estimate useless; absolute
    discounting then takes its place for that count.
    """
    n = by_count.astype(float)
    kept = np.ones(DISCOUNTED + 2)
    beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 0.0
    plain = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    for r in range(1, DISCOUNTED + 1):
        estimate = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond < 1 else 0.0
        kept[r] = estimate if 0 < estimate < 1 else 1 - min(plain, 0.9) / r
    return kept


@dataclass
class WordLevel:
    """Probabilities of words by training count."""

    total: int           # training tokens
    distinct: int
    kept: np.ndarray     # discounts
    known: float         # what discounted words sum to

    @property
    def unknown(self) -> float:
        """Probability of the unknown word; never 0, even if nothing was discounted."""
        return max(1 - self.known, 1 / (self.total + self.distinct + 1)) if self.total else 1.0

    def probability(self, counts: np.ndarray) -> np.ndarray:
        if not self.total:
            return np.ones(len(counts))
        share = self.kept[np.minimum(counts, DISCOUNTED + 1)] * counts / self.total
        return np.where(counts > 0, share * (1 - self.unknown) / self.known, self.unknown)


def context_level(counts: np.ndarray, seen: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For contexts: the factor of their discounted shares, and the backoff weight.

    ``counts`` are the contexts' training counts, ``seen`` the sum of the
    discounted shares of the words that follow, ``lower`` the sum of those
    words' probabilities one level below. An unseen context leaves all to that level.
    """
    free = np.where(counts > 0, np.maximum(1 - seen, 1 / (counts + 1)), 1.0)
    factor = np.where(counts > 0, (1 - free) / np.maximum(seen, 1e-300), 0.0)
    return factor, free / np.where(counts > 0, np.maximum(1 - lower, 1e-15), 1.0)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place of each, and every key's number; np.unique's stable sort takes far longer."""
    order = np.argsort(keys).astype(np.int32)
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(keys), dtype=np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], order[new], number


@dataclass
class Trigrams:
    """A batch's distinct trigrams, with the numbers of the bigrams that begin and end them."""

    keys: np.ndarray
    place: np.ndarray    # of the tokens that end a trigram
    which: np.ndarray    # trigram of each such token
    context: np.ndarray
    ending: np.ndarray
    counts: np.ndarray   # in the batch's training documents


class Batch:
    """Tokenised documents: distinct words, word numbers in order, and each document's length."""

    def __init__(self, vocabulary: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, training: np.ndarray, ids: np.ndarray):
        self.vocabulary, self.tokens, self.sizes, self.training, self.ids = vocabulary, tokens, sizes, training, ids
        # A document's first word follows an end.
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[np.cumsum(sizes) - sizes] = np.searchsorted(vocabulary, END)
        self.before = before
        pairs = mix(vocabulary[before] * STRIDE + vocabulary[tokens])
        self.bigrams, self.first, self.bigram = distinct(pairs)
        self.counted = np.repeat(training, sizes)

    @cached_property
    def trigrams(self) -> Trigrams:
        # A document's first word has only its start before it.
        place = np.ones(len(self.tokens), dtype=bool)
        place[np.cumsum(self.sizes) - self.sizes] = False
        place = np.flatnonzero(place).astype(np.int32)
        keys = mix(self.bigrams[self.bigram[place - 1]] * STRIDE + self.vocabulary[self.tokens[place]])
        keys, first, which = distinct(keys)
        counts = np.bincount(which[self.counted[place]], minlength=len(keys)).astype(np.uint32)
        return Trigrams(keys, place, which, self.bigram[place[first] - 1], self.bigram[place[first]], counts)

    @staticmethod
    def of(column: pa.Array, training: np.ndarray, ids: np.ndarray) -> Batch:
        hashes, sizes = [], []
        for _, _, data, bounds in slices(column):
            starts, ends, by_doc = words(data, bounds)
            n = np.diff(by_doc) + 1
            out = np.full(int(n.sum()), END)
            out[np.arange(len(starts)) + np.repeat(np.arange(len(n)), n - 1)] = word_hashes(data, starts, ends)
            hashes.append(out)
            sizes.append(n)
        vocabulary, _, tokens = distinct(np.concatenate(hashes))
        return Batch(vocabulary, tokens, np.concatenate(sizes), training, ids)

    def save(self) -> bytes:
        parts = {name: getattr(self, name) for name in ("vocabulary", "tokens", "sizes", "training", "ids")}
        return pickle.dumps({name: (packed(values), values.dtype.str) for name, values in parts.items()})

    @staticmethod
    def load(data: bytes) -> Batch:
        return Batch(**{name: unpacked([values], dtype) for name, (values, dtype) in pickle.loads(data).items()})


def packed(values: np.ndarray) -> bytes:
    """Numbers by byte place, so that the places that hardly vary take no room."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(places.tobytes(), "zstd", asbytes=True)


def unpacked(rows: list[bytes], dtype) -> np.ndarray:
    """The numbers of all rows, one after the other."""
    width, out = np.dtype(dtype).itemsize, [np.zeros(0, dtype)]
    for row in rows:
        n = int.from_bytes(row[:8], "little")
        places = np.frombuffer(pa.decompress(row[8:], n * width, "zstd", asbytes=True), np.uint8).reshape(width, n)
        out.append(np.ascontiguousarray(places.T).view(dtype)[:, 0])
    return np.concatenate(out)


def units(values: np.ndarray) -> np.ndarray:
    return np.rint(values * UNIT).astype(np.int64)


def request(kind: str, part: int, batch: str, keys=None, first=None, second=None, stats=None) -> pa.RecordBatch:
    return pa.record_batch({
        "kind": [kind], "part": [part], "batch": [batch], "keys": pa.array([keys], pa.binary()), "first": pa.array([first], pa.binary()),
        "second": pa.array([second], pa.binary()), "stats": pa.array([stats], pa.list_(pa.int64()))})


def ask(kind: str, batch: str, keys: np.ndarray, values: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Requests for sorted keys: one row for each partition that has some. ``parts`` is a power of two."""
    owner = (keys >> np.uint64(40)).astype(np.int64) * parts >> 24
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
        steps = np.diff(keys[a:b], prepend=np.uint64(0))
        yield request(kind, int(owner[a]), batch, packed(steps), *[packed(v[a:b]) for v in values])


def count_stats(totals: np.ndarray) -> list[int]:
    """Distinct n-grams by count, all greater counts as one; those of the first such count, which Good-Turing needs; tokens."""
    by_count = np.bincount(np.minimum(totals[totals > 0], DISCOUNTED + 1), minlength=DISCOUNTED + 2)
    return [*by_count.tolist(), int((totals == DISCOUNTED + 1).sum()), int(totals.sum())]


def answer_requests(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals over all batches for one kind and partition of keys, to each batch in the order of its keys."""
    kind = rows["kind"].iloc[0]
    out = rows[["kind", "part", "batch"]].assign(answer=None, stats=None)
    if kind == "alone":
        out = out.head(1)
        out["stats"] = [np.sum(rows["stats"].tolist(), axis=0).tolist()]
        return out
    asked = [np.cumsum(unpacked([k], np.uint64), dtype=np.uint64) for k in rows["keys"]]
    at = np.cumsum([0, *map(len, asked)])
    keys, where = np.unique(np.concatenate(asked), return_inverse=True)
    if kind.startswith("after"):
        sums = [np.bincount(where, weights=unpacked(rows[c], np.int64), minlength=len(keys)).astype(np.int64)[where] for c in ("first", "second")]
        out["answer"] = [packed(np.concatenate([x[a:b] for x in sums])) for a, b in zip(at[:-1], at[1:])]
        return out
    counts = unpacked(rows["first"], np.uint32)
    totals = np.bincount(where, weights=counts, minlength=len(keys)).astype(np.int64)
    # One batch that has the key in training owns it: it adds the key to its context's sums.
    held = np.flatnonzero(counts)
    owns = np.zeros(len(counts), dtype=np.int64)
    owns[held[np.unique(where[held], return_index=True)[1]]] = 1
    shared = np.bincount(where, minlength=len(keys)) > 1
    answer = totals[where] * 4 + shared[where] * 2 + owns
    out["answer"] = [packed(answer[a:b]) for a, b in zip(at[:-1], at[1:])]
    out["stats"] = [count_stats(totals)] + [None] * (len(rows) - 1)
    return out


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every document's whole text under a model of the training documents.

    ``docs`` has ``doc_id`` and ``text``; ``training`` is a condition on
    ``doc_id``. Tokens are the words, A-Z in lower case, and one end; a NULL
    or blank text is an end alone. Returns one row per document row:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with add-one smoothing) and
    ``score``. Without training documents every token is the unknown word.
    """
    spark = docs.sparkSession
    folder = shared_scratch(spark, "word-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(0, (size // PARTITION_BYTES)).bit_length()

    def request_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        files.create_dir(f"{root}/batches")
        task, number = TaskContext.get(), 0

        def done(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            table = pa.Table.from_batches(rows).combine_chunks()
            text = pa.concat_arrays(table["text"].cast(pa.large_string()).chunks)
            batch = Batch.of(text, table["training"].to_numpy(), table["doc_id"].fill_null(NO_ID).to_numpy())
            # The name tells the content, so a repeated task replaces a file by its equal.
            name = f"batches/{task.partitionId():06d}-{number:04d}"
            number += 1
            draft = f"{root}/{name}.{task.taskAttemptId()}"
            with files.open_output_stream(draft) as out:
                out.write(batch.save())
            files.move(draft, f"{root}/{name}")
            counts = np.bincount(batch.tokens[batch.counted], minlength=len(batch.vocabulary)).astype(np.uint32)
            pairs = np.bincount(batch.bigram[batch.counted], minlength=len(batch.bigrams)).astype(np.uint32)
            for kind, keys, values in (("word", batch.vocabulary, counts), ("bigram", batch.bigrams, pairs)):
                yield from ask(kind, name, keys, [values], parts)

        held, held_bytes = [], 0
        for rows in batches:
            # Cut by bytes, as Arrow batches are cut by rows.
            for first, end, data, _ in slices(rows["text"], BATCH_BYTES):
                if held and held_bytes + len(data) > BATCH_BYTES:
                    yield from done(held)
                    held, held_bytes = [], 0
                held.append(rows.slice(first, end - first))
                held_bytes += len(data)
        if held:
            yield from done(held)

    def answered(requests: DataFrame, name: str) -> DataFrame:
        with short_lived_shuffles(spark):
            requests.groupBy("kind", "part").applyInPandas(answer_requests, ANSWER).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def stats_of(answers: DataFrame) -> dict[str, np.ndarray]:
        """Sums of :func:`count_stats` by kind."""
        sums = [F.sum(F.col("stats")[i]) for i in range(DISCOUNTED + 4)]
        return {r[0]: np.array(r[1:], dtype=np.int64) for r in answers.where("stats IS NOT NULL").groupBy("kind").agg(*sums).collect()}

    def kept(found: np.ndarray) -> np.ndarray:
        return discounts(np.append(found[:DISCOUNTED + 1], found[DISCOUNTED + 2]))

    none = np.zeros(DISCOUNTED + 4, np.int64)
    prepared = docs.select(F.col("doc_id").cast("long"), known_text("text").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = answered(prepared.mapInArrow(request_counts, REQUEST), "counts")
    stats = stats_of(counts)
    word_stats = stats.get("word", none)
    total, distinct = int(word_stats[-1]), int(word_stats[1:DISCOUNTED + 2].sum())
    word_kept, pair_kept = kept(word_stats), kept(stats.get("bigram", none))
    freed = sum((1 - word_kept[r]) * r * word_stats[r] for r in range(1, DISCOUNTED + 1))
    level = WordLevel(total, distinct, word_kept, 1 - freed / total if total else 1.0)

    def open_batch(files, root: str, name: str) -> Batch:
        with files.open_input_file(f"{root}/{name}") as data:
            return Batch.load(data.read())

    def answers(rows: list[dict], kind: str) -> list[bytes]:
        return [r["answer"] for r in sorted(rows, key=lambda r: r["part"]) if r["kind"] == kind]

    def sums(rows: list[dict], kind: str) -> tuple[np.ndarray, np.ndarray]:
        both = [np.split(unpacked([a], np.int64) / UNIT, 2) for a in answers(rows, kind)]
        return tuple(np.concatenate([np.zeros(0), *(x[i] for x in both)]) for i in (0, 1))

    def by_batch(rows: DataFrame, work: Callable[[Batch, str, list[dict]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, root = storage(folder)
            for rows in batches:
                for name, found in zip(rows["batch"], rows["found"]):
                    yield from work(open_batch(files, root, name.as_py()), name.as_py(), found.as_py())

        return rows.where("answer IS NOT NULL").groupBy("batch").agg(F.collect_list(F.struct("kind", "part", "answer")).alias("found")) \
            .mapInArrow(run, schema)

    def shares(batch: Batch, found: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counts of the batch's words, answers on its bigrams, their counts and discounted shares."""
        word, answer = unpacked(answers(found, "word"), np.int64) >> 2, unpacked(answers(found, "bigram"), np.int64)
        pair = answer >> 2
        return word, answer, pair, pair_kept[np.minimum(pair, DISCOUNTED + 1)] * pair / np.maximum(word[batch.before[batch.first]], 1)

    def asked_trigrams(batch: Batch, answer: np.ndarray) -> np.ndarray:
        """Which trigrams other batches can have: those whose bigrams both are elsewhere too."""
        shared = (answer & 2) > 0
        return shared[batch.trigrams.context] & shared[batch.trigrams.ending]

    def request_trigrams(batch: Batch, name: str, found: list[dict]) -> Iterator[pa.RecordBatch]:
        word, answer, _, share = shares(batch, found)
        context, follower, owned = batch.before[batch.first], batch.tokens[batch.first], (answer & 1) > 0
        n = len(batch.vocabulary)
        used = np.flatnonzero((np.bincount(context, minlength=n) > 0) & (word > 0))
        seen = np.bincount(context[owned], weights=share[owned], minlength=n)[used]
        lower = np.bincount(context[owned], weights=level.probability(word[follower])[owned], minlength=n)[used]
        yield from ask("after word", name, batch.vocabulary[used], [units(seen), units(lower)], parts)
        asked, triples = asked_trigrams(batch, answer), batch.trigrams
        yield from ask("trigram", name, triples.keys[asked], [triples.counts[asked]], parts)
        yield request("alone", int(batch.vocabulary[0] % np.uint64(parts)), name, stats=count_stats(triples.counts[~asked].astype(np.int64)))

    trigrams = answered(by_batch(counts, request_trigrams, REQUEST), "trigrams")
    stats = stats_of(trigrams)
    triple_kept = kept(stats.get("trigram", none) + stats.get("alone", none))

    def chances(batch: Batch, found: list[dict]) -> tuple[np.ndarray, ...]:
        """For the batch's words their counts; for bigrams their probabilities and counts; for trigrams their counts and
        discounted shares; for two-word contexts what this batch adds to their sums, and which of them others add to."""
        word, answer, pair, share = shares(batch, found)
        used = (np.bincount(batch.before, minlength=len(word)) > 0) & (word > 0)
        seen, lower = np.zeros(len(word)), np.zeros(len(word))
        seen[used], lower[used] = sums(found, "after word")
        factor, backoff = context_level(word, seen, lower)
        context, follower = batch.before[batch.first], batch.tokens[batch.first]
        chance = np.where(pair > 0, factor[context] * share, backoff[context] * level.probability(word[follower]))

        triples, asked = batch.trigrams, asked_trigrams(batch, answer)
        triple, owned = triples.counts.astype(np.int64), triples.counts > 0
        told = unpacked(answers(found, "trigram"), np.int64)
        triple[asked], owned[asked] = told >> 2, (told & 1) > 0
        share = triple_kept[np.minimum(triple, DISCOUNTED + 1)] * triple / np.maximum(pair[triples.context], 1)
        seen = np.bincount(triples.context[owned], weights=share[owned], minlength=len(pair))
        lower = np.bincount(triples.context[owned], weights=chance[triples.ending[owned]], minlength=len(pair))
        elsewhere = (np.bincount(triples.context, minlength=len(pair)) > 0) & (pair > 0) & ((answer & 2) > 0)
        return word, chance, pair, triple, share, seen, lower, elsewhere

    def request_contexts(batch: Batch, name: str, found: list[dict]) -> Iterator[pa.RecordBatch]:
        *_, seen, lower, elsewhere = chances(batch, found)
        yield from ask("after bigram", name, batch.bigrams[elsewhere], [units(seen[elsewhere]), units(lower[elsewhere])], parts)

    def score(batch: Batch, name: str, found: list[dict]) -> Iterator[pa.RecordBatch]:
        word, chance, pair, triple, share, seen, lower, elsewhere = chances(batch, found)
        seen[elsewhere], lower[elsewhere] = sums(found, "after bigram")
        factor, backoff = context_level(pair, seen, lower)
        triples = batch.trigrams
        longest = np.where(triple > 0, factor[triples.context] * share, backoff[triples.context] * chance[triples.ending])
        by_token = np.log10(chance)[batch.bigram]
        by_token[triples.place] = np.log10(longest)[triples.which]
        at = np.cumsum(batch.sizes) - batch.sizes
        base = np.log10((word + 1) / (total + distinct + 1))
        yield pa.record_batch({
            "doc_id": pa.array(batch.ids, pa.int64(), mask=batch.ids == NO_ID), "n_tokens": pa.array(batch.sizes, pa.int64()),
            "n_known": pa.array(np.add.reduceat((word > 0)[batch.tokens].astype(np.int64), at), pa.int64()),
            "base_score": np.add.reduceat(base[batch.tokens], at),
            "score": np.add.reduceat(by_token, at)})

    found = counts.unionByName(trigrams)
    contexts = answered(by_batch(found, request_contexts, REQUEST), "contexts")
    scored = by_batch(found.unionByName(contexts), score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all ``documents`` under a model of those outside the held-out seventh."""
    out = held_out(F.col("doc_id"), 7, 2)
    return score_texts(read_table(spark, base, "documents"), ~out).withColumn("held_out", out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
