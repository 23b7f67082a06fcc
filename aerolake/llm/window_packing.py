"""Pack tokenised documents into fixed training windows with little padding.

A document's tokens fill whole windows first. What remains of it goes into a
partly filled window, chosen online by the sum-of-squares rule: of all fill
levels, take the one after which the squared counts of windows per level sum
to the least. That keeps the levels varied, so later remainders find a window
they complete exactly. At the end of a task the windows still open are poured
together, cutting documents where needed, so that one window per task is
padded at most.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# Part of a document: its id, the part's start, its token ids, the document's token count.
Piece = tuple[int | None, int, np.ndarray, int]


# How byte-level tokenizers cut a text before merging bytes.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_encoder(tokenizer_json: str):
    """A fast encoder with the vocabulary of a byte-level tokenizer file; its special tokens count in texts."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError("packing needs a byte-level tokenizer without a normalizer")
    special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    # The file writes each byte as a character: printable Latin-1 as itself, the rest from code point 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of whole texts, by the fast encoder wherever it can."""

    def __init__(self, tokenizer_json: str):
        self.spec, self.fast, self.slow = tokenizer_json, byte_encoder(tokenizer_json), None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The fast one gives up on white space that runs on for about a million characters.
            if not self.slow:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_str(self.spec)
                self.slow.no_truncation()
                self.slow.no_padding()
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


class OpenWindows:
    """Partly filled windows by fill level, and the rule that picks one."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window if that fills it."""
        size = len(piece[2])
        room = self.capacity - size
        # How the sum of squares changes when a window goes from each level to that level plus size.
        change = 2 * (self.counts[size:] - self.counts[:room + 1]) + 2
        change[room] -= 1  # a full window is no longer counted
        change[self.counts[:room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[size] + 1  # a new window leaves no level
        level = int(np.argmin(change))
        window = self.windows[level].pop() if level else []
        self.counts[level] -= 1 if level else 0
        window.append(piece)
        if level == room:
            return window
        self.windows[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def pour(self) -> Iterator[list[Piece]]:
        """The open windows' pieces, recut into full windows and a last one that may be short."""
        window, filled = [], 0
        for doc, start, ids, total in (p for level in self.windows for w in level for p in w):
            while len(ids):
                part = ids[:self.capacity - filled]
                window.append((doc, start, part, total))
                filled += len(part)
                start, ids = start + len(part), ids[len(part):]
                if filled == self.capacity:
                    yield window
                    window, filled = [], 0
        if window:
            yield window


def pack_documents(docs: DataFrame, tokenizer_file: str, *, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise whole documents and place every token in exactly one window.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each
    document is its token ids without special tokens, then ``end_id``; a NULL
    or empty text is ``end_id`` alone. Every row is a document of its own, so
    repeated rows are packed as often as they occur. No rows give no windows.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id``, and ``offset`` in that sequence, without gaps from 0.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    names = [c.split()[0] for c in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, still_open = TextEncoder(spec), OpenWindows(window)
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces: list[Piece]) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, next_id, offset))
                offset += len(ids)
            next_id += 1

        def written() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names)
            rows.clear()
            return out

        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"]):
                doc = key.as_py()
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    close([(doc, start, ids[start:start + window], len(ids))])
                if whole < len(ids):
                    # A copy, so that an open window doesn't keep the whole document in memory.
                    if full := still_open.place((doc, whole, ids[whole:].copy(), len(ids))):
                        close(full)
                if len(rows) >= 4096:
                    yield written()
        for pieces in still_open.pour():
            close(pieces)
        if rows:
            yield written()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` in windows of 1024 byte-level tokens, each piece with a checksum of its ids."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, base, "documents"), f"{folder}/byte_bpe_50k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
