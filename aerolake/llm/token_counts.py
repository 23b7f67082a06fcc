"""Token counts of documents, remembered by content.

Counting tokens is slow and corpora repeat texts, within one load and from
load to load. So counts are kept in a table keyed by a digest of the text and
the tokenizer's own digest. A load joins its digests to that table, encodes
each distinct unknown text once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import known_text
from aerolake.session import shared_scratch
from aerolake.sources.tables import read_table


class ChunkCounter:
    """Exact token counts of texts, encoding each distinct chunk between spaces once per task.

    Tokenizers that drop white space never let a token reach over a space, so
    a text's count is the sum of its chunks' counts. Other tokenizers get
    whole texts.
    """

    def __init__(self, tokenizer_json: str, max_chunks: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        cutter = spec.get("pre_tokenizer") or {}
        first = (cutter.get("pretokenizers") or [cutter])[0]
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self.by_chunk = first.get("type") == "Split" and first.get("behavior") == "Removed" \
            and not any(" " in t for t in special)
        self.max_chunks = max_chunks
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if not self.by_chunk:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        chunks = text.split(" ")
        if new := list(set(chunks).difference(self.known)):
            if len(self.known) > self.max_chunks:
                self.known.clear()
                new = list(set(chunks))
            encoded = self.tokenizer.encode_batch(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
        return sum(map(self.known.__getitem__, chunks))


def single_spaces(text: Column) -> Column:
    """Runs of spaces, tabs and line ends as one space: the same tokens for tokenizers that drop white space."""
    return F.regexp_replace(text, r"[ \t\r\n]+", " ")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, *, limit: int = 2048,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Count the tokens of every document's whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``cache``
    is a folder on shared storage that holds the counts found so far; it is
    created when missing and only ever appended to, so a failed or repeated
    load does no harm. ``normalise`` may merge texts that are sure to have
    equal tokens.

    Returns one row per document row: ``doc_id``, ``n_bytes`` of the UTF-8
    text, ``n_tokens``, and ``over_limit`` (more than ``limit`` tokens). A
    NULL text counts as the empty text. Repeated rows and NULL ids are kept.
    """
    spark = docs.sparkSession
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(spec.encode()).hexdigest()
    spark.createDataFrame([], "digest binary, n_tokens long, tokenizer string") \
        .write.mode("append").partitionBy("tokenizer").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.schema("digest binary, n_tokens long, tokenizer string").parquet(cache)
        return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = ChunkCounter(spec)
        for batch in batches:
            counts = [count(text.as_py()) for text in batch["text"]]
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())})

    text = normalise(known_text("text"))
    digest = F.unhex(F.sha2(text, 256))
    # Copies meet before the shuffle: each task sends a text once however often it holds it.
    distinct = docs.select(digest.alias("digest"), text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    distinct.join(known(), "digest", "left_anti") \
        .mapInArrow(encode, "digest binary, n_tokens long") \
        .withColumn("tokenizer", F.lit(version)) \
        .write.mode("append").partitionBy("tokenizer").parquet(cache)

    keyed = docs.select("doc_id", F.octet_length(known_text("text")).cast("long").alias("n_bytes"), digest.alias("digest"))
    return keyed.join(known(), "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` by the lower-case word tokenizer, with a new table of counts.

    A load that repeats should call :func:`count_tokens` with a lasting folder.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, base, "documents"), f"{folder}/word_bpe_49k.json",
                        shared_scratch(spark, "token-counts"), normalise=single_spaces)
