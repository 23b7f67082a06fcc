"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts. So a stage can be repeated
alone, and no stage recomputes an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.near_duplicates import group_near_duplicates
from aerolake.llm.quality_rules import apply_quality_rules
from aerolake.llm.source_mixing import by_position, mix_sources, word_count
from aerolake.llm.toxicity import score_toxicity
from aerolake.llm.window_packing import pack_documents
from aerolake.session import shared_scratch
from aerolake.sources.tables import read_table


def under_private_names(docs: DataFrame, *shown: str) -> DataFrame:
    """``docs`` with all columns but the ``shown`` ones renamed, so that no operator takes them for its own."""
    return docs.toDF(*[c if c in shown else f"_input_{i}" for i, c in enumerate(docs.columns)])


def restored(rows: DataFrame, docs: DataFrame, *shown: str) -> DataFrame:
    """Undo :func:`under_private_names`: just the columns of ``docs``, in their order."""
    return rows.select(under_private_names(docs, *shown).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of all labels does not find toxic.

    Every row is judged by its text alone: NULL ids and repeated rows make no
    difference, and NULL and empty texts stay. Other columns pass through.
    """
    scored = score_toxicity(under_private_names(docs, "doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return restored(scored.where("toxicity < 0.3"), docs, "doc_id", "text")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet every quality rule; NULL and empty texts don't. Other columns pass through."""
    return restored(apply_quality_rules(under_private_names(docs, "text")).where("kept"), docs, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 0.8 of its five-word shingles.

    Rows are told apart by their place in the stored table, not by their id.
    So one of several equal rows stays, also if they share an id or have none.
    Texts without words are like nothing and all stay.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = group_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, threshold=0.8)
    return rows.join(groups.where("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken as often as their source's target asks, in training order.

    Their place in it is added as ``position``, replacing a column of
    that name. Texts without words are never taken; rows with a NULL source
    are a source of their own.
    """
    docs = docs.drop("position")
    own = under_private_names(docs, "doc_id", "text", "source")
    mixed = by_position(mix_sources(own.withColumn("size", word_count(F.col("text")))))
    return mixed.select(*own.columns, "position").toDF(*docs.columns, "position")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in windows of 1024, numbered along the training order."""
    # Files are read in any order, so the order they were written in is lost.
    return pack_documents(docs.orderBy("position", "doc_id"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = shared_scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
