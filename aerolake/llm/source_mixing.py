"""Mix sources to target weights along a training curriculum.

Each source has a weight schedule over training time. Its integral is the
source's cumulative demand for words, and the inverse of that integral says
at which training position each word of the source is due. Documents are
drawn in a fixed random order, repeated or left out as the targets ask, and
sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.text import known_text
from aerolake.sources.tables import read_table

# Hash ranges per source, whose running totals are kept apart from the documents'.
RANGES = 1024


def word_count(text: Column) -> Column:
    """Number of words, where space and the control characters 9 to 13 part words."""
    return F.regexp_count(known_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Column, most_repeats: float = 3.0) -> DataFrame:
    """Share the total size among sources by weight, none above ``most_repeats`` times its own size.

    ``sizes`` has ``source`` and ``source_size``. What a capped source can't
    take goes to the others by weight. The water level L at which the sum of
    min(L * weight, cap) meets the total is found by sorting sources by
    cap / weight: those up to some place are capped, the rest share.
    """
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy(F.lit(1))
    level = (F.col("total") - F.col("capped")) / F.col("free_weight")
    return (
        sizes.withColumn("weight", weights).withColumn("cap", F.col("source_size") * most_repeats)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(all_rows))
        .withColumn("capped", F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("free_weight", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        # The first source, in this order, that the level doesn't fill ends the capped ones.
        .withColumn("level", F.max(F.when(level <= F.col("fill"), level)).over(all_rows))
        .select("source", "source_size", "weight",
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def training_position(share: Column, early: Column) -> Column:
    """Training time, 0 to 1, by which a source has given ``share`` of its words.

    The source's weight moves in a straight line from ``early`` to
    ``2 - early`` times its mean, so its demand up to t is
    ``early * t + (1 - early) * t * t``; this is the inverse.
    """
    bend = 1 - early
    root = F.sqrt(F.greatest(early * early + 4 * bend * share, F.lit(0.0)))
    # Written without dividing by the bend, which is 0 for a constant weight.
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (early + root))


def cyclic_weight() -> Column:
    """Weights 1, 2, 3, repeating, over sources by code point, the NULL source last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return ((order - 1) % 3 + 1).cast("double")


def mix_sources(docs: DataFrame, *, most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """How often each document is taken, and when.

    ``docs`` has ``doc_id``, ``source`` and ``size``; further columns pass
    through, those named like a result column are replaced. Returns every row
    with ``source_size``, ``target``, ``repeats`` (0 to ``most_repeats``) and
    ``positions``, the training times of its copies. Documents without words
    and sources without words are never taken.

    Documents stand in an order fixed by a hash of their id. A source's
    target is a number of whole passes over them and a part of one more. Each
    document's place is the running total up to it, found from totals of hash
    ranges, so no task needs a whole source.
    """
    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    placed = docs.withColumn("_draw", draw).withColumn("_range", F.pmod("_draw", F.lit(RANGES)))
    ranges = placed.groupBy("source", "_range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("r_source"), F.col("_range").alias("r_range"),
                           F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("_before"))
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), cyclic_weight(), most_repeats)
    targets = targets.select(F.col("source").alias("t_source"), "source_size", "target",
                             # Rare sources come early, plentiful ones late, as their weight is high or low.
                             F.when(F.col("weight") == 1, 0.5).when(F.col("weight") == 2, 1.0).otherwise(1.5).alias("_early"))
    inner = Window.partitionBy("source", "_range").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in docs.columns if c not in ("source_size", "target", "repeats", "positions")]
    rows = (
        placed.select(*kept, "_draw", "_range")
        .withColumn("_within", F.sum("size").over(inner) - F.col("size"))
        .join(ranges, F.col("source").eqNullSafe(F.col("r_source")) & (F.col("_range") == F.col("r_range")))
        .join(targets, F.col("source").eqNullSafe(F.col("t_source")))
        .withColumn("_start", F.col("_before") + F.col("_within"))
    )
    # Copy k of a document begins k passes and its own start into the source's words.
    middle = F.col("_start") + F.col("size") / 2
    copies = F.when((F.col("size") > 0) & (F.col("target") > middle),
                    F.least(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(most_repeats))).otherwise(0)
    rows = rows.withColumn("repeats", copies.cast("int"))

    def share(k: Column) -> Column:
        return (k * F.col("source_size") + F.col("_start")) / F.col("target")

    return rows.withColumn("positions", F.transform(
        F.when(F.col("repeats") > 0, F.sequence(F.lit(0), F.col("repeats") - 1)).otherwise(F.array().cast("array<int>")),
        lambda k: training_position(share(k), F.col("_early")))
    ).select(*kept, "source_size", "target", "repeats", "positions")


def by_position(mixed: DataFrame) -> DataFrame:
    """One row per taken copy, sorted over the whole table by training position."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Size, target and taken words of all ``documents``, in the order in which training first meets them."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs).withColumn("first_position", F.get("positions", F.lit(0)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                        "first_position").orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
