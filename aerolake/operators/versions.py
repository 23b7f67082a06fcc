"""Record versions: latest version per flight, merges, and dense surrogate keys.

The latest version of a flight is the first row of its key in order of
``received_at`` (then the other columns, for a fixed tie rule). Spark
limits each task to that first row per key before the shuffle, so a flight
key with very many versions never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.schemas import FLIGHT_IDENTITY
from aerolake.session import checkpoint_dir


# Target rows per (year, month, key bucket) partition of a latest-version
# table, and the most buckets a month is split into.
ROWS_PER_BUCKET = 2_000_000
MAX_KEY_BUCKETS = 256


def bucket_count(rows: int, months: int) -> int:
    """Key buckets per month so that a partition holds about ROWS_PER_BUCKET rows."""
    per_month = rows / max(months, 1)
    return int(min(MAX_KEY_BUCKETS, max(1, -(-per_month // ROWS_PER_BUCKET))))


def key_bucket(buckets: int, keys: list[str] = FLIGHT_IDENTITY):
    """Stable hash bucket (0 .. buckets-1) of a flight key."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def latest_versions(df: DataFrame, keys: list[str] = FLIGHT_IDENTITY,
                    order_col: str = "received_at") -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    Exact repeats collapse to one row. Between different rows with the same
    key and ``order_col`` the largest by the remaining columns wins, so the
    result does not depend on input order or partitioning. Keys compare
    exactly as stored (case and blanks count; NULL keys form their own group).

    A first-row-per-key window: Spark keeps only each task's first row per
    key before the shuffle (WindowGroupLimit), so a key with very many
    versions or copies sends at most one row per task.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    order = [F.desc_nulls_last(order_col), *[F.desc_nulls_last(c) for c in others]]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_version", first).where(F.col("_version") == 1).drop("_version")


def merge_latest(target: DataFrame, updates: DataFrame, keys: list[str] = FLIGHT_IDENTITY,
                 order_col: str = "received_at") -> DataFrame:
    """Upsert ``updates`` into ``target`` by key; a later ``order_col`` replaces.

    Keys new to the target are inserted. When an incoming row ties the
    target's ``order_col`` the same tie rule as :func:`latest_versions`
    applies, so merging the same updates again changes nothing.
    """
    return latest_versions(target.unionByName(updates), keys, order_col)


def version_history(df: DataFrame, keys: list[str] = FLIGHT_IDENTITY, order_col: str = "received_at") -> DataFrame:
    """Every version of each key with the time it was valid: ``version``, ``valid_from``, ``valid_to``, ``is_current``.

    A record opens a version if it differs from the record before it in any
    column but ``order_col``, so a version may return after another one.
    Exact repeats collapse in each task before the shuffle, so a record that
    was delivered very often costs one row. ``valid_to`` is NULL for the last
    version. The other columns are those of the opening record.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    along = Window.partitionBy(*keys).orderBy(order_col, *others)
    state = F.struct(*others) if others else F.lit(1)
    opening = df.distinct().withColumn("_before", F.lag(state).over(along)).withColumn("_first", F.row_number().over(along) == 1) \
        .where(F.col("_first") | ~state.eqNullSafe(F.col("_before"))).drop("_before", "_first")
    return opening.select(
        *keys, F.row_number().over(along).alias("version"), F.col(order_col).alias("valid_from"),
        F.lead(order_col).over(along).alias("valid_to"), (F.lead(F.lit(True)).over(along).isNull()).alias("is_current"), *others)


def with_dense_id(df: DataFrame, id_col: str = "flight_id", *, stable_input: bool = False) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n, each value used once.

    Rows are numbered within their input partition by
    ``monotonically_increasing_id`` (whose upper bits are the partition
    index), and every partition is shifted by the row count of the partitions
    before it. The offsets table has one row per partition, a size known in
    advance, so it is broadcast; the rows themselves are never shuffled or
    sorted.

    Counting and numbering read the input twice, so both must see the same
    rows in the same order. A file scan does (``stable_input=True``); any
    other input is first checkpointed to shared storage, since rows fetched
    from a shuffle may arrive in a different order when recomputed.
    """
    tagged = df.select(
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
        *df.columns,
    )
    if not stable_input:
        checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    n_parts = df.rdd.getNumPartitions()
    joined = tagged.join(F.broadcast(offsets) if n_parts <= 1_000_000 else offsets, "_pid")
    return joined.select(
        (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint").alias(id_col),
        *df.columns,
    )
