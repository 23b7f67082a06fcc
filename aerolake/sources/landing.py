"""Landed flight CSV deliveries: reading, auditing and parsing.

A landing area holds one folder per delivery, Hive style:
``<root>/landed_at=<UTC time>/file_name=<name>/<file>.csv``. A file that is
delivered twice lands in two folders with different times.

Reading rebuilds, per physical line, the delivery (``file_name``,
``landed_at``) and the 1-based ``line_no``. Line numbers come from the
scan order: a file split is read by one task in order, so the position of a
line is the number of lines in the earlier splits of its file plus its
place within its split. Only a count per split is aggregated and
windowed — a table as small as the file listing — and no line is sorted or
moved to compute it.

Auditing and parsing then work on columns of split fields: the header of
each delivery is joined to its lines and every field is bound to its
column by header name, case-insensitively, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import broadcast_if_small
from aerolake.schemas import FLIGHT_COLUMNS, FLIGHT_KEY_COLUMNS, FLIGHT_NAMES, INTEGER_COLUMNS

DELIVERY = ["file_name", "landed_at"]
LANDED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Text tokens that mean a missing value.
MISSING_TOKENS = ["", "NA", "NaN"]

# Inclusive ranges of the narrow integer types.
INTEGER_RANGES = {"smallint": (-32768, 32767), "tinyint": (-128, 127)}

# Key text columns that must not be empty.
TEXT_KEYS = ["airline", "origin_airport", "destination_airport"]


def format_landed_at(ts: Column) -> Column:
    """A landing time rendered as UTC wall-clock text, for its folder name."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc, LANDED_AT_FORMAT)


def parse_landed_at(text: Column) -> Column:
    """The landing time in a folder name, read as UTC whatever the session time zone."""
    wall = F.to_timestamp_ntz(text, F.lit(LANDED_AT_FORMAT))
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


class Landing:
    """The numbered lines of a landing area and the header of each delivery.

    ``lines``: (file_name, landed_at, line_no, line), one row per physical
    line. ``headers``: one row per delivery with its lower-cased header
    fields and whether they are the 31 flight column names.
    """

    def __init__(self, lines: DataFrame, headers: DataFrame):
        self.lines = lines
        self.headers = headers


def last_delivery_within(spark: SparkSession, root: str, size: int) -> tuple[Row | None, bool]:
    """The delivery in which the first ``size`` bytes under ``root`` end, and whether it is the last of all.

    Deliveries count in order of file name and landing time. Files are listed, not opened.
    """
    before = Window.orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    listed = (
        spark.read.schema("path string, modificationTime timestamp, length long, content binary, landed_at string, file_name string")
        .format("binaryFile").option("basePath", root).load(root)
        .groupBy(*DELIVERY).agg(F.sum("length").alias("size"))
        .select(F.struct(*DELIVERY).alias("delivery"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    )
    found = listed.agg(F.max(F.when(F.col("start") < size, F.col("delivery"))).alias("reached"), F.max("delivery").alias("end")).first()
    return found["reached"], found["reached"] == found["end"]


def scan_landing(spark: SparkSession, root: str, last: Row | None = None) -> DataFrame:
    """Every line under ``root`` with its delivery and scan coordinates, up to the delivery ``last`` if given."""
    files = spark.read.schema("value string, landed_at string, file_name string").option("basePath", root).text(root)
    if last:
        name, landed = last
        files = files.where((F.col("file_name") < name) | ((F.col("file_name") == name) & (F.col("landed_at") <= landed)))
    return (
        files.select(
            "file_name",
            parse_landed_at(F.col("landed_at")).alias("landed_at"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("line"),
        )
    )


def landing_from_scan(raw: DataFrame) -> Landing:
    """Number the lines and find the headers in one aggregation over the splits.

    Per file split: its line count, its first scan id and its first line.
    Running counts over the splits of a file give each split's offset; the
    first line of a file's first split is its header. The split table is
    as small as the file listing, cached, and broadcast after a size check.
    """
    splits = raw.groupBy("_path", "_block", *DELIVERY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_mid").alias("_first"),
        F.min_by("line", "_mid").alias("_first_line"),
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", *DELIVERY, "_first", "_first_line",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    ).cache()
    lines = raw.join(
        broadcast_if_small(offsets.select("_path", "_block", "_first", "_offset")), ["_path", "_block"]
    ).select(
        *DELIVERY,
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
    firsts = offsets.where(F.col("_offset") == 0).select(*DELIVERY, F.col("_first_line").alias("line"))
    return Landing(lines, header_table(firsts))


def read_landing(spark: SparkSession, root: str, last: Row | None = None) -> Landing:
    """Numbered lines and delivery headers of the landing area at ``root``, up to the delivery ``last`` if given."""
    return landing_from_scan(scan_landing(spark, root, last))


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, landed_at, line_no, line) of every line under ``root``."""
    return read_landing(spark, root).lines


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, '^"(.*)"$', "$1")


def split_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``fields``: the line without a trailing CR, split on commas, unquoted."""
    fields = F.split(_strip_cr(F.col("line")), ",", -1)
    return lines.withColumn(
        "fields", F.when(F.contains("line", F.lit('"')), F.transform(fields, _unquote)).otherwise(fields)
    )


def header_table(first_lines: DataFrame) -> DataFrame:
    """One row per delivery: its header fields in lower case, where each flight column stands and whether they are valid.

    ``first_lines`` holds (file_name, landed_at, line) with the first line of
    every delivery. The header is valid when it holds exactly the 31 flight
    column names, case-insensitive, in any order. ``positions`` are 1-based,
    in the order of the flight columns; 0 stands for a column that is missing.
    """
    names = F.array(*[F.lit(n) for n in sorted(FLIGHT_NAMES)])
    lowered = F.transform(F.col("fields"), F.lower)
    return split_fields(first_lines).select(
        *DELIVERY,
        lowered.alias("header"),
        F.array(*[F.array_position(lowered, F.lit(n)).cast("int") for n in FLIGHT_NAMES]).alias("positions"),
        (F.array_sort(lowered) == names).alias("header_ok"),
    ).cache()


def _field(name: str) -> Column:
    """The raw text of column ``name`` on a bound line."""
    return F.col("texts")[FLIGHT_NAMES.index(name)]


# What counts as an integer: digits, with a sign or a zero fraction at most.
INTEGER_TEXT = r"^ *[+-]?[0-9]+([.]0*)? *$"


def _integer_ok(raw: Column, type_name: str) -> Column:
    """The text is an integer of the type's range (zero padding and ``.0`` allowed)."""
    lo, hi = INTEGER_RANGES[type_name]
    d = raw.try_cast("double")
    return raw.rlike(INTEGER_TEXT) & (d >= lo) & (d <= hi)


def bound_lines(landing: Landing) -> DataFrame:
    """Data lines split into ``fields``, and ``texts``: those of the 31 flight columns, found by their header positions.

    The header table has one row per delivery; it is broadcast after a size
    check, so lines are never shuffled to meet their header and one very
    large file cannot skew a join.
    """
    data = split_fields(landing.lines.where(F.col("line_no") > 1))
    texts = F.transform("positions", lambda p: F.when(p > 0, F.try_element_at(F.col("fields"), p)))
    return data.join(broadcast_if_small(landing.headers), DELIVERY, "left").withColumn("texts", texts)


def line_failures(bound: DataFrame) -> Column:
    """True when a data line fails: not 31 fields, a bad integer, or an empty key code."""
    bad = F.size("fields") != len(FLIGHT_NAMES)
    for name, dtype in FLIGHT_COLUMNS:
        if name in INTEGER_COLUMNS:
            bad = bad | ~F.coalesce(_integer_ok(_field(name), dtype.simpleString()), F.lit(False))
    for name in TEXT_KEYS:
        raw = _field(name)
        bad = bad | raw.isNull() | (raw == "")
    return bad


def delivery_stats(landing: Landing) -> DataFrame:
    """Per delivery, in one pass over the lines: data lines, failing lines,
    lines whose parsed key is missing (NA or NaN in a key), header validity
    and the audit verdict."""
    bound = bound_lines(landing)
    parsed = dict(zip(FLIGHT_NAMES, parsed_columns()))
    key_missing = F.lit(False)
    for c in FLIGHT_KEY_COLUMNS:
        key_missing = key_missing | parsed[c].isNull()
    per = bound.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.coalesce(line_failures(bound), F.lit(True))).alias("failed_lines"),
        F.count_if(key_missing).alias("missing_keys"),
    )
    return (
        landing.headers
        .join(per, DELIVERY, "left")
        .select(
            *DELIVERY,
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("failed_lines", F.lit(0)).cast("bigint").alias("failed_lines"),
            F.coalesce("missing_keys", F.lit(0)).cast("bigint").alias("missing_keys"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        )
        .withColumn(
            "passed",
            F.col("header_ok") & (F.col("data_lines") > 0) & (F.col("failed_lines") == 0),
        )
    )


AUDIT_COLUMNS = [*DELIVERY, "data_lines", "failed_lines", "header_ok", "passed"]


def audit_deliveries(landing: Landing) -> DataFrame:
    """Per delivery: data lines, failed lines, header validity and the verdict."""
    return delivery_stats(landing).select(*AUDIT_COLUMNS)


def _missing(raw: Column) -> Column:
    return raw.isNull() | raw.isin(MISSING_TOKENS)


def parsed_columns() -> list[Column]:
    """The 31 typed flight columns of a bound line."""
    out = []
    for name, dtype in FLIGHT_COLUMNS:
        raw = _field(name)
        if name in INTEGER_COLUMNS:
            value = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("double")).try_cast(dtype)
        elif dtype.simpleString() == "float":
            d = F.when(~_missing(raw), raw.try_cast("double"))
            value = F.when(~F.isnan(d), d).try_cast("float")
        else:
            value = F.when(~_missing(raw), raw)
        out.append(value.alias(name))
    return out


def parse_flights(landing: Landing, keep: list[str] = ()) -> DataFrame:
    """Every data line as a typed 31-column flight record (plus ``keep`` columns)."""
    return bound_lines(landing).select(*keep, *parsed_columns())


class DeliveryRejected(RuntimeError):
    """At least one delivery failed the ingest checks; nothing was written."""


# About what a flight's line takes; only sets how many files are tried first.
LINE_BYTES = 120


def head_rows(spark: SparkSession, root: str, n: int = 500_000) -> DataFrame:
    """The first ``n`` data lines of passing deliveries, ordered by file, landing, line.

    Reads as many deliveries, from the first on, as should hold ``n`` lines by
    their size, and four times as much for as long as too few lines pass. Later
    files are listed, but not opened. Positions come from the deliveries' line
    counts and their running total, not from sorting lines.
    """
    order = Window.orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    size = n * LINE_BYTES
    while True:
        last, complete = last_delivery_within(spark, root, size)
        landing = read_landing(spark, root, last)
        offsets = audit_deliveries(landing).where("passed").select(
            *DELIVERY, "data_lines", F.coalesce(F.sum("data_lines").over(order), F.lit(0)).alias("_offset")).cache()
        if complete or (offsets.agg(F.sum("data_lines")).first()[0] or 0) >= n:
            break
        offsets.unpersist()
        size *= 4
    bound = bound_lines(landing).join(broadcast_if_small(offsets.drop("data_lines").where(F.col("_offset") < n)), DELIVERY)
    pos = (F.col("_offset") + F.col("line_no") - 1).cast("bigint")
    return bound.select(pos.alias("row_position"), *parsed_columns()).where(F.col("row_position") <= n)
