"""Write delivery lines as landed CSV files in the layout the ingest reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.landing import format_landed_at


def write_landing(lines: DataFrame, root: str) -> str:
    """One file per (file_name, landed_at), lines in line_no order."""
    stamped = lines.select(
        format_landed_at(F.col("landed_at")).alias("landed_at"), "file_name", "line_no", "line"
    )
    (
        stamped.repartition(8, "landed_at", "file_name")
        .sortWithinPartitions("landed_at", "file_name", "line_no")
        .select("line", "landed_at", "file_name")
        .write.partitionBy("landed_at", "file_name")
        .text(root)
    )
    return root


def write_landing_from_table(spark: SparkSession, base: str, scratch: str) -> str:
    lines = spark.read.parquet(os.path.join(base, "flight_csv_lines.parquet"))
    return write_landing(lines, os.path.join(scratch, "landing"))
