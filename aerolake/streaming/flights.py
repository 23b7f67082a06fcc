"""Continuous jobs over flight records as they land.

Records are read with Structured Streaming from a folder of Parquet files
that grows as records land (files are taken in landing order). No
watermark is set: a record may land months after its flight and must still
count, so aggregation state is kept for every group. That state is bounded
by the calendar (days, months × carriers, landing days), not by the
records.

Every job writes through ``foreachBatch`` in a way that is safe to replay:
metric tables are rewritten whole from the complete aggregation result
(small by the bound above); the latest-version table is merged by flight
key, rewriting only the year/month partitions a batch touches. Progress
lives in the query's checkpoint, so a restart resumes after the last
committed batch without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.expressions import clean_floats
from aerolake.operators import analytics, silver
from aerolake.plans.lake import merge_into_table, typed_flights
from aerolake.schemas import FLIGHT_SCHEMA
from aerolake.session import lake_root
from aerolake.sources import catalog

RECORD_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])


def record_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Flight records landing under ``path``, NaN cleaned, oldest files first."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return clean_floats(reader.parquet(path))


def _run(query_writer, wait: bool, spark: SparkSession, tables: list[str]) -> StreamingQuery:
    """Start the query; when waiting, refresh the cached listings of the tables it wrote."""
    query = query_writer.start()
    if wait:
        query.awaitTermination()
        for t in tables:
            if spark.catalog.tableExists(t):
                spark.catalog.refreshTable(t)
    return query


def _rewrite_each_batch(result: DataFrame, table: str, root: str, checkpoint: str,
                        available_now: bool, wait: bool) -> StreamingQuery:
    """Complete-mode aggregation written by replacing ``table`` every batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        catalog.replace_table(batch, table, root)

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, wait, result.sparkSession, [table])


def keep_daily_metrics(spark: SparkSession, source: str, checkpoint: str,
                       table: str = f"{catalog.WORK_DB}.flights_daily_live", root: str | None = None,
                       files_per_batch: int | None = None, available_now: bool = True,
                       wait: bool = True) -> StreamingQuery:
    """Maintain the daily metrics table as records land, late records included."""
    root = root or lake_root(spark)
    catalog.ensure_databases(spark, root)
    stream = record_stream(spark, source, files_per_batch)
    result = silver.daily_metrics(stream).select(*silver.DAILY_COLUMNS)
    return _rewrite_each_batch(result, table, root, checkpoint, available_now, wait)


def keep_monthly_metrics(spark: SparkSession, source: str, checkpoint: str,
                         table: str = f"{catalog.WORK_DB}.flights_monthly_live", root: str | None = None,
                         files_per_batch: int | None = None, available_now: bool = True,
                         wait: bool = True) -> StreamingQuery:
    """Maintain the per-month, per-carrier metrics table as records land."""
    root = root or lake_root(spark)
    catalog.ensure_databases(spark, root)
    stream = record_stream(spark, source, files_per_batch)
    result = silver.monthly_metrics(stream).select(*silver.MONTHLY_COLUMNS)
    return _rewrite_each_batch(result, table, root, checkpoint, available_now, wait)


LATE_HOURS = 48.0


def late_alerts(records: DataFrame, lag_hours: float = LATE_HOURS) -> DataFrame:
    """Per landing day: records landing over ``lag_hours`` after their day, oldest flight date."""
    late = records.where(analytics.hours_after_day_end() > lag_hours)
    landed_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    return late.groupBy(landed_day.alias("landed_day")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min(analytics.flight_date()).alias("oldest_flight_date"),
    )


def keep_late_alerts(spark: SparkSession, source: str, checkpoint: str,
                     table: str = f"{catalog.WORK_DB}.late_record_alerts", root: str | None = None,
                     files_per_batch: int | None = None, available_now: bool = True,
                     wait: bool = True) -> StreamingQuery:
    """Maintain, per landing day (UTC), the count of late records and their oldest flight date."""
    root = root or lake_root(spark)
    catalog.ensure_databases(spark, root)
    result = late_alerts(record_stream(spark, source, files_per_batch))
    return _rewrite_each_batch(result, table, root, checkpoint, available_now, wait)


def keep_latest_versions(spark: SparkSession, source: str, checkpoint: str,
                         table: str = f"{catalog.WORK_DB}.flights_latest_live", root: str | None = None,
                         files_per_batch: int | None = None, available_now: bool = True,
                         wait: bool = True, key_buckets: int | None = None) -> StreamingQuery:
    """Upsert every batch into the latest-version table by flight key.

    A row is replaced only by one with a later ``received_at``; replaying a
    batch merges the same rows again and changes nothing. ``key_buckets``
    fixes how finely each month of the table is split by key (by default it
    is sized from the first batch); set it for a large stream.
    """
    root = root or lake_root(spark)
    catalog.ensure_databases(spark, root)
    stream = record_stream(spark, source, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(spark, table, typed_flights(batch, ["received_at"]), root, key_buckets)

    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, wait, spark, [table])


# What the late-alert table holds once every record has landed, in SQL.
LATE_ALERTS_SQL = """
WITH l AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
         (make_date(year, month, 1) + (day - 1) * INTERVAL 1 DAY)::DATE AS d,
         (epoch_us(received_at) - epoch_us(make_date(year, month, 1) + (day - 1) * INTERVAL 1 DAY))
           / 3.6e9 - 24.0 AS lag_h
  FROM flights)
SELECT landed_day, count(*)::BIGINT AS late_rows, min(d) AS oldest_flight_date
FROM l WHERE lag_h > 48 GROUP BY landed_day
"""
