"""Continuous ingest of landed flight CSV deliveries.

New delivery files under a landing root (see :mod:`aerolake.sources.landing`)
are read as a file stream, whole files per micro-batch. Each batch is
audited per delivery; passing deliveries are parsed and appended to bronze
flights, failing ones are listed in a quarantine table. A
processed-files log makes a file name count once: a later delivery of a
name already processed (loaded or quarantined) is skipped, so a re-sent
file loads once.

All three tables carry the batch and every batch replaces only its own
partitions, so replaying a batch after a restart rewrites the same rows
instead of adding them again. Batches are entered in the ledger of bronze
flights, so a later append (:mod:`aerolake.plans.append`) knows their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.joins import broadcast_if_small
from aerolake.plans import append
from aerolake.schemas import FLIGHT_NAMES
from aerolake.session import lake_root
from aerolake.sources import catalog, landing


class IngestTables:
    """Names of one ingest's quarantine and processed-files tables, and what its batches in bronze flights begin with."""

    def __init__(self, name: str = "csv_ingest", db: str = catalog.WORK_DB):
        self.batches = f"{name}-"
        self.quarantine = f"{db}.{name}_quarantine"
        self.processed = f"{db}.{name}_processed_files"


def delivery_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of new delivery files with their scan coordinates."""
    reader = (
        spark.readStream.schema("value string, landed_at string, file_name string")
        .option("basePath", root)
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(root).select(
        "file_name",
        landing.parse_landed_at(F.col("landed_at")).alias("landed_at"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def _processed_names(spark: SparkSession, tables: IngestTables, batch_id: int) -> DataFrame:
    if not spark.catalog.tableExists(tables.processed):
        return spark.createDataFrame([], "file_name string")
    return spark.table(tables.processed).where(F.col("batch_id") < batch_id).select("file_name").distinct()


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                 tables: IngestTables) -> None:
    """Audit, route and write one micro-batch of delivery lines."""
    raw = batch.withColumn("_mid", F.monotonically_increasing_id()).persist()
    try:
        area = landing.landing_from_scan(raw)
        audit = landing.audit_deliveries(area)
        earlier = _processed_names(spark, tables, batch_id)
        first = Window.partitionBy("file_name").orderBy("landed_at")
        fresh = (
            audit.join(earlier, "file_name", "left_anti")
            .withColumn("_n", F.row_number().over(first))
            .where(F.col("_n") == 1)
            .drop("_n")
            .withColumn("batch_id", F.lit(batch_id))
            .cache()
        )
        log = fresh.select(
            "file_name", "landed_at",
            F.when(F.col("passed"), "loaded").otherwise("quarantined").alias("status"), "batch_id",
        )
        quarantined = fresh.where(~F.col("passed")).select("file_name", "landed_at", "batch_id")
        loaded = fresh.where("passed").select(*landing.DELIVERY, F.col("data_lines").alias("rows"), F.lit(f"{tables.batches}{batch_id}").alias("batch"))
        chosen = landing.Landing(
            area.lines.join(broadcast_if_small(loaded.drop("rows")), landing.DELIVERY), area.headers
        )
        catalog.replace_partitions(landing.parse_flights(chosen, keep=["batch"]), append.FLIGHTS, root, append.PARTITIONS)
        append.note(loaded, "loaded", root)
        catalog.replace_partitions(quarantined, tables.quarantine, root, ["batch_id"])
        catalog.replace_partitions(log, tables.processed, root, ["batch_id"])
        fresh.unpersist()
    finally:
        raw.unpersist()


def ingest_deliveries(spark: SparkSession, landing_root: str, checkpoint: str,
                      tables: IngestTables | None = None, root: str | None = None,
                      files_per_batch: int | None = None, available_now: bool = True,
                      wait: bool = True) -> StreamingQuery:
    """Start the continuous ingest of ``landing_root``; see the module notes."""
    root = root or lake_root(spark)
    tables = tables or IngestTables()
    catalog.ensure_databases(spark, root)
    stream = delivery_stream(spark, landing_root, files_per_batch)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: ingest_batch(spark, batch, batch_id, root, tables))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if wait:
        query.awaitTermination()
        for t in (append.FLIGHTS, tables.quarantine, tables.processed):
            if spark.catalog.tableExists(t):
                spark.catalog.refreshTable(t)
    return query


def ingested_flights(spark: SparkSession, tables: IngestTables | None = None) -> DataFrame:
    """The 31 flight columns of every delivery that this ingest added to bronze flights."""
    own = F.col("batch").startswith((tables or IngestTables()).batches)
    return catalog.fixed_table(spark, append.FLIGHTS).where(own).select(*FLIGHT_NAMES)
