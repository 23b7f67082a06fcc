"""Lake layers in Spark's catalog: databases, table replacement and discovery.

Each layer is one catalog database whose location sits under a lake root
(any Hadoop-compatible URI). A rewrite puts the new version beside the old one
and then points the table at it.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import BRONZE_DB, GOLD_DB, SILVER_DB

LAYERS: dict[str, str] = {"bronze": BRONZE_DB, "silver": SILVER_DB, "gold": GOLD_DB}

# Working tables of incremental loads live apart from the three layers.
WORK_DB = "flights_work"
FOLDERS: dict[str, str] = {**{db: layer for layer, db in LAYERS.items()}, WORK_DB: "work"}


def ensure_databases(spark: SparkSession, root: str) -> None:
    """Create the layer databases (and the working one) under ``root`` if absent."""
    for db, folder in FOLDERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/{folder}'")


def table_path(root: str, table: str) -> str:
    """Folder of ``db.name`` under the lake root."""
    db, name = table.split(".")
    return f"{root.rstrip('/')}/{FOLDERS[db]}/{name}"


# Dropping and creating a table's entry is one step for jobs of the same session.
_registering = Lock()

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run a write with the partition overwrite mode set to ``mode``.

    ``insertInto`` takes the mode from the session only (a write option is
    ignored for catalog tables), so it is set around the write and restored.
    """
    previous = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, previous)


def _columns(df: DataFrame, partition_by: list[str]) -> str:
    """Column definitions of a table for ``df``, partition columns last."""
    fields = sorted(df.schema.fields, key=lambda f: f.name in partition_by)
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def replace_table(df: DataFrame, table: str, root: str, partition_by: list[str] | None = None) -> int:
    """Replace ``table`` (``db.name``) with ``df`` as Parquet under its lake folder; rows written.

    Every version gets a folder of its own, and the catalog is pointed at it
    once all files are there. So a failed write leaves the old table as it
    was, and jobs that still read the old version can finish. The table is
    external: registering it again or dropping it never deletes files.

    Rows of a partition meet before the write, which bounds the number of
    files; adaptive execution splits partitions that are too large for a task.
    """
    partition_by = partition_by or []
    location = f"{table_path(root, table)}/version-{uuid.uuid4().hex}"
    seen = Observation(f"rows_written_{uuid.uuid4().hex}")
    observed = df.hint("rebalance", *partition_by).observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.partitionBy(*partition_by).parquet(location)
    with _registering:
        register_parquet_table(df.sparkSession, table, location, _columns(df, partition_by), partition_by)
    return int(seen.get["rows"])


def replace_partitions(df: DataFrame, table: str, root: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``table`` that ``df`` holds rows for.

    Creates the table, partitioned by ``partition_by``, on first use. Files
    that an unfinished earlier load left in its folder do no harm.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({_columns(df, partition_by)}) USING parquet "
                  f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{table_path(root, table)}'")
    ordered = df.select(*[c for c in spark.table(table).columns]).hint("rebalance", *partition_by)
    with overwrite_mode(spark, "dynamic"):
        ordered.write.mode("overwrite").insertInto(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def fixed_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as its files are now.

    ``spark.table`` looks partitions up in the catalog each time a query runs,
    so it may show a later version than the one it was opened on. This lists
    the files once. A replaced table gets files of its own, so these stay.
    """
    return spark.read.schema(spark.table(table).schema).parquet(table_location(spark, table))


# Table property that names the refresh which wrote a table.
REFRESH = "refresh_id"


def mark_refresh(spark: SparkSession, tables: list[str]) -> None:
    """Note that one refresh, now complete, wrote all these tables."""
    refresh = uuid.uuid4().hex
    for table in tables:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{REFRESH}' = '{refresh}')")


def tables_of_one_refresh(spark: SparkSession, tables: list[str]) -> dict[str, DataFrame]:
    """The tables by name, each fixed to its present version, if one refresh wrote them all.

    While a refresh is under way, its new tables bear no note yet and this
    fails.
    """
    found = {t: fixed_table(spark, t) for t in tables}
    marks = {t: {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {t}").collect()}.get(REFRESH) for t in tables}
    if None in marks.values() or len(set(marks.values())) > 1:
        raise RuntimeError(f"not written by one complete refresh: {sorted(t for t in tables if marks[t] != marks[tables[0]] or not marks[t])}")
    return found


def register_parquet_table(spark: SparkSession, table: str, location: str,
                           schema_ddl: str, partition_by: list[str]) -> None:
    """Register existing Parquet files as a table and discover its partitions, if it has some.

    The new entry is completed under a name of its own. Only then does it take
    the place of the old one, which comes back if that fails, also if the job
    was stopped in between and runs again. The tables here are external, so
    dropping an entry leaves its files in place.
    """
    new, old = f"{table}__new", f"{table}__old"
    if spark.catalog.tableExists(old) and not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {old} RENAME TO {table}")
    for left in (new, old):
        spark.sql(f"DROP TABLE IF EXISTS {left}")
    parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    spark.sql(f"CREATE TABLE {new} ({schema_ddl}) USING parquet {parts}LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(new)
    replaces = spark.catalog.tableExists(table)
    if replaces:
        spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    except Exception:
        if replaces:
            spark.sql(f"ALTER TABLE {old} RENAME TO {table}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {old}")


def list_layer_tables(spark: SparkSession, databases: list[str] | None = None) -> DataFrame:
    """Tables of the given databases (default: the three layers), sorted."""
    dbs = databases or list(LAYERS.values())
    parts = [
        spark.sql(f"SHOW TABLES IN {db}").where(~F.col("isTemporary")).select(
            F.lit(db).alias("database_name"), F.col("tableName").alias("table_name")
        )
        for db in dbs
        if spark.catalog.databaseExists(db)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("database_name", "table_name")
