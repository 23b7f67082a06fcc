"""Session settings and shared storage locations.

Jobs never pick machine-local folders. Lake tables live under a lake root
(by default the session's warehouse directory) and lineage is cut with
reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC session clock, adaptive execution with skew
# handling and partition coalescing, and Arrow for the few pandas steps.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "aerolake", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_by_value(*modules) -> None:
    """Serialise the given modules' functions by value in Python tasks.

    Grouped pandas steps call small NumPy helpers from this package; sending
    them by value means executors need only NumPy and pandas, not this
    package on their path.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the cluster names one; only when it is
    unset does it fall back to a folder under the warehouse directory, which
    is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or warehouse_dir(spark).rstrip("/") + "/_checkpoints")
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def lake_root(spark: SparkSession) -> str:
    """Default root of the lake layers: the session's warehouse directory."""
    return warehouse_dir(spark).rstrip("/") + "/flights_lake"


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint location."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark drops the shuffle files of queries run inside as soon as each ends; for results that are written out."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
