"""Lake jobs: gates that fail leave the old tables, reruns change nothing."""

from __future__ import annotations

import os

import pytest
from aerolake.sources import catalog


def write_csv(df, path):
    (df.toDF(*[c.upper() for c in df.columns]).coalesce(1).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


@pytest.fixture()
def lake_root(scratch):
    return os.path.join(scratch, "lake")


def test_failed_write_leaves_the_old_table(spark, lake_root):
    from aerolake.sources import catalog

    catalog.ensure_databases(spark, lake_root)
    catalog.replace_table(spark.range(7), "flights_work.kept", lake_root)
    with pytest.raises(Exception):
        catalog.replace_table(spark.range(7).selectExpr("raise_error('stop') AS id"), "flights_work.kept", lake_root)
    assert spark.table("flights_work.kept").count() == 7


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_a_failed_switch_leaves_the_old_table(spark, lake_root, monkeypatch, partition_by):
    catalog.ensure_databases(spark, lake_root)
    table = f"{catalog.WORK_DB}.switched_{len(partition_by)}"
    catalog.replace_table(spark.range(10).selectExpr("id", "id % 3 AS k"), table, lake_root, partition_by)
    run = type(spark).sql

    def failing(at):
        def sql(session, text, *args, **kwargs):
            if text.startswith(at):
                raise OSError("made up for this test: the catalog is away")
            return run(session, text, *args, **kwargs)
        return sql

    for at in (f"CREATE TABLE {table}", f"ALTER TABLE {table} RENAME", f"ALTER TABLE {table}__new"):
        monkeypatch.setattr(type(spark), "sql", failing(at))
        with pytest.raises(OSError):
            catalog.replace_table(spark.range(5).selectExpr("id", "id AS k"), table, lake_root, partition_by)
        monkeypatch.undo()
        assert spark.table(table).count() == 10
    # A job that stopped between the two renames left the old table under its other name.
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}__old")
    catalog.replace_table(spark.range(5).selectExpr("id", "'x' AS k"), table, lake_root, partition_by)
    assert spark.table(table).where("k = 'x'").count() == 5
    assert not spark.catalog.tableExists(f"{table}__old") and not spark.catalog.tableExists(f"{table}__new")
