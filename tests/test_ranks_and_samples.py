"""Values at ranks and samples against NumPy and plain counting, over made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.operators import regression


@pytest.mark.parametrize("cells", [8, 8192])
def test_values_at_ranks_equal_a_sort(spark, monkeypatch, cells):
    monkeypatch.setattr(regression, "HISTOGRAM_CELLS", cells)
    rng = np.random.default_rng(3)
    v = np.concatenate([rng.normal(0, 1, 3000), np.full(2000, 0.25), rng.normal(0, 1e-12, 300), [1e300, -1.7e308, 1.7e308, 5e-324, 0.0]])
    df = spark.createDataFrame([(float(x),) for x in v] + [(None,), (float("nan"),), (float("inf"),)], "v double").repartition(6)
    ranks = [1, 2, 3, 1000, 2500, 2501, 4000, len(v) - 1, len(v)]
    assert regression.values_at_ranks(df, "v", ranks) == {r: np.sort(v)[r - 1] for r in ranks}
    probs = [0.0, 0.013, 0.25, 0.5, 0.77, 0.99]
    got = regression.exact_quantiles(df, "v", probs)
    assert [got[p] for p in probs] == pytest.approx(np.quantile(v, probs), rel=1e-12, abs=1e-15)
    assert regression.exact_quantiles(df.where("v IS NULL"), "v", [0.5]) == {0.5: None}


def test_ranks_need_no_sort_and_no_wide_shuffle(spark, capsys):
    df = spark.range(10_000).select((F.col("id") % 977).cast("double").alias("v"))
    df.select(regression._cell(F.col("v"), [(0.0, 10.0), (20.0, 30.0), (50.0, 60.0)], 10).alias("c")).groupBy("c").count().explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and plan.count("Exchange") == 1 and "partial_count" in plan


def test_sample_depends_on_rows_and_seed_alone(spark):
    df = spark.range(6000).select((F.col("id") % 2500).alias("a"), F.when(F.col("id") % 3 > 0, "x").alias("b")).unionAll(
        spark.range(2500).select(F.lit(-1).alias("a"), F.lit("often").alias("b")))
    def drawn(rows, seed):
        return Counter(map(tuple, regression.uniform_sample(rows, 1700, seed).collect()))

    first = drawn(df.repartition(3), 5)
    assert first == drawn(df.orderBy(F.rand(1)).repartition(11), 5) != drawn(df, 6)
    assert first.total() == 1700 and not first - Counter(map(tuple, df.collect()))
    # A row that makes up 2500 of 8500 is drawn in proportion.
    assert 420 < first[(-1, "often")] < 580
