"""Exact medians by selection against Python's statistics.median on made-up values."""

import random
import statistics

import pytest

from cabmeter.operators import quantiles


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 10, 101, 5000])
def test_matches_python_median(spark, n):
    rnd = random.Random(n)
    xs = [round(rnd.gauss(10, 4), rnd.choice([0, 2, 6])) for _ in range(n)]
    ys = [rnd.choice([1.0, 2.0, 2.0, 3.0]) for _ in range(n)]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    got = quantiles.exact_medians(df, ["x", "y"], accuracy=100)
    assert got["x"] == pytest.approx(statistics.median(xs), abs=1e-12)
    assert got["y"] == pytest.approx(statistics.median(ys), abs=1e-12)


def test_nulls_nans_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (float("nan"), None), (4.0, None)], "x double, y double")
    assert quantiles.exact_medians(df, ["x", "y"]) == {"x": 2.5, "y": None}


def test_narrowing_when_band_is_large(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_BAND", 5)
    rnd = random.Random(3)
    xs = [rnd.random() for _ in range(3000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert quantiles.exact_medians(df, ["x"], accuracy=50)["x"] == pytest.approx(statistics.median(xs), abs=1e-15)


def test_tasks_share_the_rows_of_one_partition(spark, monkeypatch):
    tasks, select = [], quantiles._select_in_bands

    def watched(values, *others):
        tasks.append(values.rdd.getNumPartitions())
        return select(values, *others)

    monkeypatch.setattr(quantiles, "_select_in_bands", watched)
    sizes = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    df = spark.range(0, 20_001, 1, 1).selectExpr("cast(id as double) as x")
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        assert quantiles.exact_medians(df, ["x"]) == {"x": 10_000.0}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert min(tasks) > 1
