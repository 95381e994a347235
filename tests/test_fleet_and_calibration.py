"""Vehicles under way, balances and calibrated risks against plain counting over made-up trips."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabmeter.operators import calibration, fleet
from cabmeter.plans import table_queries as q

HOUR = timedelta(hours=1)
SCHEMA = (
    "trip_id bigint, PULocationID string, DOLocationID string, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, hour int"
)


@pytest.fixture(scope="module")
def trips():
    rng, start = random.Random(5), datetime(2024, 3, 10, 0, 0)
    out = []
    for i in range(400):
        # Whole minutes, so that many trips begin as others end; some end on the hour.
        begins = start + timedelta(minutes=rng.randrange(0, 600, 5))
        length = timedelta(minutes=rng.choice([30, 35, 60, 120, 180]), microseconds=rng.choice([0, 0, 1]))
        out.append((i, rng.choice("112"), rng.choice("123"), begins, begins + length, 1))
    return out + out[:20] + [(900, None, "1", start, start + HOUR, 1)]


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_vehicles_under_way(spark, trips):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fleet.vehicles_under_way(spark.createDataFrame(trips, SCHEMA)).collect()}
    once = {t[0]: t for t in trips}.values()
    expected = {}
    for zone in {t[1] for t in once}:
        mine = [t for t in once if t[1] == zone]
        hours = {hour_of(t[3]) + i * HOUR for t in mine for i in range(5) if hour_of(t[3]) + i * HOUR < t[4]}
        for hour in hours:
            inside = [(max(t[3], hour), min(t[4], hour + HOUR)) for t in mine if t[3] < hour + HOUR and t[4] > hour]
            peak = max(sum(b <= at < e for b, e in inside) for at, _ in inside)
            expected[zone, hour] = (peak, sum(((e - b) / timedelta(microseconds=1) for b, e in inside)) / 6e7)
    assert got == expected
    assert sum(m for _, m in got.values()) == pytest.approx(sum((t[4] - t[3]).total_seconds() / 60 for t in once))
    assert all(m <= 60 * p for p, m in got.values())


def test_vehicle_balance(spark, trips):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fleet.vehicle_balance(spark.createDataFrame(trips, SCHEMA)).collect()}
    once = {t[0]: t for t in trips}.values()
    number = lambda z: None if z is None else int(z)
    keys = {(number(t[1]), hour_of(t[3])) for t in once} | {(number(t[2]), hour_of(t[4])) for t in once}
    expected = {}
    for zone, hour in keys:
        out = [hour_of(t[3]) for t in once if number(t[1]) == zone]
        back = [hour_of(t[4]) for t in once if number(t[2]) == zone]
        expected[zone, hour] = (out.count(hour), back.count(hour), sum(h <= hour for h in back) - sum(h <= hour for h in out))
    assert got == expected


def pooled(points):
    """The non-decreasing fit, by merging neighbours that fall."""
    blocks = []
    for score, rate, n in sorted(points):
        blocks.append([rate * n, n, [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}


def test_calibration(spark):
    rng = random.Random(3)
    known = [(rng.randrange(1, 60) / 100, 0) for _ in range(800)]
    known = [(p, int(rng.random() < p * p)) for p, _ in known]
    observed = spark.createDataFrame(known, "probability double, long_trip int").repartition(4)
    asked = spark.createDataFrame([(i / 1000,) for i in range(0, 1001, 5)], "long_trip_probability double")
    got = dict(calibration.calibrate(observed, asked).collect())
    per_score = {p: [y for q, y in known if q == p] for p, _ in known}
    curve = pooled([(p, sum(y) / len(y), len(y)) for p, y in per_score.items()])
    seen = sorted(curve)
    for score, value in got.items():
        below, above = max((s for s in seen if s <= score), default=seen[0]), min((s for s in seen if s >= score), default=seen[-1])
        share = (score - below) / (above - below) if below < score < above else 0.0
        near = below if score >= below else above
        expected = curve[below] + share * (curve[above] - curve[below]) if below < above else curve[near]
        assert value == pytest.approx(expected, abs=1e-9), score
    assert sum(curve[p] for p, _ in known) == pytest.approx(sum(y for _, y in known))


def test_calibration_without_known_trips(spark):
    none = spark.createDataFrame([], "probability double, long_trip int")
    asked = spark.createDataFrame([(0.5,)], "long_trip_probability double")
    assert calibration.calibrate(none, asked).collect() == [(0.5, None)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_calibrated_requests_add_up(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    scores = q.calibrated_request_scores(spark, folder).orderBy("long_trip_probability").collect()
    assert len(scores) == spark.read.parquet(f"{folder}/trip_requests.parquet").count()
    rates = [r.calibrated_probability for r in scores]
    assert rates == sorted(rates) and 0 <= rates[0] and rates[-1] <= 1
    groups = q.expected_long_trips(spark, folder)
    total = groups.agg(F.sum("requests"), F.sum("expected_long_trips"), F.count("*")).first()
    assert total[0] == len(scores) and total[1] == pytest.approx(sum(rates))
    assert groups.select("PULocationID", "hour_start").distinct().count() == total[2]


def test_models_over_months_and_trees(spark, data_root):
    folder = f"{data_root}/sf0.001"
    months = {r["month"]: r["count"] for r in q.load_clean_months(spark, folder).groupBy("month").count().collect()}
    tested = q.backtest_later_months(spark, folder).orderBy("month").collect()
    assert [r.month for r in tested] == sorted(m for m in months if m > "2024-01")
    for row in tested:
        assert row.test_rows == months[row.month] and row.train_rows == sum(n for m, n in months.items() if m < row.month)
        assert row.f1 > 0 and row.roc_auc >= 0.8
    models = {r.model: r for r in q.tree_model_comparison(spark, folder).collect()}
    assert set(models) == {"Most frequent baseline", "Balanced logistic regression", "Tree-based model"}
    assert models["Tree-based model"].f1 > 0 and models["Tree-based model"].roc_auc >= 0.8
