"""Expected durations, congestion and explained scores against plain counting."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from cabmeter.operators import durations, fleet, preprocessing
from cabmeter.operators.exported_model import INTERCEPT, MODEL_INPUTS
from cabmeter.plans import table_queries as q
from cabmeter.plans import training


def test_expected_durations(spark):
    rng = random.Random(8)
    schema = "PULocationID string, DOLocationID string, trip_distance double, pickup_hour int, trip_duration_min double"
    # Half of the made-up trips share one route, and many durations lie within one second.
    trips = [
        (rng.choice("1112"), rng.choice("1123"), rng.choice([1.0, 1.5, 1.99, 2.0, 7.3]), rng.randrange(3),
         rng.choice([5.0, 5.001, 5.002, 5.01, 60.0, rng.uniform(1, 180)]))
        for _ in range(600)
    ]
    asks = [(p, d, m, h) for p in ("1", "2", None) for d in "139" for m in (1.2, 2.9, 7.0, 50.0, math.nan, None) for h in (0, 2, None)]
    requests = [(i, *a) for i, a in enumerate(asks)]
    found = durations.expected_durations(
        spark.createDataFrame(requests, "trip_number bigint, PULocationID string, DOLocationID string, trip_distance double, pickup_hour int"),
        spark.createDataFrame(trips, schema), min_trips=40,
    ).collect()
    assert len(found) == len(requests)
    kinds = set()
    for row in found:
        _, p, d, m, h = requests[row.trip_number]
        expected = (None,) * 4
        miles = None if m is None or math.isnan(m) else math.floor(m)
        same = [t for t in trips if math.floor(t[2]) == miles]
        for name, group in (
            ("route", [t for t in same if t[:2] == (p, d)]), ("hour", [t for t in same if t[3] == h]), ("distance", same),
        ):
            if len(group) >= 40:
                times, n = sorted(t[4] for t in group), len(group)
                slow = next(v for v in times if 10 * sum(t <= v for t in times) >= 9 * n)
                expected = (name, n, (times[(n - 1) // 2] + times[n // 2]) / 2, slow)
                break
        assert tuple(row)[1:] == expected
        kinds.add(row.compared_by)
    assert kinds == {"route", "hour", "distance", None}


def test_trips_are_counted_before_they_are_gathered(spark, scratch, capsys):
    fields = ["'1' as PULocationID", "'1' as DOLocationID", "1.5 as trip_distance", "3 as pickup_hour"]
    spark.range(200).selectExpr(*fields, "cast(id % 9 as double) as trip_duration_min").write.parquet(f"{scratch}/trips")
    requests = spark.range(3).selectExpr("id as trip_number", *fields)
    durations.expected_durations(requests, spark.read.parquet(f"{scratch}/trips")).explain()
    lines = capsys.readouterr().out.splitlines()
    places = [i for i, line in enumerate(lines) if "Generate inline" in line and "trip_duration_min" in line]
    assert places
    for at in places:
        above = next(line for line in reversed(lines[:at]) if "- Project" not in line and "- Filter" not in line)
        assert "HashAggregate" in above


def test_congestion(spark):
    rng, start = random.Random(2), datetime(2024, 1, 1)
    trips = []
    for _ in range(800):
        at = start + timedelta(days=rng.choice([0, 7, 14, 21, 28, 35, 3]), minutes=rng.randrange(0, 240))
        trips.append((rng.choice("1239"), at, rng.uniform(1, 50), rng.uniform(0.5, 9)))
    borough = {"1": "North", "2": "North", "3": None}
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for zone, at, minutes, miles in trips:
        cell = sums[borough.get(zone), at.replace(minute=0)]
        cell[:] = cell[0] + 1, cell[1] + minutes, cell[2] + miles
    found = fleet.congestion(
        spark.createDataFrame(trips, "PULocationID string, tpep_pickup_datetime timestamp_ntz, trip_duration_min double, trip_distance double"),
        spark.createDataFrame([(1, "North"), (2, "North"), (3, None)], "zone_id int, borough string"),
    ).collect()
    assert {(r.borough, r.hour_start) for r in found} == set(sums) and len(found) == len(sums)
    for r in found:
        n, minutes, miles = sums[r.borough, r.hour_start]
        past = [sums[k] for w in range(1, 5) if (k := (r.borough, r.hour_start - timedelta(weeks=w))) in sums]
        assert (r.trips, r.minutes_per_mile) == (n, pytest.approx(minutes / miles))
        if past:
            usual = sum(p[1] for p in past) / sum(p[2] for p in past)
            assert (r.usual_minutes_per_mile, r.slowdown) == (pytest.approx(usual), pytest.approx(minutes / miles / usual))
        else:
            assert r.usual_minutes_per_mile is None and r.slowdown is None


def test_explanations_add_up_to_the_scores(spark, data_root):
    folder = f"{data_root}/sf0.001"
    intercept = q._terms(spark, folder).where(f"feature = '{INTERCEPT}'").first().coefficient
    scores = {r.trip_number: r.long_trip_probability for r in q.score_trips(spark, folder).collect()}
    empty = {r.trip_number: {n for n in MODEL_INPUTS if r[n] is None} for r in q.request_features(spark, folder).collect()}
    parts = defaultdict(list)
    for r in q.explain_request_scores(spark, folder).collect():
        parts[r.trip_number].append(r)
    assert set(parts) == set(scores)
    for number, rows in parts.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11)) and {r.feature for r in rows} == set(MODEL_INPUTS)
        assert rows == sorted(rows, key=lambda r: (-abs(r.contribution), r.feature))
        assert {r.feature for r in rows if r.filled} == empty[number]
        assert all((r.direction == "Higher long-trip risk") == (r.contribution >= 0) for r in rows)
        z = intercept + sum(r.contribution for r in rows)
        assert 1 / (1 + math.exp(-z)) == pytest.approx(scores[number], abs=5.1e-5)


def test_conditions_that_matter_improve_the_model(spark, scratch, monkeypatch):
    fits, fit = [], preprocessing.fit_inputs
    monkeypatch.setattr(preprocessing, "fit_inputs", lambda *a, **k: fits.append(fit(*a, **k)) or fits[-1])
    # Made-up trips that take long when it snows or is hot; rain was never measured.
    rng, rows = random.Random(4), []
    for i in range(3000):
        sky, heat = rng.choice(["clear", "snow", None]), rng.choice([None, math.nan, -5.0, 5.0, 30.0])
        slow = (sky == "snow") + (heat == 30.0)
        rows.append((i, 2.0, 1, i % 24, i % 7, 0, 0, "1", "1", "10", "11", int(rng.random() < 0.1 + 0.4 * slow), heat, None, 0, sky))
    trips = spark.createDataFrame(rows, (
        "trip_id bigint, trip_distance double, passenger_count bigint, pickup_hour int, pickup_dayofweek int, is_weekend int, "
        "airport_trip int, VendorID string, RatecodeID string, PULocationID string, DOLocationID string, long_trip int, "
        "temperature_c double, precipitation_mm double, open_events bigint, sky string"
    ))
    plain, better = training.compare_with_conditions(trips, scratch).orderBy("model").collect()
    assert (plain.model, better.model) == ("Balanced logistic regression", "With weather and events")
    assert (plain.train_rows, plain.test_rows) == (better.train_rows, better.test_rows) == (2400, 600)
    assert plain.roc_auc < 0.6 and better.roc_auc > 0.7
    # The inputs that both models have are summed up once.
    assert len(fits) == 1 and fits[0].numeric_inputs[-2:] == ("temperature_c", "open_events")
