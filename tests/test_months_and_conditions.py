"""Months of trips in one table, their drift, and conditions at pickup."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabmeter.plans import table_queries as q
from cabmeter.sources import months


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def loaded(spark, folder):
    return q.load_clean_months(spark, folder).toPandas()


def test_january_is_the_clean_table_and_months_match_pickups(spark, folder, loaded):
    january = q.clean_trips(spark, folder)
    assert len(loaded[loaded.month == "2024-01"]) == january.count()
    assert (loaded.tpep_pickup_datetime.dt.strftime("%Y-%m") == loaded.month).all()
    assert set(loaded.month) == {"2024-01", "2024-02", "2024-03", "2024-04"}


def test_a_delivery_replaces_only_its_month(spark, folder, scratch):
    later = spark.read.parquet(f"{folder}/later_trips.parquet")
    months.load_months(later, "file_month", f"{scratch}/t")
    count = lambda: {r.month: r["count"] for r in months.read_months(spark, f"{scratch}/t").groupBy("month").count().collect()}
    first = count()
    months.load_months(later.where("file_month = '2024-03'"), "file_month", f"{scratch}/t")
    assert count() == first
    months.load_months(later.where("file_month = '2024-03'").withColumn("fare_amount", F.lit(-1.0)), "file_month", f"{scratch}/t")
    assert count() == {m: n for m, n in first.items() if m != "2024-03"}


def test_drift_matches_plain_distributions(spark, folder, loaded):
    found = {(r.month, r.feature): r["shift"] for r in q.monitor_input_drift(spark, folder).collect()}
    assert len(found) == 33
    old = loaded[loaded.month == "2024-01"]
    for (month, feature), shift in found.items():
        shares = [x[feature].value_counts(normalize=True) for x in (old, loaded[loaded.month == month])]
        gaps = pd.concat(shares, axis=1).fillna(0).sort_index().diff(axis=1).iloc[:, 1]
        plain = gaps.abs().sum() / 2 if feature.endswith("ID") else gaps.cumsum().abs().max()
        assert shift == pytest.approx(plain, abs=1e-9), (month, feature)


def test_conditions_match_a_plain_search(spark, folder):
    trips = q.enrich_trips_with_conditions(spark, folder).toPandas()
    assert len(trips) == q.clean_trips(spark, folder).count()
    zones, weather, events = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("taxi_zones", "weather_readings", "street_events"))
    borough = dict(zip(zones.zone_id.astype(str), zones.borough))
    weather = weather.sort_values(["observed_at", "reading_id"])
    events = events[events.zones.notna()]
    touched = [{str(z) for z in zs} for zs in events.zones]
    for t in trips.iloc[::25].itertuples():
        past = weather[(weather.borough == borough.get(t.PULocationID)) & (weather.observed_at <= t.tpep_pickup_datetime)]
        assert (past.reading_id.iloc[-1] == t.reading_id) if len(past) else pd.isna(t.reading_id)
        now = (events.starts_at <= t.tpep_pickup_datetime) & (events.ends_at.isna() | (events.ends_at > t.tpep_pickup_datetime))
        assert t.open_events == sum(o and bool(z & {t.PULocationID, t.DOLocationID}) for o, z in zip(now, touched))
