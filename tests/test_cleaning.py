"""Boundary rows of every cleaning rule, built here as made-up trips."""

import datetime as dt

import pytest

from cabmeter.operators import cleaning
from cabmeter.sources.tables import RAW_TRIP_SCHEMA

BASE = dict(
    trip_id=1, VendorID=2, tpep_pickup_datetime=dt.datetime(2024, 1, 15, 10, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 1, 15, 10, 20, 0), passenger_count=1, trip_distance=2.0,
    RatecodeID=1, store_and_fwd_flag="N", PULocationID=161, DOLocationID=236, payment_type=1,
    fare_amount=12.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
    improvement_surcharge=1.0, total_amount=15.0, congestion_surcharge=2.5, Airport_fee=0.0,
)
NAN = float("nan")
P = dt.datetime(2024, 1, 15, 10, 0, 0)

CASES = [
    # (changes, kept, first failed step)
    (dict(tpep_pickup_datetime=dt.datetime(2024, 1, 1), tpep_dropoff_datetime=dt.datetime(2024, 1, 1, 0, 10)), True, None),
    (dict(tpep_pickup_datetime=dt.datetime(2024, 1, 31, 23, 59, 59),
          tpep_dropoff_datetime=dt.datetime(2024, 2, 1, 0, 10)), True, None),
    (dict(tpep_pickup_datetime=dt.datetime(2023, 12, 31, 23, 59, 59),
          tpep_dropoff_datetime=dt.datetime(2024, 1, 1, 0, 10)), False, "03_filter_pickup_month"),
    (dict(tpep_pickup_datetime=dt.datetime(2024, 2, 1), tpep_dropoff_datetime=dt.datetime(2024, 2, 1, 0, 10)),
     False, "03_filter_pickup_month"),
    (dict(tpep_pickup_datetime=None), False, "03_filter_pickup_month"),
    (dict(tpep_dropoff_datetime=P + dt.timedelta(seconds=60)), True, None),
    (dict(tpep_dropoff_datetime=P + dt.timedelta(seconds=10800)), True, None),
    (dict(tpep_dropoff_datetime=P + dt.timedelta(seconds=59.9)), False, "04_filter_duration"),
    (dict(tpep_dropoff_datetime=P + dt.timedelta(seconds=10800.2)), False, "04_filter_duration"),
    (dict(tpep_dropoff_datetime=P - dt.timedelta(seconds=5)), False, "04_filter_duration"),
    (dict(tpep_dropoff_datetime=None), False, "04_filter_duration"),
    (dict(trip_distance=0.1), True, None),
    (dict(trip_distance=60.0), True, None),
    (dict(trip_distance=0.09), False, "05_filter_distance"),
    (dict(trip_distance=60.01), False, "05_filter_distance"),
    (dict(trip_distance=None), False, "05_filter_distance"),
    (dict(trip_distance=NAN), False, "05_filter_distance"),
    (dict(passenger_count=6), True, None),
    (dict(passenger_count=0), False, "06_filter_passengers"),
    (dict(passenger_count=7), False, "06_filter_passengers"),
    (dict(passenger_count=None), False, "06_filter_passengers"),
    (dict(fare_amount=0.01), True, None),
    (dict(fare_amount=0.0), False, "07_filter_positive_fare"),
    (dict(fare_amount=-3.0), False, "07_filter_positive_fare"),
    (dict(fare_amount=NAN), False, "07_filter_positive_fare"),
    (dict(total_amount=NAN), False, "08_filter_positive_total"),
    (dict(total_amount=None), False, "08_filter_positive_total"),
    (dict(RatecodeID=6), True, None),
    (dict(RatecodeID=99), False, "09_filter_standard_ratecode"),
    (dict(RatecodeID=None), False, "09_filter_standard_ratecode"),
    (dict(PULocationID=265), True, None),
    (dict(PULocationID=266), False, "10_filter_pickup_zone"),
    (dict(DOLocationID=0), False, "11_filter_dropoff_zone"),
    (dict(VendorID=None), True, None),
    # Fails two rules; charged to the first only.
    (dict(passenger_count=0, RatecodeID=99), False, "06_filter_passengers"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for i, (changes, _, _) in enumerate(CASES):
        row = dict(BASE, **changes, trip_id=i)
        rows.append(tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_rules_keep_and_reject(raw):
    kept = {r.trip_id for r in cleaning.clean_trips(raw).collect()}
    assert kept == {i for i, (_, keep, _) in enumerate(CASES) if keep}


def test_rejected_rows_name_first_failed_rule(raw):
    got = {r.trip_id: r.failed_step for r in cleaning.rejected_trips(raw).collect()}
    assert got == {i: step for i, (_, keep, step) in enumerate(CASES) if not keep}


def test_audit_chains_and_adds_up(raw):
    audit = cleaning.cleaning_audit(raw).collect()
    assert [r.step for r in audit][0] == "01_raw_load" and len(audit) == 12
    for a, b in zip(audit, audit[1:]):
        assert b.rows_before == a.rows_after
    assert sum(r.rows_removed for r in audit) == len(CASES) - cleaning.clean_trips(raw).count()
    failed = [step for _, keep, step in CASES if not keep]
    for r in audit[2:11]:
        assert r.rows_removed == failed.count(r.step)


def test_features_of_boundary_rows(spark):
    rows = [
        dict(BASE, trip_id=1, tpep_dropoff_datetime=P + dt.timedelta(seconds=1800)),
        dict(BASE, trip_id=2, tpep_dropoff_datetime=P + dt.timedelta(seconds=1799.2)),
        dict(BASE, trip_id=3, tpep_pickup_datetime=dt.datetime(2024, 1, 13, 23, 59, 59, 999999),
             tpep_dropoff_datetime=dt.datetime(2024, 1, 14, 0, 30), PULocationID=132),
        dict(BASE, trip_id=4, tpep_pickup_datetime=dt.datetime(2024, 1, 14, 0, 0),
             tpep_dropoff_datetime=dt.datetime(2024, 1, 14, 0, 30), DOLocationID=1),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in RAW_TRIP_SCHEMA.fields) for r in rows], RAW_TRIP_SCHEMA)
    out = {r.trip_id: r for r in cleaning.clean_trips(df).collect()}
    assert out[1].long_trip == 1 and out[2].long_trip == 0
    assert abs(out[2].trip_duration_min - 1799.2 / 60) < 1e-12
    assert (out[3].pickup_hour, out[3].pickup_dayofweek, out[3].is_weekend, out[3].airport_trip) == (23, 5, 1, 1)
    assert (out[4].pickup_hour, out[4].pickup_dayofweek, out[4].is_weekend, out[4].airport_trip) == (0, 6, 1, 1)
    assert out[1].pickup_dayofweek == 0 and out[1].VendorID == "2" and out[1].RatecodeID == "1"
