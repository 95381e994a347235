"""Typed pickup text and request features, from made-up request rows."""

import datetime as dt

from cabmeter.functions.timeparse import parse_pickup_text
from cabmeter.operators import scoring

CASES = [
    ("2024-01-15 17:30:00", dt.datetime(2024, 1, 15, 17, 30)),
    ("2024-01-15T17:30:00", dt.datetime(2024, 1, 15, 17, 30)),
    ("  2024-01-15 17:30:00\t", dt.datetime(2024, 1, 15, 17, 30)),
    ("2024-01-15 17:30", dt.datetime(2024, 1, 15, 17, 30)),
    ("2024-01-15", dt.datetime(2024, 1, 15)),
    ("2024-01-15 17:30:00.5", dt.datetime(2024, 1, 15, 17, 30, 0, 500000)),
    ("2024-01-15 17:30:00.123456", dt.datetime(2024, 1, 15, 17, 30, 0, 123456)),
    ("2024-02-30 10:00:00", None),
    ("2024-01-15 24:00:00", None),
    ("2024-01-15 10:60:00", None),
    ("2024-01-15 10:00:60", None),
    ("2024-01-15 10:00:00.1234567", None),
    ("2024-01-15 10:00:00Z", None),
    ("２０２４-０１-１５", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("2024/01/15 10:00:00", None),
]


def test_parse_pickup_text(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_pickup_text("t").alias("ts")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_request_features_of_the_two_examples(spark):
    rows = [
        (1, "2024-01-15 17:30:00", 14.2, 2, 2, 1, 132, 48),
        (2, "2024-01-16 10:15:00", 1.4, 1, 2, 1, 237, 236),
        (3, None, None, None, None, None, None, None),
    ]
    req = spark.createDataFrame(
        rows,
        "trip_number long, pickup_datetime string, trip_distance double, passenger_count int, vendor_id int, "
        "ratecode_id int, pu_location_id int, do_location_id int",
    )
    got = {r.trip_number: r for r in scoring.request_features(req).collect()}
    assert (got[1].pickup_hour, got[1].pickup_dayofweek, got[1].is_weekend, got[1].airport_trip) == (17, 0, 0, 1)
    assert (got[2].pickup_hour, got[2].pickup_dayofweek, got[2].is_weekend, got[2].airport_trip) == (10, 1, 0, 0)
    assert got[1].PULocationID == "132" and got[3].VendorID is None and got[3].airport_trip == 0
