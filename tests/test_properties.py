"""Laws that hold for any input, checked on generated made-up trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabmeter.functions.timeparse import parse_pickup_text
from cabmeter.operators import cleaning, sampling
from cabmeter.sources.tables import RAW_TRIP_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

START = dt.datetime(2023, 12, 31, 20, 0)
maybe_nan = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-3.0, 0.0, 0.01, 0.1, 12.5, 60.0, 60.01]))
trip = st.fixed_dictionaries({
    "offset_s": st.integers(0, 40 * 24 * 3600),
    "duration_s": st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 59.8, 60.0, 1799.2, 1800.0, 10800.0, 10800.2, 600.0])),
    "passenger_count": st.one_of(st.none(), st.integers(0, 9)),
    "trip_distance": maybe_nan,
    "RatecodeID": st.one_of(st.none(), st.sampled_from([0, 1, 2, 5, 6, 7, 99])),
    "PULocationID": st.sampled_from([0, 1, 132, 161, 265, 266]),
    "DOLocationID": st.sampled_from([0, 1, 138, 236, 265, 266]),
    "fare_amount": maybe_nan,
    "total_amount": maybe_nan,
})


def _frame(spark, trips):
    rows = []
    for i, t in enumerate(trips):
        pickup = START + dt.timedelta(seconds=t["offset_s"])
        drop = None if t["duration_s"] is None else pickup + dt.timedelta(seconds=t["duration_s"])
        values = dict(
            trip_id=i, VendorID=1, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=drop,
            passenger_count=t["passenger_count"], trip_distance=t["trip_distance"], RatecodeID=t["RatecodeID"],
            store_and_fwd_flag="N", PULocationID=t["PULocationID"], DOLocationID=t["DOLocationID"], payment_type=1,
            fare_amount=t["fare_amount"], extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
            improvement_surcharge=1.0, total_amount=t["total_amount"], congestion_surcharge=None, Airport_fee=None,
        )
        rows.append(tuple(values[f.name] for f in RAW_TRIP_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


@SETTINGS
@given(st.lists(trip, min_size=0, max_size=40))
def test_audit_rejected_and_clean_agree(spark, trips):
    raw = _frame(spark, trips)
    audit = cleaning.cleaning_audit(raw).collect()
    clean = cleaning.clean_trips(raw).count()
    rejected = {r.failed_step: r.n for r in cleaning.rejected_trips(raw).groupBy("failed_step").agg(F.count("*").alias("n")).collect()}
    assert audit[0].rows_before == len(trips) and audit[-1].rows_after == clean
    assert sum(r.rows_removed for r in audit) == len(trips) - clean
    assert sum(rejected.values()) + clean == len(trips)
    for r in audit:
        assert r.rows_removed == rejected.get(r.step, 0)
        assert 0.0 <= r.step_removed_pct <= 100.0


@SETTINGS
@given(st.integers(0, 300), st.integers(0, 400), st.integers(1, 6))
def test_sample_size_is_exact(spark, rows, n, parts):
    df = spark.range(rows).select(F.col("id").alias("trip_id"), (F.col("id") % 7 == 0).cast("int").alias("long_trip"))
    got = sampling.exact_sample(df.repartition(parts), n).collect()
    assert len(got) == (rows if n == 0 else min(n, rows))
    assert len({r.trip_id for r in got}) == len(got)


@SETTINGS
@given(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)),
       st.sampled_from([" ", "T"]), st.sampled_from(["", " ", "\t", "  \t"]))
def test_accepted_forms_parse_to_the_written_time(spark, when, sep, pad):
    when = when.replace(microsecond=when.microsecond - when.microsecond % 1000)
    texts = [
        pad + when.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + pad,
        when.strftime(f"%Y-%m-%d{sep}%H:%M:%S.%f")[:-3],
        when.strftime(f"%Y-%m-%d{sep}%H:%M"),
        when.strftime("%Y-%m-%d"),
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_pickup_text("t").alias("ts")).collect()]
    assert got == [when.replace(microsecond=0), when, when.replace(second=0, microsecond=0),
                   when.replace(hour=0, minute=0, second=0, microsecond=0)]
