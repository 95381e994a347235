"""The typed ingest: required columns, exact casts, NaN to NULL."""

import pytest
from pyspark.errors import PySparkException

from cabmeter.sources import tables


def test_missing_column_fails_before_writing(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet").drop("fare_amount")
    with pytest.raises(ValueError, match="fare_amount"):
        tables.typed_trips(raw).write.parquet(f"{scratch}/out")


def test_column_names_are_case_sensitive(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet").withColumnRenamed("Airport_fee", "airport_fee")
    with pytest.raises(ValueError):
        tables.typed_trips(raw)


def test_fractional_id_fails_and_nan_becomes_null(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/taxi_trips.parquet")
    typed = tables.typed_trips(raw)
    assert typed.columns == list(tables.TRIP_COLUMN_NAMES)
    assert typed.count() == raw.count()
    nan_rows = typed.where("isnan(fare_amount) OR isnan(total_amount) OR isnan(trip_distance)").count()
    assert nan_rows == 0
    fractional = raw.withColumn("RatecodeID", raw.RatecodeID.cast("double") + 0.5)
    with pytest.raises(PySparkException):
        tables.typed_trips(fractional).collect()
    whole = raw.withColumn("RatecodeID", raw.RatecodeID.cast("double"))
    assert tables.typed_trips(whole).schema["RatecodeID"].dataType.simpleString() == "bigint"
