"""Readers for the trip tables.

Each reader takes a path (a file, a folder or a glob understood by Spark) and
returns a lazy DataFrame.  Column pruning and filters applied later reach the
Parquet scan, because nothing here forces a read of all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.trip_columns import nan_to_null

# Raw trip columns, as the monthly yellow-taxi file names them, with the types
# the jobs work in.  trip_id is the record id given by the dispatcher.
TRIP_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("trip_id", T.LongType()),
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
)

TRIP_COLUMN_NAMES = tuple(name for name, _ in TRIP_COLUMNS)

# Raw columns in file order, including the store-and-forward flag that the
# jobs carry along but never use.
RAW_TRIP_COLUMN_NAMES = (
    "trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
)

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField(n, dict(TRIP_COLUMNS).get(n, T.StringType()), True)
        for n in RAW_TRIP_COLUMN_NAMES
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("trip_number", T.LongType(), True),
        T.StructField("pickup_datetime", T.StringType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("passenger_count", T.IntegerType(), True),
        T.StructField("vendor_id", T.IntegerType(), True),
        T.StructField("ratecode_id", T.IntegerType(), True),
        T.StructField("pu_location_id", T.IntegerType(), True),
        T.StructField("do_location_id", T.IntegerType(), True),
    ]
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table in a folder that holds one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> None:
    """Fail when any named column is absent; names must match case included."""
    present = set(df.schema.fieldNames())
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def exact_cast(df: DataFrame, name: str, target: T.DataType) -> F.Column:
    """Cast a column to ``target``, failing on values the target cannot hold exactly.

    A fractional value bound for an integer column raises an error rather
    than being truncated; doubles keep NaN here (see ``typed_trips``).
    """
    source = df.schema[name].dataType
    c = F.col(name)
    if isinstance(target, _INTEGRAL) and not isinstance(source, _INTEGRAL):
        c = F.when(
            c.isNotNull() & (c.cast("double") != F.floor(c.cast("double"))),
            F.raise_error(F.concat(F.lit(f"{name} holds a fractional value: "), c.cast("string"))),
        ).otherwise(c)
    if source == target:
        return F.col(name)
    return c.cast(target)


def typed_trips(raw: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Check, select and cast the trip columns; NaN amounts become NULL.

    Extra columns are dropped (the store-and-forward flag too, unless
    ``keep_flag``).  Nothing is filtered, deduplicated or sorted.
    """
    require_columns(raw, TRIP_COLUMN_NAMES)
    cols = []
    for name in (RAW_TRIP_COLUMN_NAMES if keep_flag else TRIP_COLUMN_NAMES):
        if name == "store_and_fwd_flag":
            if name in raw.columns:
                cols.append(F.col(name).cast("string").alias(name))
            else:
                cols.append(F.lit(None).cast("string").alias(name))
            continue
        target = dict(TRIP_COLUMNS)[name]
        c = exact_cast(raw, name, target)
        if isinstance(target, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return raw.select(*cols)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records as delivered, all columns, NaN left in place."""
    return spark.read.parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_model_terms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_holdout_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
