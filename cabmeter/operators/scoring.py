"""Model inputs of trip requests and the scored output rows.

A request carries seven fields typed by a caller.  No cleaning rule applies
and no request is dropped: out-of-range values go to the model as they are
and missing ones take the model's fill values.  The feature expressions are
the same as those of training, so both paths agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import trip_columns as tc
from cabmeter.functions.timeparse import parse_pickup_text
from cabmeter.operators.exported_model import ExportedModel, score

LONG_LABEL = "Long trip: 30 minutes or more"
SHORT_LABEL = "Short trip: under 30 minutes"

REQUEST_FIELDS = (
    "trip_number", "pickup_datetime", "trip_distance", "passenger_count", "vendor_id", "ratecode_id",
    "pu_location_id", "do_location_id",
)

REQUEST_FEATURE_COLUMNS = (
    "trip_number", "trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek", "is_weekend",
    "airport_trip", "VendorID", "RatecodeID", "PULocationID", "DOLocationID",
)

SCORE_COLUMNS = (
    "prediction_label", "predicted_long_trip_class", "long_trip_probability", "long_trip_probability_percent",
)


def parsed_pickups(requests: DataFrame) -> DataFrame:
    return requests.select("trip_number", "pickup_datetime", parse_pickup_text("pickup_datetime").alias("pickup_ts"))


def feature_columns(requests: DataFrame) -> list[Column]:
    """The ten model inputs of a request, named as in training."""
    ts = parse_pickup_text("pickup_datetime")
    dow = tc.pickup_dayofweek(ts)
    dtypes = {f.name: f.dataType for f in requests.schema.fields}
    return [
        tc.nan_to_null(F.col("trip_distance").cast("double")).alias("trip_distance"),
        F.col("passenger_count").cast("long").alias("passenger_count"),
        tc.pickup_hour(ts).alias("pickup_hour"),
        dow.alias("pickup_dayofweek"),
        tc.is_weekend(dow).alias("is_weekend"),
        tc.airport_trip("pu_location_id", "do_location_id").alias("airport_trip"),
        tc.integer_text("vendor_id", dtypes.get("vendor_id")).alias("VendorID"),
        tc.integer_text("ratecode_id", dtypes.get("ratecode_id")).alias("RatecodeID"),
        tc.integer_text("pu_location_id", dtypes.get("pu_location_id")).alias("PULocationID"),
        tc.integer_text("do_location_id", dtypes.get("do_location_id")).alias("DOLocationID"),
    ]


def request_features(requests: DataFrame, carry: tuple[str, ...] = ("trip_number",)) -> DataFrame:
    """One row per request: ``carry`` columns and the ten model inputs."""
    return requests.select(*carry, *feature_columns(requests))


def score_columns(probability: Column) -> list[Column]:
    """Label text, class, probability to 4 decimals and a percent string."""
    cls = (probability > F.lit(0.5)).cast("int")
    return [
        F.when(cls == 1, F.lit(LONG_LABEL)).otherwise(F.lit(SHORT_LABEL)).alias("prediction_label"),
        cls.alias("predicted_long_trip_class"),
        tc.round_half_up(probability, 4).alias("long_trip_probability"),
        F.format_string("%.2f%%", probability * F.lit(100.0)).alias("long_trip_probability_percent"),
    ]


def finish_scores(df: DataFrame, keep: list[str], probability_col: str = "probability") -> DataFrame:
    return df.select(*keep, *score_columns(F.col(probability_col)))


def score_requests(requests: DataFrame, model: ExportedModel) -> DataFrame:
    """Request fields unchanged plus the score columns of an exported model."""
    carried = [F.col(c).alias(f"_request_{c}") for c in REQUEST_FIELDS]
    feats = requests.select(*carried, *feature_columns(requests))
    scored = score(feats, model, [f"_request_{c}" for c in REQUEST_FIELDS])
    return scored.select(
        *[F.col(f"_request_{c}").alias(c) for c in REQUEST_FIELDS], *score_columns(F.col("probability"))
    )
