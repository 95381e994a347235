"""Calibration of a model's scores on trips whose duration is known."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import round_half_up
from cabmeter.session import ensure_checkpoint_dir

#: Scores are compared in steps of a ten-thousandth, so training sees 10,001 of them at most.
SCORE_DIGITS = 4


def calibrate(observed: DataFrame, scored: DataFrame, score: str = "long_trip_probability") -> DataFrame:
    """Add ``calibrated_probability``: the long-trip rate that goes with each score.

    ``observed`` has ``probability`` and ``long_trip`` of known trips.  The rate is
    the non-decreasing function of the score nearest to the trips by least
    squares, so its mean over them is their long-trip rate.  Between the scores of
    known trips it is a straight line, and beyond them it stays level.  NULL
    without known trips.
    """
    ensure_checkpoint_dir(observed.sparkSession)
    counts = observed.groupBy(round_half_up("probability", SCORE_DIGITS).alias("_score")).agg(
        F.avg(F.col("long_trip").cast("double")).alias("_rate"), F.count("*").cast("double").alias("_trips")
    ).checkpoint()
    if counts.isEmpty():
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    curve = IsotonicRegression(
        featuresCol="_score", labelCol="_rate", weightCol="_trips", predictionCol="calibrated_probability"
    ).fit(counts)
    return curve.transform(scored.withColumn("_score", F.col(score))).drop("_score")


def expected_long_trips(calibrated: DataFrame) -> DataFrame:
    """Requests and long trips to expect per pickup zone and planned hour.

    ``calibrated`` has ``PULocationID``, ``pickup_at`` and ``calibrated_probability``.
    Requests without a zone or time are counted under NULL.
    """
    day = F.to_date("pickup_at").cast("timestamp_ntz")
    hour = F.timestamp_add("HOUR", F.hour("pickup_at"), day).alias("hour_start")
    return calibrated.groupBy("PULocationID", hour).agg(
        F.count("*").alias("requests"), F.sum("calibrated_probability").alias("expected_long_trips")
    )
