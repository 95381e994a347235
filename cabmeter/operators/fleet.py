"""Where the vehicles are and how fast they move: trips under way, zone balances and congestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import ntz_literal

HOUR_MICROS = 3_600_000_000
EPOCH = "1970-01-01 00:00:00"
#: Weeks before an hour that tell what is usual then.
USUAL_WEEKS = 4


def _micros(ts: str) -> Column:
    """Microseconds of a zone-less time since 1970."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), F.col(ts))


def _hour(micros: Column) -> Column:
    return F.floor(micros / HOUR_MICROS)


def _hour_start(hour: str) -> Column:
    return F.timestamp_add("HOUR", F.col(hour).cast("int"), ntz_literal(EPOCH)).alias("hour_start")


def vehicles_under_way(trips: DataFrame) -> DataFrame:
    """Vehicles away at the peak and minutes away, per pickup zone and clock hour.

    ``trips`` has ``trip_id``, ``PULocationID`` and the pickup and dropoff times; rows
    with equal ``trip_id`` are one trip.  A trip counts from pickup up to, but not
    including, dropoff, in every hour that it touches.

    Each hour starts with the trips that are already under way, so that hours are
    swept independently and a busy zone spreads over as many tasks as it has hours.
    """
    spans = trips.dropDuplicates(["trip_id"]).select(
        "PULocationID", _micros("tpep_pickup_datetime").alias("begins"), _micros("tpep_dropoff_datetime").alias("ends")
    ).where("begins < ends")
    hours = F.explode(F.sequence(_hour(F.col("begins")), _hour(F.col("ends") - 1)))
    inside = spans.withColumn("hour", hours).select(
        "PULocationID", "hour",
        F.greatest("begins", F.col("hour") * HOUR_MICROS).alias("begins"),
        F.least("ends", (F.col("hour") + 1) * HOUR_MICROS).alias("ends"),
    )
    change = lambda at, vehicles, micros: F.struct(
        F.col(at).alias("at"), F.lit(vehicles).alias("vehicles"), micros.cast("bigint").alias("micros")
    )
    # Changes at one instant are added first: a trip that ends then makes room for one that begins.
    changes = inside.select(
        "PULocationID", "hour", F.inline(F.array(change("begins", 1, F.col("ends") - F.col("begins")), change("ends", -1, F.lit(0))))
    ).groupBy("PULocationID", "hour", "at").agg(F.sum("vehicles").alias("vehicles"), F.sum("micros").alias("micros"))
    so_far = Window.partitionBy("PULocationID", "hour").orderBy("at")
    return (
        changes.withColumn("away", F.sum("vehicles").over(so_far)).groupBy("PULocationID", "hour")
        .agg(F.max("away").alias("peak_vehicles_away"), (F.sum("micros") / 6e7).alias("vehicle_minutes_away"))
        .select("PULocationID", _hour_start("hour"), "peak_vehicles_away", "vehicle_minutes_away")
    )


def vehicle_balance(trips: DataFrame) -> DataFrame:
    """Vehicles leaving and arriving per zone and clock hour, and the zone's running balance.

    Rows with equal ``trip_id`` are one trip.  The balance may be negative, as
    vehicles also come in without a passenger.  Trips are counted per hour before
    any zone is put in order.
    """
    move = lambda zone, ts, out: F.struct(
        F.col(zone).cast("bigint").alias("zone_id"), _hour(_micros(ts)).alias("hour"), F.lit(out).alias("leaves")
    )
    moves = trips.dropDuplicates(["trip_id"]).select(F.inline(F.array(
        move("PULocationID", "tpep_pickup_datetime", True), move("DOLocationID", "tpep_dropoff_datetime", False)
    )))
    hourly = moves.groupBy("zone_id", "hour").agg(
        F.count_if("leaves").alias("vehicles_out"), F.count_if(~F.col("leaves")).alias("vehicles_in")
    )
    so_far = Window.partitionBy("zone_id").orderBy("hour")
    return hourly.select(
        "zone_id", _hour_start("hour"), "vehicles_out", "vehicles_in",
        F.sum(F.col("vehicles_in") - F.col("vehicles_out")).over(so_far).alias("balance"),
    )


def congestion(trips: DataFrame, zones: DataFrame, weeks: int = USUAL_WEEKS) -> DataFrame:
    """Minutes a mile takes per pickup borough and clock hour, against the same hour of the weeks before.

    Trips are summed per hour first.  Each hour then hands its sums on to the same
    weekday and hour of the next ``weeks`` weeks, so that no hour looks for others.
    Trips without a known borough form a group of their own.
    """
    boroughs = zones.select(F.col("zone_id").cast("string").alias("PULocationID"), "borough")
    hourly = trips.withColumn("hour", _hour(_micros("tpep_pickup_datetime"))).join(boroughs, "PULocationID", "left").groupBy(
        "borough", "hour"
    ).agg(F.count("*").alias("trips"), F.sum("trip_duration_min").alias("minutes"), F.sum("trip_distance").alias("miles"))
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week")
    own = lambda c: F.sum(F.when(F.col("week") == 0, F.col(c)))
    past = lambda c: F.sum(F.when(F.col("week") > 0, F.col(c)))
    return (
        hourly.select("*", later).withColumn("hour", F.col("hour") + F.col("week") * 7 * 24).groupBy("borough", "hour")
        .agg(
            own("trips").alias("trips"), (own("minutes") / own("miles")).alias("minutes_per_mile"),
            F.try_divide(past("minutes"), past("miles")).alias("usual_minutes_per_mile"),
        )
        .where("trips is not null")
        .select(
            "borough", _hour_start("hour"), "trips", "minutes_per_mile", "usual_minutes_per_mile",
            (F.col("minutes_per_mile") / F.col("usual_minutes_per_mile")).alias("slowdown"),
        )
    )
