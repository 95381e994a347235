"""Weather and street events at the pickup of each trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import DEFAULT_BOUNDS, CleaningBounds


def _hour(time: str | Column) -> Column:
    """Hours since 1970 on the clock."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def _hours(start: str, end: str, bounds: CleaningBounds) -> Column:
    """Hours of the reporting period that a span touches; a NULL end is open."""
    day = lambda bound: F.unix_date(F.to_date(F.lit(bound))) * 24
    first = F.greatest(_hour(start), day(bounds.period_start))
    last = F.least(_hour(end), day(bounds.period_end) + 23)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def add_conditions(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, events: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Clean trips with the borough, its latest weather reading and the open events.

    Readings and events are gathered per hour first.  Every trip then meets one
    short list by equal keys, and no row is multiplied.  ``bounds`` must be those
    that the trips were cleaned with.
    """
    reading = F.struct("observed_at", "reading_id", "temperature_c", "precipitation_mm", "sky")
    follows = F.lead("observed_at").over(Window.partitionBy("borough").orderBy("observed_at", "reading_id"))
    readings = (
        weather.where("borough is not null and observed_at is not null").withColumn("until", follows)
        .select("borough", _hours("observed_at", "until", bounds).alias("on_hour"), reading.alias("r"))
        .groupBy("borough", "on_hour").agg(F.collect_list("r").alias("readings"))
    )
    open_on = (
        events.where("zones is not null")
        .select(F.explode(F.array_distinct(F.col("zones").cast("array<string>"))).alias("zone"), "street_event_id", "starts_at", "ends_at")
        .select("zone", _hours("starts_at", "ends_at", bounds).alias("on_hour"), F.struct("street_event_id", "starts_at", "ends_at").alias("e"))
        .groupBy("zone", "on_hour").agg(F.collect_list("e").alias("events"))
    )
    at = lambda end: open_on.select(F.col("zone").alias(f"{end}LocationID"), "on_hour", F.col("events").alias(f"{end}_events"))
    boroughs = zones.select(F.col("zone_id").cast("string").alias("PULocationID"), "borough")
    joined = (
        trips.withColumn("on_hour", _hour("tpep_pickup_datetime")).join(boroughs, "PULocationID", "left").join(readings, ["borough", "on_hour"], "left")
        .join(at("PU"), ["PULocationID", "on_hour"], "left").join(at("DO"), ["DOLocationID", "on_hour"], "left")
    )
    latest = F.expr("array_max(filter(readings, r -> r.observed_at <= tpep_pickup_datetime))")
    both = "concat(coalesce(PU_events, array()), coalesce(DO_events, array()))"
    is_open = "e.starts_at <= tpep_pickup_datetime and (e.ends_at is null or tpep_pickup_datetime < e.ends_at)"
    return joined.withColumn("latest", latest).select(
        *trips.columns, "borough",
        *[F.col(f"latest.{c}").alias(c) for c in ("reading_id", "temperature_c", "precipitation_mm", "sky")],
        F.expr(f"if(PU_events is null and DO_events is null, 0, size(array_distinct(filter({both}, e -> {is_open}))))").cast("bigint").alias("open_events"),
    )
