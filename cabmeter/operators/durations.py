"""Durations to expect, from past trips that are comparable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import nan_to_null

#: What trips of a group share, closest likeness first.
GROUPS = {
    "route": ("PULocationID", "DOLocationID", "miles"),
    "hour": ("pickup_hour", "miles"),
    "distance": ("miles",),
}
MIN_TRIPS = 50


def _group_keys() -> list[Column]:
    """Name and key of each group that a row belongs to; the key is NULL where a field is missing."""
    miles = F.floor(nan_to_null(F.col("trip_distance").cast("double"))).cast("string")
    field = lambda n: miles if n == "miles" else F.col(n).cast("string")
    return [
        F.struct(F.lit(i).alias("place"), F.lit(name).alias("group"), F.concat(
            F.lit(name), *[F.concat(F.lit(":"), field(n)) for n in fields]
        ).alias("key"))
        for i, (name, fields) in enumerate(GROUPS.items())
    ]


def values_at_ranks(counts: DataFrame, seconds: DataFrame, ranks: dict[str, Column]) -> DataFrame:
    """The exact ``minutes`` at given ranks (from 1) within each ``key``, which has ``n`` rows.

    ``counts`` has the ``rows`` of each ``key``, ``second`` and ``minutes``; ``seconds``
    how many each second of the wanted keys has ``held``.  The seconds that hold the ranks
    are found first; only durations within these are put in order.  So no task gathers more
    than the seconds of the longest duration or the instants of one second, however
    many rows share a key.
    """
    so_far = Window.partitionBy("key").orderBy("second")
    seconds = seconds.withColumn("before", F.sum("held").over(so_far) - F.col("held"))
    holds = F.lit(False)
    for rank in ranks.values():
        holds = holds | ((F.col("before") < rank) & (rank <= F.col("before") + F.col("held")))
    within = Window.partitionBy("key", "second").orderBy("minutes")
    placed = counts.join(seconds.where(holds).select("key", "second", "n", "before"), ["key", "second"]).withColumn(
        "upto", F.col("before") + F.sum("rows").over(within)
    )
    return placed.groupBy("key").agg(
        *[F.min(F.when(F.col("upto") >= rank, F.col("minutes"))).alias(name) for name, rank in ranks.items()]
    )


def expected_durations(requests: DataFrame, trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Typical and slow duration of the past trips that are comparable to each request.

    ``requests`` has ``trip_number`` and the model inputs, ``trips`` are clean trips.
    A request is compared with the closest of its ``GROUPS`` that has ``min_trips``
    trips; without one it gets no estimate.  The typical duration is the exact
    median, the slow one is not exceeded by nine of ten trips.
    """
    past = trips.select(F.col("trip_duration_min").alias("minutes"), F.inline(F.array(*_group_keys()))).where("key is not null")
    # Counted per duration before anything is gathered by key, as many trips share a key.
    counts = past.groupBy("key", F.floor(F.col("minutes") * 60).alias("second"), "minutes").agg(F.count("*").alias("rows"))
    held = counts.groupBy("key", "second").agg(F.sum("rows").alias("held"))
    sizes = held.groupBy("key").agg(F.sum("held").alias("n")).where(F.col("n") >= min_trips)
    asked = requests.select("trip_number", F.inline(F.array(*_group_keys()))).join(sizes, "key")
    chosen = asked.groupBy("trip_number").agg(F.min(F.struct("place", "group", "key", "n")).alias("c")).select("trip_number", "c.*")
    n = F.col("n")
    ranks = {"lower": F.floor((n + 1) / 2), "upper": F.floor(n / 2) + 1, "slow": F.floor((n * 9 + 9) / 10)}
    durations = values_at_ranks(counts, held.join(chosen.select("key", "n").distinct(), "key"), ranks)
    return requests.select("trip_number").join(chosen.join(durations, "key"), "trip_number", "left").select(
        "trip_number", F.col("group").alias("compared_by"), F.col("n").alias("comparable_trips"),
        ((F.col("lower") + F.col("upper")) / 2).alias("typical_duration_min"), F.col("slow").alias("slow_duration_min"),
    )
