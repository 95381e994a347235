"""Descriptive tables of clean trips.

All of these are global or low-cardinality aggregates.  Spark computes them
with partial (map-side) aggregation, so each task ships one small row per
group and the skew of the input (one pickup zone holding a large share of
the rows) never concentrates work on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import trip_columns as tc
from cabmeter.operators import cleaning, quantiles

CLASS_LABELS = ((0, "Under 30 minutes"), (1, "30+ minutes"))

HISTOGRAM_BINS = 60


def flag_clean(raw: DataFrame, bounds: cleaning.CleaningBounds = cleaning.DEFAULT_BOUNDS) -> DataFrame:
    """Raw rows with ``trip_duration_min``, ``long_trip`` and an ``is_clean`` flag.

    Lets one scan of the raw table feed aggregates over both raw and clean rows.
    """
    df = cleaning.with_duration(raw)
    return df.withColumn("is_clean", cleaning.passes_all(bounds)).withColumn(
        "long_trip", tc.long_trip("trip_duration_min")
    )


def _summary_aggs(exact: bool, accuracy: int) -> list[Column]:
    clean = F.col("is_clean")
    aggs = [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.avg(F.when(clean, F.col("long_trip"))).alias("_rate"),
    ]
    if not exact:
        dur = F.when(clean, F.col("trip_duration_min"))
        dist = F.when(clean, tc.nan_to_null("trip_distance"))
        aggs += [
            F.percentile_approx(dur, 0.5, accuracy).cast("double").alias("approx_median_trip_duration_min"),
            F.percentile_approx(dist, 0.5, accuracy).cast("double").alias("approx_median_trip_distance"),
        ]
    return aggs


def _median_columns(rows: DataFrame, dur: str, dist: str) -> list[Column]:
    """Exact medians of duration and distance of ``rows`` as literal columns."""
    med = quantiles.exact_medians(rows, ["trip_duration_min", "trip_distance"])
    return [
        F.lit(med["trip_duration_min"]).cast("double").alias(dur),
        F.lit(med["trip_distance"]).cast("double").alias(dist),
    ]


def dataset_summary(
    raw: DataFrame,
    sample_size: int = 0,
    bounds: cleaning.CleaningBounds = cleaning.DEFAULT_BOUNDS,
) -> DataFrame:
    """One row of raw, clean and modelled counts, long-trip rate and exact medians.

    With ``sample_size`` 0 (or at least the clean count) the modelled rows are
    all clean rows and the rate and medians describe them.  The medians are
    found by distributed selection (see ``quantiles``), not in one task.
    """
    flagged = flag_clean(raw, bounds)
    agg = flagged.agg(*_summary_aggs(True, 0))
    clean = cleaning.clean_trips(raw, bounds)
    agg = agg.select("*", *_median_columns(clean, "median_trip_duration_min", "median_trip_distance"))
    return _finish_summary(agg, sample_size, "median_trip_duration_min", "median_trip_distance", True)


def approx_dataset_summary(
    raw: DataFrame,
    accuracy: int = 10000,
    bounds: cleaning.CleaningBounds = cleaning.DEFAULT_BOUNDS,
) -> DataFrame:
    """As ``dataset_summary``, with approximate medians (rank error 1/accuracy) in the same pass."""
    agg = flag_clean(raw, bounds).agg(*_summary_aggs(False, accuracy))
    return _finish_summary(
        agg, 0, "approx_median_trip_duration_min", "approx_median_trip_distance", False
    )


def _finish_summary(agg: DataFrame, sample_size: int, dur: str, dist: str, rounded: bool) -> DataFrame:
    n = F.lit(int(sample_size)).cast("long")
    clean = F.col("clean_rows")
    sample_rows = F.when((n > 0) & (n < clean), n).otherwise(clean)

    def med(name: str) -> Column:
        return (tc.round_half_up(F.col(name), 2) if rounded else F.col(name)).alias(name)

    return agg.select(
        F.col("raw_rows").cast("long").alias("raw_rows"),
        clean.cast("long").alias("clean_rows"),
        sample_rows.cast("long").alias("sample_rows"),
        F.coalesce(tc.round_half_up(F.col("_rate"), 4), F.lit(0.0)).alias("long_trip_rate"),
        med(dur),
        med(dist),
    )


def sample_summary(sample: DataFrame, raw_rows: Column, clean_rows: Column) -> DataFrame:
    """Summary of an already drawn modelling sample (clean trip columns)."""
    return sample.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.avg("long_trip").alias("_rate"),
    ).select(
        raw_rows.cast("long").alias("raw_rows"),
        clean_rows.cast("long").alias("clean_rows"),
        F.col("sample_rows").cast("long"),
        F.coalesce(tc.round_half_up(F.col("_rate"), 4), F.lit(0.0)).alias("long_trip_rate"),
        *_rounded_medians(sample),
    )


def _rounded_medians(rows: DataFrame) -> list[Column]:
    med = quantiles.exact_medians(rows, ["trip_duration_min", "trip_distance"])
    return [
        tc.round_half_up(F.lit(med["trip_duration_min"]).cast("double"), 2).alias("median_trip_duration_min"),
        tc.round_half_up(F.lit(med["trip_distance"]).cast("double"), 2).alias("median_trip_distance"),
    ]


def target_distribution(clean: DataFrame) -> DataFrame:
    """Two rows, short and long, with rows and share; an empty class keeps its row."""
    counts = clean.agg(
        F.count_if(F.col("long_trip") == 0).alias("n0"),
        F.count_if(F.col("long_trip") == 1).alias("n1"),
    )
    total = F.col("n0") + F.col("n1")
    rows = F.array(
        *[
            F.struct(
                F.lit(value).cast("int").alias("target_value"),
                F.lit(label).alias("label"),
                F.col(f"n{value}").cast("long").alias("rows"),
                tc.round_half_up(tc.safe_ratio(F.col(f"n{value}"), total), 4).alias("share"),
            )
            for value, label in CLASS_LABELS
        ]
    )
    return counts.select(F.inline(rows))


def hourly_long_trip_rate(clean: DataFrame) -> DataFrame:
    """Mean of ``long_trip`` per pickup hour that occurs, unrounded."""
    return clean.groupBy("pickup_hour").agg(F.avg("long_trip").alias("long_trip_rate"))


def duration_histogram(clean: DataFrame, bins: int = HISTOGRAM_BINS, column: str = "trip_duration_min") -> DataFrame:
    """Equal-width histogram from the observed minimum to the maximum, empty bins kept.

    The range is a one-row aggregate read on the driver and inlined as
    literals; each task bins its own rows and partial counts are combined per
    bin, so at most ``bins`` groups are shuffled.  The maximum falls in the last bin; a zero-width
    range is widened by 0.5 on each side.
    """
    lo, hi = clean.agg(F.min(column), F.max(column)).collect()[0]
    spark = clean.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, rows bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / float(bins)
    lo_c, hi_c, w_c = F.lit(float(lo)), F.lit(float(hi)), F.lit(float(width))
    idx = F.least(F.floor((F.col(column) - lo_c) / w_c), F.lit(bins - 1)).cast("int")
    counts = clean.select(idx.alias("bin")).groupBy("bin").count()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).select(
        "bin",
        (lo_c + F.col("bin") * w_c).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, hi_c).otherwise(lo_c + (F.col("bin") + 1) * w_c).alias("bin_hi"),
    )
    # At most ``bins`` count rows, so the broadcast is bounded.
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows")
    )


def split_summary(split: DataFrame) -> DataFrame:
    """Rows and long-trip rate of the train and test splits, both always present."""
    counts = split.agg(
        *[
            agg
            for name in ("train", "test")
            for agg in (
                F.count_if(F.col("split") == name).alias(f"{name}_rows"),
                F.count_if((F.col("split") == name) & (F.col("long_trip") == 1)).alias(f"{name}_long"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("split"),
                F.col(f"{name}_rows").cast("long").alias("rows"),
                tc.round_half_up(tc.safe_ratio(F.col(f"{name}_long"), F.col(f"{name}_rows")), 4).alias(
                    "long_trip_rate"
                ),
            )
            for name in ("train", "test")
        ]
    )
    return counts.select(F.inline(rows))


def split_summary_from_quotas(quotas: DataFrame, label: str = "long_trip") -> DataFrame:
    """The split summary of a stratified split, from its per-class quotas alone.

    A stratified split meets its quotas exactly, so its sizes and rates follow
    from one aggregate of class counts without drawing the split.
    """
    totals = quotas.agg(
        F.sum("train_quota").alias("train_rows"),
        F.sum(F.when(F.col(label) == 1, F.col("train_quota"))).alias("train_long"),
        F.sum("quota").alias("test_rows"),
        F.sum(F.when(F.col(label) == 1, F.col("quota"))).alias("test_long"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("split"),
                F.coalesce(F.col(f"{name}_rows"), F.lit(0)).cast("long").alias("rows"),
                tc.round_half_up(tc.safe_ratio(F.col(f"{name}_long"), F.col(f"{name}_rows")), 4).alias(
                    "long_trip_rate"
                ),
            )
            for name in ("train", "test")
        ]
    )
    return totals.select(F.inline(rows))


def zone_long_trip_rate(clean: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Trips, long trips, long-trip rate and share of all trips per zone.

    One zone can hold a large share of all trips; the partial aggregation
    counts each task's rows per zone before the shuffle, so the hot zone
    costs one small row per task, not its rows.
    """
    per_zone = clean.groupBy(zone).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("long_trip").cast("long").alias("long_trips")
    )
    # One row per zone is gathered to add the total, so that trips are read once.
    gathered = per_zone.agg(
        F.sum("trips").alias("_all"), F.collect_list(F.struct(zone, "trips", "long_trips")).alias("_zones")
    )
    return gathered.select("_all", F.inline("_zones")).select(
        F.col(zone).alias("zone"),
        F.col("trips").cast("long").alias("trips"),
        "long_trips",
        (F.col("long_trips") / F.col("trips")).alias("long_trip_rate"),
        (F.col("trips") / F.col("_all")).alias("share_of_trips"),
    )


def weekday_hour_long_trip_rate(clean: DataFrame) -> DataFrame:
    """Trips and long-trip rate per (weekday, pickup hour) cell that occurs."""
    return clean.groupBy("pickup_dayofweek", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("long_trip").alias("long_trip_rate")
    ).select(
        "pickup_dayofweek", "pickup_hour", F.col("trips").cast("long").alias("trips"), "long_trip_rate"
    )


def probability_calibration(scored: DataFrame, bins: int = 10, probability: str = "probability",
                            label: str = "long_trip") -> DataFrame:
    """Reliability table: rows, mean predicted probability and observed rate per
    fixed-width probability bin (bin b covers [b/bins, (b+1)/bins), 1.0 in the last)."""
    b = F.least(F.floor(F.col(probability) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    ).select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_lo"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_hi"),
        F.col("rows").cast("long").alias("rows"),
        "mean_probability",
        "observed_rate",
    )


RARE_PAIR = "other"


def zone_pair_long_trip_rate(clean: DataFrame, min_trips: int = 50) -> DataFrame:
    """Trips and long-trip rate per (pickup zone, dropoff zone) route.

    Routes with fewer than ``min_trips`` trips are pooled into one ``other``
    row, so that the table shows where route effects are well supported.
    Both steps are aggregates: per route with map-side combining (at most one
    row per zone pair and task), then over the small per-route table.
    """
    routes = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("long_trip").alias("long_trips")
    )
    rare = F.col("trips") < F.lit(min_trips)
    labelled = routes.select(
        F.when(rare, F.lit(RARE_PAIR)).otherwise(F.col("PULocationID")).alias("pickup_zone"),
        F.when(rare, F.lit(RARE_PAIR)).otherwise(F.col("DOLocationID")).alias("dropoff_zone"),
        "trips",
        "long_trips",
    )
    pooled = labelled.groupBy("pickup_zone", "dropoff_zone").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("long_trips").cast("long").alias("long_trips")
    )
    return pooled.select(
        "pickup_zone", "dropoff_zone", "trips", "long_trips",
        (F.col("long_trips") / F.col("trips")).alias("long_trip_rate"),
    )


def zone_duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trips, approximate median and 90th-percentile duration per pickup zone.

    Each task keeps one bounded sketch per zone, also for the zone that holds a
    large share of all trips.  Ranks are off by at most ``1 / accuracy`` of the
    zone's trips.
    """
    both = F.percentile_approx("trip_duration_min", [0.5, 0.9], accuracy)
    return clean.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), both.alias("_q")).select(
        "PULocationID",
        "trips",
        F.col("_q")[0].cast("double").alias("approx_median_duration_min"),
        F.col("_q")[1].cast("double").alias("approx_p90_duration_min"),
    )
