"""Ordered, audited cleaning of raw trip records.

Nine rules run in a fixed order.  A missing value (NULL, or NaN in an amount)
fails the rule that tests it, and bounds include both ends.  The rules are
plain boolean ``Column`` expressions, so Spark fuses them into one filter and
pushes the ones on raw columns into the Parquet scan; only the duration rule,
which needs a derived value, stays above the scan.

The audit counts, for every step, how many rows survive it and all earlier
steps.  It is one global aggregate over the raw rows: each task counts its
own rows and only one small row per task is shuffled, however large the
input.  A row failing several rules is charged to the first one.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import trip_columns as tc
from cabmeter.sources import tables


@dataclass(frozen=True)
class CleaningBounds:
    """Bounds of the cleaning rules; defaults are those of January 2024 trips."""

    period_start: str = "2024-01-01 00:00:00"
    period_end: str = "2024-02-01 00:00:00"
    min_duration_min: float = 1.0
    max_duration_min: float = 180.0
    min_distance: float = 0.1
    max_distance: float = 60.0
    min_passengers: int = 1
    max_passengers: int = 6
    min_ratecode: int = 1
    max_ratecode: int = 6
    min_zone: int = 1
    max_zone: int = 265


DEFAULT_BOUNDS = CleaningBounds()


@dataclass(frozen=True)
class CleaningRule:
    step: str
    description: str
    predicate: Callable[[CleaningBounds], Column]


def _between(name: str, lo, hi) -> Column:
    # NaN compares above every number in Spark, so an upper bound rejects it.
    return (F.col(name) >= F.lit(lo)) & (F.col(name) <= F.lit(hi))


def _positive(name: str) -> Column:
    # NaN > 0 is true in Spark; the NaN test keeps a NaN amount out.
    return (F.col(name) > F.lit(0)) & ~F.isnan(F.col(name))


CLEANING_RULES: tuple[CleaningRule, ...] = (
    CleaningRule(
        "03_filter_pickup_month",
        "Kept trips whose pickup falls in the reporting period.",
        lambda b: (F.col("tpep_pickup_datetime") >= tc.ntz_literal(b.period_start))
        & (F.col("tpep_pickup_datetime") < tc.ntz_literal(b.period_end)),
    ),
    CleaningRule(
        "04_filter_duration",
        "Kept trips that lasted from 1 minute to 3 hours by the meter clock.",
        lambda b: _between("trip_duration_min", b.min_duration_min, b.max_duration_min),
    ),
    CleaningRule(
        "05_filter_distance",
        "Kept trips whose metered miles a city ride can reach.",
        lambda b: _between("trip_distance", b.min_distance, b.max_distance),
    ),
    CleaningRule(
        "06_filter_passengers",
        "Kept trips with a plausible passenger count.",
        lambda b: _between("passenger_count", b.min_passengers, b.max_passengers),
    ),
    CleaningRule(
        "07_filter_positive_fare",
        "Removed trips with a fare that is not above zero.",
        lambda b: _positive("fare_amount"),
    ),
    CleaningRule(
        "08_filter_positive_total",
        "Removed trips with a total amount that is not above zero.",
        lambda b: _positive("total_amount"),
    ),
    CleaningRule(
        "09_filter_standard_ratecode",
        "Kept the standard rate codes.",
        lambda b: _between("RatecodeID", b.min_ratecode, b.max_ratecode),
    ),
    CleaningRule(
        "10_filter_pickup_zone",
        "Kept valid pickup zone ids.",
        lambda b: _between("PULocationID", b.min_zone, b.max_zone),
    ),
    CleaningRule(
        "11_filter_dropoff_zone",
        "Kept valid dropoff zone ids.",
        lambda b: _between("DOLocationID", b.min_zone, b.max_zone),
    ),
)

FIRST_STEP = ("01_raw_load", "Loaded the raw trip columns.")
DURATION_STEP = ("02_derive_duration", "Derived trip_duration_min from pickup and dropoff times.")
FEATURE_STEP = ("12_feature_engineering", "Added the columns that the model reads, and its label.")
SAMPLE_STEP = "13_model_sample"

CATEGORICAL_ID_COLUMNS = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")

CLEAN_TRIP_COLUMNS = (
    "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_duration_min", "trip_distance",
    "passenger_count", "fare_amount", "total_amount", "pickup_hour", "pickup_dayofweek", "is_weekend",
    "airport_trip", "long_trip", "VendorID", "RatecodeID", "PULocationID", "DOLocationID",
)

AUDIT_COLUMNS = (
    "step", "description", "rows_before", "rows_after", "rows_removed", "step_removed_pct",
    "retained_pct_of_raw",
)


def rule(step: str) -> CleaningRule:
    for r in CLEANING_RULES:
        if r.step == step:
            return r
    raise KeyError(step)


def with_duration(raw: DataFrame) -> DataFrame:
    return raw.withColumn(
        "trip_duration_min", tc.duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def rule_flags(bounds: CleaningBounds = DEFAULT_BOUNDS) -> list[Column]:
    """One NULL-safe boolean per rule, true when the row passes it."""
    return [F.coalesce(r.predicate(bounds), F.lit(False)) for r in CLEANING_RULES]


def passes_all(bounds: CleaningBounds = DEFAULT_BOUNDS) -> Column:
    flags = rule_flags(bounds)
    out = flags[0]
    for f in flags[1:]:
        out = out & f
    return out


def apply_rule(raw: DataFrame, step: str, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep the rows that pass one rule, all columns unchanged."""
    if step == "04_filter_duration":
        d = tc.duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
        return raw.where((d >= F.lit(bounds.min_duration_min)) & (d <= F.lit(bounds.max_duration_min)))
    return raw.where(rule(step).predicate(bounds))


def engineer_features(df: DataFrame) -> DataFrame:
    """Calendar, airport, label and categorical-text columns of clean rows."""
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    out = (
        df.withColumn("pickup_hour", tc.pickup_hour("tpep_pickup_datetime"))
        .withColumn("pickup_dayofweek", tc.pickup_dayofweek("tpep_pickup_datetime"))
        .withColumn("is_weekend", tc.is_weekend("pickup_dayofweek"))
        .withColumn("airport_trip", tc.airport_trip("PULocationID", "DOLocationID"))
        .withColumn("long_trip", tc.long_trip("trip_duration_min"))
    )
    for name in CATEGORICAL_ID_COLUMNS:
        out = out.withColumn(name, tc.integer_text(name, dtypes.get(name)))
    return out


def clean_trips(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Apply the nine rules in order and add the model fields.

    ``raw`` holds the trip columns; NaN amounts may still be present, as the
    rules reject them.  The result has the clean trip columns only.
    """
    return _clean(raw, [r.predicate(bounds) for r in CLEANING_RULES])


def clean_monthly_files(raw: DataFrame, month: str, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Clean rows of many monthly files, each under the month of its own file.

    Column ``month`` of ``raw`` names the file of each row as ``YYYY-MM``; a pickup
    outside it, or a name of another form, fails the row.  All other rules are
    those of ``clean_trips``.  The result starts with ``month``.
    """
    in_file = F.substring(F.col("tpep_pickup_datetime").cast("string"), 1, 7) == F.col(month)
    return _clean(raw, [in_file, *(r.predicate(bounds) for r in CLEANING_RULES[1:])], F.col(month).alias("month"))


def _clean(raw: DataFrame, rules: list[Column], *extra: Column) -> DataFrame:
    df = with_duration(raw)
    for passes in rules:
        df = df.where(passes)
    # Cast after filtering, so that the rules on raw columns reach the scan.
    typed = df.select(
        *[
            tables.exact_cast(df, name, target).alias(name)
            for name, target in tables.TRIP_COLUMNS
            if name in CLEAN_TRIP_COLUMNS or name in CATEGORICAL_ID_COLUMNS
        ],
        "trip_duration_min",
        *extra,
    )
    return engineer_features(typed).select(*(["month"] if extra else []), *CLEAN_TRIP_COLUMNS)


def first_failed_step(bounds: CleaningBounds = DEFAULT_BOUNDS) -> Column:
    """Name of the first rule a row fails, NULL for a clean row.

    Needs ``trip_duration_min`` on the row.
    """
    flags = rule_flags(bounds)
    expr = None
    for r, flag in zip(CLEANING_RULES, flags):
        expr = F.when(~flag, F.lit(r.step)) if expr is None else expr.when(~flag, F.lit(r.step))
    return expr


def rejected_trips(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Every raw row that cleaning removes, unchanged, tagged with its first failed rule."""
    cols = raw.columns
    return (
        with_duration(raw)
        .withColumn("failed_step", first_failed_step(bounds))
        .where(F.col("failed_step").isNotNull())
        .select(*cols, "failed_step")
    )


def survivor_counts(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """One row: ``raw_rows`` and ``kept_1`` .. ``kept_9``, the rows passing rules 1..k."""
    flags = rule_flags(bounds)
    aggs = [F.count(F.lit(1)).alias("raw_rows")]
    prefix = None
    for k, flag in enumerate(flags, start=1):
        prefix = flag if prefix is None else prefix & flag
        aggs.append(F.count_if(prefix).alias(f"kept_{k}"))
    return with_duration(raw).agg(*aggs)


def _step_struct(step: str, description: str, before: Column, after: Column, keep: Column | None = None) -> Column:
    raw = F.col("raw_rows")
    removed = before - after
    return F.struct(
        F.lit(step).alias("step"),
        F.lit(description).alias("description"),
        before.cast("long").alias("rows_before"),
        after.cast("long").alias("rows_after"),
        removed.cast("long").alias("rows_removed"),
        F.when(before > 0, tc.round_half_up(F.lit(100.0) * removed / before, 4))
        .otherwise(F.lit(0.0))
        .alias("step_removed_pct"),
        F.when(raw > 0, tc.round_half_up(F.lit(100.0) * after / raw, 4))
        .otherwise(F.lit(0.0))
        .alias("retained_pct_of_raw"),
        (F.lit(True) if keep is None else keep).alias("_keep"),
    )


def audit_from_counts(counts: DataFrame, extra_steps: list[Column] | None = None) -> DataFrame:
    """Turn the one-row survivor counts into the ordered audit table."""
    raw = F.col("raw_rows")
    structs = [
        _step_struct(FIRST_STEP[0], FIRST_STEP[1], raw, raw),
        _step_struct(DURATION_STEP[0], DURATION_STEP[1], raw, raw),
    ]
    before = raw
    for k, r in enumerate(CLEANING_RULES, start=1):
        after = F.col(f"kept_{k}")
        structs.append(_step_struct(r.step, r.description, before, after))
        before = after
    structs.append(_step_struct(FEATURE_STEP[0], FEATURE_STEP[1], before, before))
    structs.extend(extra_steps or [])
    return counts.select(F.inline(F.array(*structs))).where(F.col("_keep")).select(*AUDIT_COLUMNS)


def cleaning_audit(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Twelve rows: rows before, after and removed, and percentages, per step."""
    return audit_from_counts(survivor_counts(raw, bounds))


def sample_step(sample_size: int) -> Column:
    """Audit row of the modelling sample; kept only when 0 < n < clean rows."""
    clean = F.col(f"kept_{len(CLEANING_RULES)}")
    n = F.lit(int(sample_size)).cast("long")
    return _step_struct(
        SAMPLE_STEP,
        "Drew an exact-size random sample of clean trips for modelling.",
        clean,
        n,
        keep=(n > 0) & (n < clean),
    )


def audit_with_sample(raw: DataFrame, sample_size: int, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """The audit plus step 13_model_sample when 0 < sample_size < clean rows."""
    return audit_from_counts(survivor_counts(raw, bounds), [sample_step(sample_size)])
