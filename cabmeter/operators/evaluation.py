"""Evaluation of scored rows: confusion counts, metrics, ROC-AUC, class report.

Input rows carry an actual class, a predicted class and a score, plus any
grouping columns (for example the model name).  Class 1 is the positive
class, every row counts once and metrics are rounded to 4 decimals.

The confusion counts of every group come from one aggregate with partial
aggregation, so the cost is one pass over the rows and one tiny shuffle.
The exact ROC-AUC first collapses tied scores, then counts, for every
distinct score, the negatives with a lower score.  Those running counts are
computed per value bucket (a window over one bucket's distinct scores) plus
an offset per bucket (a window over at most ``AUC_BUCKETS`` rows per group),
so no window ever spans all the rows of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import round_half_up, safe_ratio

AUC_BUCKETS = 128

# Quantile points per class and sketch accuracy of the approximate ROC-AUC.
# The area is the mean, over positive-score quantiles, of the share of
# negative-score quantiles below them (ties half); its error stays under
# about 3 / APPROX_AUC_POINTS + 2 / APPROX_AUC_ACCURACY.
APPROX_AUC_POINTS = 1000
APPROX_AUC_ACCURACY = 20000

REPORT_LABELS = ("Under 30 min", "30+ min", "accuracy", "macro avg", "weighted avg")


def _r4(c: Column) -> Column:
    return round_half_up(c, 4)


def confusion_counts(
    scored: DataFrame, keys: list[str], actual: str = "y_true", predicted: str = "y_pred"
) -> DataFrame:
    """tp, fn, fp, tn and n per group."""
    y, p = F.col(actual), F.col(predicted)
    aggs = [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    ]
    return scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)


def confusion_matrix(
    scored: DataFrame, keys: list[str], actual: str = "y_true", predicted: str = "y_pred"
) -> DataFrame:
    """Four rows per group, actual by predicted class; empty cells count 0."""
    cells = F.array(
        *[
            F.struct(
                F.lit(a).cast("int").alias("actual"),
                F.lit(p).cast("int").alias("predicted"),
                F.col(name).cast("long").alias("rows"),
            )
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    counts = confusion_counts(scored, keys, actual, predicted)
    return counts.select(*keys, F.inline(cells))


def metric_columns() -> dict[str, Column]:
    """Accuracy, precision, recall and F1 from tp, fn, fp, tn and n, unrounded."""
    tp, fn, fp, tn, n = (F.col(c) for c in ("tp", "fn", "fp", "tn", "n"))
    return {
        "accuracy": safe_ratio(tp + tn, n),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(
    scored: DataFrame, keys: list[str], actual: str = "y_true", predicted: str = "y_pred"
) -> DataFrame:
    """Accuracy, precision, recall and F1 per group, rounded to 4 decimals."""
    counts = confusion_counts(scored, keys, actual, predicted)
    return counts.select(*keys, *[_r4(c).alias(name) for name, c in metric_columns().items()])


def roc_auc(
    scored: DataFrame,
    keys: list[str],
    actual: str = "y_true",
    score: str = "y_score",
    buckets: int = AUC_BUCKETS,
) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half, unrounded.

    NULL for a group whose rows hold only one class.
    """
    y = F.col(actual)
    per_score = scored.groupBy(*keys, score).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    stats_aggs = [
        F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 10 * buckets).alias("_bounds"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ]
    stats = per_score.groupBy(*keys).agg(*stats_aggs) if keys else per_score.agg(*stats_aggs)
    # One row per group, with at most ``buckets`` numbers.
    stats = F.broadcast(stats)
    joined = per_score.join(stats, keys) if keys else per_score.crossJoin(stats)
    # The bucket is the number of lower bounds.  They are in order, so it is found by halving.
    joined = joined.where(F.col("_bounds").isNotNull()).withColumn("_bucket", F.lit(0))
    for step in (1 << i for i in reversed(range(buckets.bit_length()))):
        passed = F.get("_bounds", F.col("_bucket") + (step - 1)) < F.col(score)
        joined = joined.withColumn("_bucket", F.col("_bucket") + F.when(passed, step).otherwise(0))
    joined = joined.drop("_bounds")
    bucket_keys = [*keys, "_bucket"]
    bucket_neg = joined.groupBy(*bucket_keys).agg(F.sum("_neg").alias("_bneg"))
    before_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.withColumn("_offset", F.coalesce(F.sum("_bneg").over(before_bucket), F.lit(0)))
    within = Window.partitionBy(*bucket_keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    lower = joined.join(offsets.drop("_bneg"), bucket_keys).withColumn(
        "_below", F.col("_offset") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    )
    # Twice the pair count is an integer: pos * (2 * negatives below + tied negatives).
    # Decimals, as the product of two large counts exceeds 64 bits.
    whole = lambda c: c.cast("decimal(18,0)")
    twice = whole(F.col("_pos")) * whole(F.lit(2) * F.col("_below") + F.col("_neg"))
    aggs = [F.sum(twice).alias("_twice"), F.first("_p").alias("_p"), F.first("_n").alias("_n")]
    summed = lower.groupBy(*keys).agg(*aggs) if keys else lower.agg(*aggs)
    pairs = F.col("_p").cast("double") * F.col("_n").cast("double")
    auc = F.when(pairs > 0, F.col("_twice").cast("double") / (F.lit(2.0) * pairs))
    return summed.select(*keys, auc.alias("roc_auc"))


def approx_roc_auc(
    scored: DataFrame,
    keys: list[str],
    actual: str = "y_true",
    score: str = "y_score",
    points: int = APPROX_AUC_POINTS,
    accuracy: int = APPROX_AUC_ACCURACY,
) -> DataFrame:
    """Approximate ROC-AUC per group from quantile sketches of each class's scores.

    One aggregate pass builds a bounded sketch per class and group, whatever
    the number of rows; the area is then computed from the two quantile
    arrays.  NULL when a group holds only one class.
    """
    y, s = F.col(actual), F.col(score)
    probs = [(i + 0.5) / points for i in range(points)]
    aggs = [
        F.percentile_approx(F.when(y == 1, s), probs, accuracy).alias("_pq"),
        F.percentile_approx(F.when(y == 0, s), probs, accuracy).alias("_nq"),
        F.count_if(y == 1).alias("_p"),
        F.count_if(y == 0).alias("_n"),
    ]
    sketches = scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)
    area = F.aggregate(
        F.col("_pq"),
        F.lit(0.0),
        lambda acc, x: acc
        + F.size(F.filter(F.col("_nq"), lambda v: v < x)).cast("double")
        + F.lit(0.5) * F.size(F.filter(F.col("_nq"), lambda v: v == x)).cast("double"),
    ) / F.lit(float(points) * float(points))
    return sketches.select(
        *keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0), area).alias("approx_roc_auc")
    )


def model_comparison(
    scored: DataFrame,
    keys: list[str],
    actual: str = "y_true",
    predicted: str = "y_pred",
    score: str = "y_score",
) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC-AUC per group, 4 decimals."""
    metrics = binary_metrics(scored, keys, actual, predicted)
    auc = roc_auc(scored, keys, actual, score).select(*keys, _r4(F.col("roc_auc")).alias("roc_auc"))
    out = metrics.join(auc, keys) if keys else metrics.crossJoin(auc)
    return out.select(*keys, "accuracy", "precision", "recall", "f1", "roc_auc")


def classification_report(
    scored: DataFrame, keys: list[str], actual: str = "y_true", predicted: str = "y_pred"
) -> DataFrame:
    """Five rows per group: each class, accuracy, macro and weighted averages."""
    tp, fn, fp, tn, n = (F.col(c) for c in ("tp", "fn", "fp", "tn", "n"))
    p0, r0, f0, s0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp), tn + fp
    p1, r1, f1, s1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn), tp + fn
    acc = safe_ratio(tp + tn, n)

    def row(label: str, precision, recall, f1_score, support) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"),
            (_r4(precision) if precision is not None else F.lit(None).cast("double")).alias("precision"),
            (_r4(recall) if recall is not None else F.lit(None).cast("double")).alias("recall"),
            _r4(f1_score).alias("f1_score"),
            support.cast("long").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return safe_ratio(a * s0 + b * s1, n)

    rows = F.array(
        row(REPORT_LABELS[0], p0, r0, f0, s0),
        row(REPORT_LABELS[1], p1, r1, f1, s1),
        row(REPORT_LABELS[2], None, None, acc, n),
        row(REPORT_LABELS[3], (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row(REPORT_LABELS[4], weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return confusion_counts(scored, keys, actual, predicted).select(*keys, F.inline(rows))


def subgroup_error_rates(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Missed long trips and false alarms per borough, pickup zone, and zone and hour.

    ``scored`` has ``PULocationID``, ``pickup_hour``, ``long_trip`` and
    ``predicted_class``; ``zones`` has ``zone_id`` and ``borough``.  Trips are
    counted once per zone and hour; boroughs and zones add these counts up.  A
    rate without trips to share is NULL, and so is the borough of unknown zones.
    """
    long, flagged = F.col("long_trip") == 1, F.col("predicted_class") == 1
    cells = scored.groupBy("PULocationID", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(long).alias("long_trips"),
        F.count_if(long & ~flagged).alias("missed"), F.count_if(~long & flagged).alias("alarms"),
    )
    named = zones.select(F.col("zone_id").cast("string").alias("PULocationID"), "borough")
    zone, hour = F.col("PULocationID"), F.col("pickup_hour")
    level = lambda name, z, h: F.struct(
        F.lit(name).alias("level"), z.cast("string").alias("zone"), h.cast("int").alias("hour")
    )
    levels = F.array(
        level("borough", F.lit(None), F.lit(None)), level("zone", zone, F.lit(None)), level("zone_hour", zone, hour)
    )
    summed = (
        cells.join(named, "PULocationID", "left").withColumn("_at", F.explode(levels))
        .groupBy("_at.level", "borough", "_at.zone", "_at.hour")
        .agg(*[F.sum(c).alias(c) for c in ("trips", "long_trips", "missed", "alarms")])
    )
    short = F.col("trips") - F.col("long_trips")
    return summed.select(
        "level", "borough", F.col("zone").alias("PULocationID"), F.col("hour").alias("pickup_hour"), "trips", "long_trips",
        F.when(F.col("long_trips") > 0, F.col("missed") / F.col("long_trips")).alias("miss_rate"),
        F.when(short > 0, F.col("alarms") / short).alias("false_alarm_rate"),
    )
