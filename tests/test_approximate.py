"""Rank bounds of the approximate medians over the sf0.01 trips."""

from pyspark.sql import functions as F

from cabmeter.plans import table_queries as q


def _within_rank(rows, column, value, tolerance=0.001):
    n = rows.where(F.col(column).isNotNull()).count()
    below = rows.where(F.col(column) < value).count()
    at_most = rows.where(F.col(column) <= value).count()
    present = at_most > below
    # Some position of the value in sorted order lies within tolerance * n of the middle.
    return present and below - tolerance * n <= 0.5 * n <= at_most + tolerance * n


def test_approx_summary_medians_are_close_in_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    row = q.approx_dataset_summary(spark, folder).collect()[0]
    clean = q.clean_trips(spark, folder)
    assert _within_rank(clean, "trip_duration_min", row.approx_median_trip_duration_min)
    assert _within_rank(clean, "trip_distance", row.approx_median_trip_distance)


def test_approx_fill_values_are_close_in_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = q.model_inputs(spark, folder)
    for r in q.approx_impute_median(spark, folder).collect():
        assert _within_rank(rows, r.feature, r.fill_value), r.feature


def test_approx_auc_is_within_its_stated_error(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        exact = {r.model: r.roc_auc for r in q.roc_auc(spark, f"{data_root}/{folder}").collect()}
        approx = {r.model: r.approx_roc_auc for r in q.approx_roc_auc(spark, f"{data_root}/{folder}").collect()}
        assert exact.keys() == approx.keys()
        for model, value in exact.items():
            # The exact value is rounded to 4 decimals; allow for that rounding too.
            assert abs(approx[model] - value) <= 0.005 + 0.00005, (folder, model)
