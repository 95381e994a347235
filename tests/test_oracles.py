"""Each table job against its plain-SQL statement, run by DuckDB."""

import duckdb
import pytest

from cabmeter.plans import table_queries as q
from cabmeter.plans import table_queries_sql as sql
from helpers import assert_same_rows

TABLES = ("taxi_trips", "trip_requests", "model_terms", "holdout_scores")

CHECKED = [
    "hourly_long_trip_rate", "clean_trips", "model_inputs", "cleaning_audit", "rejected_trips",
    "filter_pickup_month", "filter_duration", "filter_distance", "filter_passengers", "filter_positive_fare",
    "filter_positive_total", "filter_standard_ratecode", "filter_pickup_zone", "filter_dropoff_zone",
    "trip_duration", "pickup_hour", "pickup_dayofweek", "is_weekend", "airport_trip", "long_trip_label",
    "categorical_ids", "dataset_summary", "target_distribution", "duration_histogram", "split_summary",
    "balanced_class_weights", "majority_baseline", "bucket_rare_categories", "confusion_matrix", "accuracy",
    "precision", "recall", "roc_auc", "model_comparison", "classification_report", "coefficient_summary",
    "top_coefficients", "predict_class_and_probability", "zone_long_trip_rate", "weekday_hour_long_trip_rate",
    "probability_calibration", "zone_pair_long_trip_rate", "evaluate_exported_model", "audit_with_sample", "parse_pickup_text", "request_features", "score_trips", "score_trip_requests", "impute_median", "impute_mode", "one_hot_encode",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(name, spark, tables_dir, duck):
    job = getattr(q, name)
    statement = getattr(sql, name.upper() + "_SQL")
    got = job(spark, tables_dir)
    expected = duck.execute(statement)
    assert [d[0] for d in expected.description] == got.columns
    assert_same_rows([tuple(r) for r in got.collect()], expected.fetchall())
