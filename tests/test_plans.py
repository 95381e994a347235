"""Physical plans: filters reach the scan, no Python runs per row, no window
gathers trip rows into one task."""

import contextlib
import io
import json

import pytest

from cabmeter.operators import cleaning
from cabmeter.plans import table_queries as q

PYTHON_NODES = ("BatchEvalPythonExec", "ArrowEvalPythonExec", "MapInPandasExec", "FlatMapGroupsInPandasExec",
                "PythonMapInArrowExec", "AggregateInPandasExec", "WindowInPandasExec")

# Jobs that scan trip-sized tables and return lazily.
LAZY = [
    "hourly_long_trip_rate", "cleaning_audit", "rejected_trips", "filter_distance", "trip_duration",
    "categorical_ids", "model_inputs", "dataset_summary", "approx_dataset_summary", "target_distribution",
    "duration_histogram", "exact_sample", "scatter_sample", "stratified_split", "split_summary",
    "audit_with_sample", "confusion_matrix", "roc_auc", "approx_roc_auc", "classification_report",
    "model_comparison", "predict_class_and_probability", "parse_pickup_text", "request_features",
    "score_trips", "impute_median", "standard_scale", "impute_mode", "one_hot_encode", "assemble_features",
    "balanced_class_weights", "majority_baseline",
]


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_no_unpartitioned_window(name, spark, data_root):
    nodes = _nodes(getattr(q, name)(spark, f"{data_root}/sf0.001"))
    classes = [n["class"].rsplit(".", 1)[-1] for n in nodes]
    assert not set(classes) & set(PYTHON_NODES)
    for n in nodes:
        if n["class"].endswith("WindowExec"):
            assert n["partitionSpec"], f"{name} has a window without partitioning"


def test_cleaning_rules_reach_the_parquet_scan(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    plan = _formatted(cleaning.clean_trips(raw))
    for pushed in ("GreaterThanOrEqual(trip_distance,0.1)", "LessThanOrEqual(passenger_count,6)",
                   "GreaterThan(fare_amount,0.0)", "LessThanOrEqual(DOLocationID,265)",
                   "LessThan(tpep_pickup_datetime,2024-02-01T00:00)"):
        assert pushed in plan


def test_hourly_rate_reads_only_needed_columns(spark, data_root):
    plan = _formatted(q.hourly_long_trip_rate(spark, f"{data_root}/sf0.001"))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("tip_amount" not in r and "store_and_fwd_flag" not in r for r in read)
