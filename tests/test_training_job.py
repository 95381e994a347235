"""The whole training job on the smallest table folder, checked against its laws."""

import json
import math
import tempfile
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from cabmeter.operators import cleaning, modeling, sampling
from cabmeter.plans import training


@pytest.fixture(scope="module")
def run(spark, data_root):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    settings = training.TrainingSettings(sample_size=2000)
    result = training.train(spark, raw, work, settings)
    paths = training.write_outputs(spark, raw, result, settings, f"{work}/reports", f"{work}/model", "sf0.001")
    return spark, raw, result, paths


def test_counts_follow_the_sample_and_split_rules(run):
    spark, raw, result, _ = run
    row = training.outcome_row(result).collect()[0]
    clean_rows = cleaning.clean_trips(raw).count()
    assert row.raw_rows == raw.count() and row.clean_rows == clean_rows
    assert row.sample_rows == min(2000, clean_rows)
    assert row.test_rows == math.ceil(0.2 * row.sample_rows)
    assert row.train_rows + row.test_rows == row.sample_rows
    quotas = {r.long_trip: r.quota for r in sampling.split_quotas(result.modelled).collect()}
    assert row.test_long_trips == quotas[1]


def test_models_are_compared_on_the_test_split(run):
    _, _, result, _ = run
    comp = {r.model: r for r in result.comparison.collect()}
    base, lr = comp[modeling.BASELINE_NAME], comp[modeling.MODEL_NAME]
    assert (base.precision, base.recall, base.f1, base.roc_auc) == (0.0, 0.0, 0.0, 0.5)
    assert lr.f1 > base.f1 and lr.roc_auc >= 0.8


def test_outputs_are_written_and_read_back(run):
    spark, _, result, paths = run
    audit = spark.read.option("header", True).csv(paths["preprocessing_audit"]).collect()
    assert [r.step for r in audit][-1] == "13_model_sample" and len(audit) == 13
    assert spark.read.option("header", True).csv(paths["model_metrics"]).count() == 2
    coefs = spark.read.option("header", True).csv(paths["model_coefficients"]).collect()
    values = [abs(float(r.coefficient)) for r in coefs]
    assert values == sorted(values, reverse=True)
    summary = json.loads(next(Path(paths["metrics"]).glob("*.json")).read_text())
    assert summary["dataset"]["sample_rows"] == 2000
    assert [r["row_label"] for r in summary["classification_report"]][0] == "Under 30 min"
    reloaded = PipelineModel.load(paths["model"])
    a = modeling.predict(reloaded, result.modelled, ["trip_id"]).agg({"probability": "sum"}).collect()[0][0]
    b = modeling.predict(result.model.pipeline, result.modelled, ["trip_id"]).agg({"probability": "sum"}).collect()[0][0]
    assert a == pytest.approx(b, rel=1e-12)
