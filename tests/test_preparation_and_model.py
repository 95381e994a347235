"""Fill values, scaling, rare and unseen levels, weights and the fitted model."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cabmeter.operators import cleaning, modeling, newton, preprocessing
from cabmeter.operators.exported_model import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cabmeter.plans import training

SCHEMA = (
    "trip_id long, trip_distance double, passenger_count long, pickup_hour int, pickup_dayofweek int, "
    "is_weekend int, airport_trip int, VendorID string, RatecodeID string, PULocationID string, "
    "DOLocationID string, long_trip int"
)


def _train(spark, n=400, seed=3):
    rnd = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        dist = float(rnd.gamma(2.0, 2.0))
        zone = ["161", "237", "132"][i % 3] if i % 40 else "7"
        y = int(rnd.random() < 1 / (1 + np.exp(-(dist - 5))))
        rows.append((i, dist, int(1 + i % 3), int(i % 24), int(i % 7), int(i % 7 >= 5), int(zone == "132"),
                     ["1", "2"][i % 2], "1" if i % 17 else "2", zone, ["48", "236"][i % 2], y))
    return spark.createDataFrame(rows, SCHEMA)


def test_median_scale_and_mode(spark):
    rows = [(i, d, 1, 1, 1, 0, 0, v, "1", "1", "1", 0)
            for i, (d, v) in enumerate([(1.0, "2"), (2.0, "10"), (3.0, "2"), (4.0, "10"), (None, None)])]
    df = spark.createDataFrame(rows, SCHEMA)
    fitted = preprocessing.fit_inputs(df)
    assert fitted.medians["trip_distance"] == 2.5
    assert fitted.modes["VendorID"] == "10"
    four = spark.createDataFrame(rows[:4], SCHEMA)
    f4 = preprocessing.fit_inputs(four)
    assert abs(f4.centers["trip_distance"] - 2.5) < 1e-12
    assert abs(f4.scales["trip_distance"] - 1.118034) < 1e-6
    assert f4.scales["passenger_count"] == 1.0  # constant input


def test_rare_and_unseen_levels(spark):
    rows = [(i, 1.0, 1, 1, 1, 0, 0, "a" if i < 50 else "b", "1", "1", "1", 0) for i in range(99)]
    df = spark.createDataFrame(rows, SCHEMA)
    fitted = preprocessing.fit_inputs(df)
    assert fitted.vocabulary("VendorID") == ["a", "infrequent"]
    probe = spark.createDataFrame([(v, "1", "1", "1") for v in ("a", "b", "z")], ", ".join(f"{c} string" for c in CATEGORICAL_FEATURES))
    levels = preprocessing.level_table(df)
    got = preprocessing.encode_categories(probe.withColumn("key", F.col("VendorID")), "key", levels, fitted.modes)
    got = {r.key: (r.level, r.slot) for r in got.where("feature = 'VendorID'").collect()}
    assert got == {"a": ("a", 0), "b": ("infrequent", 1), "z": (None, None)}


@pytest.mark.parametrize("min_frequency", [1, 50])
def test_more_than_100000_vendors(spark, min_frequency):
    n = 100_500
    train = spark.range(n).selectExpr(
        "id trip_id", *[f"1.0D {c}" for c in NUMERIC_FEATURES], "cast(id as string) VendorID", "'1' RatecodeID",
        "if(id = 5, null, '7') PULocationID", "cast(id % 2 as string) DOLocationID", "0 long_trip",
    )
    assert preprocessing.category_modes(train) == {"VendorID": "0", "RatecodeID": "1", "PULocationID": "7", "DOLocationID": "0"}
    levels = preprocessing.level_table(train, min_frequency)
    known = {r.value: (r.level, r.slot) for r in levels.where("feature = 'VendorID'").collect()}
    order = sorted(known)
    pooled = min_frequency > 1
    assert known == {v: ("infrequent", 0) if pooled else (v, i) for i, v in enumerate(order)}
    fitted = preprocessing.fit_inputs(train, min_frequency, categorical=False)
    fitted.modes = preprocessing.category_modes(train)
    some = train.where("trip_id in (5, 99999)").unionByName(train.limit(1).withColumn("trip_id", F.lit(-1)).withColumn("VendorID", F.lit("new")))
    size = 1 if pooled else n
    for row in preprocessing.encode_vectors(some, fitted, levels).select("trip_id", "features").collect():
        block = row.features[6 : 6 + size]
        assert len(row.features) == 6 + size + 1 + 1 + 2 and row.features[6 + size : 8 + size] == [1.0, 1.0]
        assert sum(block) == (row.trip_id >= 0) and (row.trip_id < 0 or block[known[str(row.trip_id)][1]] == 1.0)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "long_trip int")
    got = {r.long_trip: r.weight for r in modeling.balanced_class_weights(df).collect()}
    assert got == {0: pytest.approx(2 / 3), 1: pytest.approx(2.0)}


def test_fit_matches_newton_solution(spark):
    train = _train(spark)
    model = modeling.fit_logistic_regression(train)
    weighted = train.withColumn(modeling.WEIGHT, modeling.weight_column(model.class_rows))
    prepared = model.pipeline.transform(weighted).select(
        vector_to_array("features").alias("x"), "long_trip", modeling.WEIGHT
    ).toPandas()
    x = np.hstack([np.array(prepared.x.tolist()), np.ones((len(prepared), 1))])
    y, w = prepared.long_trip.to_numpy(float), prepared[modeling.WEIGHT].to_numpy()
    beta, pen = np.zeros(x.shape[1]), np.r_[np.ones(x.shape[1] - 1), 0.0]
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.diag(pen), x.T @ (w * (p - y)) + pen * beta)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    got = np.r_[model.logistic.coefficients.toArray(), model.intercept]
    assert np.all((np.abs(got - beta) <= 1e-4) | (np.abs(got - beta) <= 1e-3 * np.abs(beta)))
    names = preprocessing.feature_names(model.fitted)
    assert names[:6] == list(NUMERIC_FEATURES) and len(names) == len(got) - 1
    assert "PULocationID_infrequent" in names


def test_encoding_gathers_no_rows_by_category(spark, scratch, capsys):
    _train(spark).write.parquet(f"{scratch}/rows")
    train = spark.read.parquet(f"{scratch}/rows")
    fitted = preprocessing.fit_inputs(train)
    levels = preprocessing.level_table(train).checkpoint()
    encoded = modeling.encoded_rows(train, fitted, levels, {0: 200, 1: 200})
    encoded.explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan
    assert encoded.count() == 400


@pytest.mark.parametrize("limits", [(100_000, 4_000_000), (7, 0)])
def test_sums_do_not_depend_on_blocks(monkeypatch, limits):
    monkeypatch.setattr(newton, "BLOCK_ROWS", limits[0])
    monkeypatch.setattr(newton, "DIRECT_PLACES", limits[1])
    rng = np.random.default_rng(5)
    batches = [
        pa.RecordBatch.from_pydict({
            "label": rng.integers(0, 2, 10), "weight": np.ones(10), "x0": rng.random(10), "slot_a": rng.integers(-1, 2, 10) % 4 - 1,
            "slot_b": rng.integers(3, 5, 10),
        }) for _ in range(5)
    ]
    (sums,) = newton._task_sums(iter(batches), np.zeros(6), 1)
    square = np.zeros(49)
    np.add.at(square, sums["place"].to_numpy(), sums["value"].to_numpy())
    assert square[-1] == pytest.approx(50 * np.log(2))
    b = np.concatenate([x["slot_b"].to_numpy() for x in batches])
    assert [square[i * 8] for i in (3, 4)] == pytest.approx([(b == i).sum() / 4 for i in (3, 4)])


def test_rows_are_computed_once_for_all_steps(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(i % 3 % 2, 1.0, i / 40) for i in range(40)], "label int, weight double, x0 double")
    weights, intercept = newton.minimise(rows.mapInArrow(counted, rows.schema), 1, 0)
    assert seen.value == 40
    x, y = np.arange(40) / 40, np.arange(40) % 3 % 2
    slope = 1 / (1 + np.exp(-weights[0] * x - intercept)) - y
    assert [slope.sum(), slope @ x + weights[0]] == pytest.approx([0, 0], abs=1e-6)


def test_trees_spread_rows_over_tasks(spark, monkeypatch):
    train = _train(spark).coalesce(1)
    assert modeling.spread_rows(train, 400) is train
    monkeypatch.setattr(modeling, "TREE_TASK_ROWS", 100)
    held = modeling.spread_rows(train, 400).groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == 4 and sum(r["count"] for r in held) == 400


def test_saved_model_scores_identically(spark, scratch):
    train = _train(spark)
    model = modeling.fit_logistic_regression(train)
    model.pipeline.write().overwrite().save(f"{scratch}/model")
    loaded = PipelineModel.load(f"{scratch}/model")
    new = train.withColumn("PULocationID", F.lit("999")).withColumn("VendorID", F.lit(None).cast("string"))
    a = modeling.predict(model.pipeline, new, ["trip_id"]).orderBy("trip_id").collect()
    b = modeling.predict(loaded, new, ["trip_id"]).orderBy("trip_id").collect()
    assert [r.probability for r in a] == [r.probability for r in b]
    assert all(r.predicted_class == int(r.probability > 0.5) for r in a)
    assert set(CATEGORICAL_FEATURES) <= set(new.columns)


def test_load_or_train_fits_all_clean_rows_once(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    model, trained = training.load_or_train(spark, raw, f"{scratch}/model", f"{scratch}/work")
    again, trained_again = training.load_or_train(spark, raw, f"{scratch}/model", f"{scratch}/work")
    assert trained and not trained_again
    rows = cleaning.clean_trips(raw)
    direct = modeling.fit_logistic_regression(rows)
    assert np.allclose(model.stages[-1].coefficients.toArray(), direct.logistic.coefficients.toArray(), atol=1e-4)
