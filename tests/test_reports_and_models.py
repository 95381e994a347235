"""Results of jobs against small tables worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cabmeter.functions.timeparse import parse_pickup_text
from cabmeter.operators import evaluation, exported_model, preprocessing, profiling
from cabmeter.plans import table_queries as jobs
from cabmeter.sources import merge


def test_text_that_ends_in_a_line_break_is_no_pickup_time(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("2024-01-05 \r\n",)], "t string")
    assert [r.p is not None for r in rows.select(parse_pickup_text("t").alias("p")).collect()] == [True, False, False]


def test_saved_model_scores_every_clean_row_once(spark, data_root):
    row = jobs.save_model(spark, f"{data_root}/sf0.001").first()
    assert row.rows_scored == jobs.model_inputs(spark, f"{data_root}/sf0.001").count()
    assert row.max_probability_change == 0


def test_area_under_the_curve_of_clustered_and_tied_scores(spark):
    rows = [("a", i % 2, 1e9 if i == 0 else i * 1e-6) for i in range(400)]
    rows += [("b", i % 2, 0.5) for i in range(10)] + [("c", 1, 0.9), ("c", 0, 0.1), ("c", 0, 0.9), ("d", 1, 0.5)]
    table = spark.createDataFrame(rows, "model string, y_true int, y_score double")
    found = {r.model: r.roc_auc for r in evaluation.roc_auc(table, ["model"]).collect()}
    positive, negative = ([s for m, y, s in rows if m == "a" and y == c] for c in (1, 0))
    assert found["a"] == pytest.approx(sum(p > n for p in positive for n in negative) / 200**2)
    assert (found["b"], found["c"], found["d"]) == (0.5, 0.75, None)


def test_scores_are_not_gathered_by_model(spark):
    table = spark.range(1000).select(
        (F.col("id") % 3).alias("model"), (F.col("id") % 2).cast("int").alias("y_true"), F.rand(1).alias("y_score")
    )
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = evaluation.roc_auc(table, ["model"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan


def test_many_categories_get_their_levels(spark):
    inputs = spark.range(120_060).select(
        F.when(F.col("id") < 60, F.lit("1")).otherwise(F.col("id").cast("string")).alias("VendorID"),
        F.when(F.col("id") % 2 == 0, F.lit("1")).alias("RatecodeID"),
        F.lit("161").alias("PULocationID"), F.lit(None).cast("string").alias("DOLocationID"),
    )
    found = preprocessing.category_levels(inputs)
    assert found.where("feature = 'VendorID'").count() == 120_001
    assert [tuple(r) for r in found.where("feature = 'RatecodeID' or value = '1'").orderBy("feature").collect()] == [
        ("RatecodeID", "1", 120_060, "1"), ("VendorID", "1", 60, "1"),
    ]
    assert found.where("feature = 'VendorID' and level = 'infrequent'").count() == 120_000


def test_strongest_terms_are_ranked(spark):
    terms = spark.createDataFrame(
        [("intercept", None, 9.0), ("trip_distance", None, -3.0), ("VendorID", "2", 3.0), ("VendorID", "1", 0.5)],
        "feature string, level string, coefficient double",
    )
    found = exported_model.top_coefficients(terms, 2).orderBy("rank").collect()
    assert [(r["rank"], r.feature) for r in found] == [(1, "VendorID_2"), (2, "trip_distance")]


def test_errors_per_borough_zone_and_hour(spark):
    trips = [("1", 8, 1, 0), ("1", 8, 1, 1), ("1", 9, 0, 1), ("2", 8, 0, 0), ("3", 8, 1, 0)]
    scored = spark.createDataFrame(trips, "PULocationID string, pickup_hour int, long_trip int, predicted_class int")
    zones = spark.createDataFrame([(1, "Q"), (2, "Q")], "zone_id bigint, borough string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in evaluation.subgroup_error_rates(scored, zones).collect()}
    assert found[("borough", "Q", None, None)] == (4, 2, 0.5, 0.5)
    assert found[("borough", None, None, None)] == (1, 1, 1.0, None)
    assert found[("zone", "Q", "1", None)] == (3, 2, 0.5, 1.0)
    assert found[("zone_hour", "Q", "1", 9)] == (1, 0, None, 1.0)
    assert len(found) == 2 + 3 + 4


def test_durations_and_shares_per_zone(spark):
    trips = spark.createDataFrame(
        [("7", float(i), int(i > 8)) for i in range(1, 11)] + [("9", 4.5, 0)],
        "PULocationID string, trip_duration_min double, long_trip int",
    )
    found = {r.PULocationID: tuple(r)[1:] for r in profiling.zone_duration_quantiles(trips).collect()}
    assert found == {"7": (10, 5.0, 9.0), "9": (1, 4.5, 4.5)}
    shares = {r.zone: (r.trips, r.long_trips, r.share_of_trips) for r in profiling.zone_long_trip_rate(trips).collect()}
    assert shares == {"7": (10, 2, 10 / 11), "9": (1, 0, 1 / 11)}


def test_unfinished_merge_leaves_the_table(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "trip_id bigint, v string")
    merge.reset_keyed_table(spark, f"{scratch}/t", rows.schema)
    merge.upsert(spark, f"{scratch}/t", rows, "trip_id")
    broken = rows.withColumn("v", F.when(F.col("trip_id") == 2, F.raise_error(F.lit("stopped"))).otherwise("c"))
    with pytest.raises(Exception, match="stopped"):
        merge.upsert(spark, f"{scratch}/t", broken, "trip_id")
    assert sorted(map(tuple, merge.read_keyed_table(spark, f"{scratch}/t").collect())) == [(1, "a"), (2, "b")]
    merge.upsert(spark, f"{scratch}/t", rows.where("trip_id = 1").withColumn("v", F.lit("d")), "trip_id")
    assert sorted(map(tuple, merge.read_keyed_table(spark, f"{scratch}/t").collect())) == [(1, "d"), (2, "b")]


def test_reports_reuse_the_last_training(spark, data_root, scratch, monkeypatch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    trips.write.parquet(f"{scratch}/taxi_trips.parquet")
    runs, train = [], jobs.training.train
    monkeypatch.setattr(jobs.training, "train", lambda *a: runs.append(1) or train(*a))
    outcome = jobs.train_long_trip_model(spark, scratch).first()
    reports = {r.report: r for r in jobs.write_report_tables(spark, scratch).collect()}
    summary = jobs.write_run_summary(spark, scratch).first()
    assert len(runs) == 1 and summary.train_test_split.train_rows == outcome.train_rows
    assert reports["model_metrics"]["rows"] == 2 and reports["preprocessing_audit"]["rows"] == 12
    # New records make the saved outputs out of date.
    trips.limit(5).write.mode("append").parquet(f"{scratch}/taxi_trips.parquet")
    again = jobs.write_run_summary(spark, scratch).first()
    assert len(runs) == 2 and again.dataset.raw_rows == outcome.raw_rows + 5
