"""Streaming restarts and the keyed merge, over copies of the small trip table."""

import math

from pyspark.sql import functions as F

from cabmeter.operators import cleaning, exported_model, scoring
from cabmeter.sources import merge
from cabmeter.streaming import trips as streams
from helpers import assert_same_rows


def test_stream_clean_resumes_without_loss_or_repeats(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    landing = f"{scratch}/landing"
    first = raw.where(F.col("trip_id") % 2 == 0)
    first.coalesce(1).write.parquet(landing)
    out, ck = f"{scratch}/clean", f"{scratch}/ck"
    streams.stream_clean_trips(spark, landing, out, ck).awaitTermination()
    raw.where(F.col("trip_id") % 2 == 1).coalesce(1).write.mode("append").parquet(landing)
    # Restart: the same checkpoint picks up only the new file.
    streams.stream_clean_trips(spark, landing, out, ck).awaitTermination()
    streams.stream_clean_trips(spark, landing, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in cleaning.clean_trips(raw).collect()])


def test_stream_audit_and_hourly_rate_match_batch(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    landing = f"{scratch}/landing"
    for k in range(3):
        raw.where(F.col("trip_id") % 3 == k).coalesce(1).write.mode("append").parquet(landing)
    streams.stream_cleaning_audit(spark, landing, f"{scratch}/audit", f"{scratch}/ck1", files_per_batch=1).awaitTermination()
    streams.stream_hourly_long_trip_rate(spark, landing, f"{scratch}/rate", f"{scratch}/ck2", files_per_batch=1).awaitTermination()
    audit = [tuple(r) for r in spark.read.parquet(f"{scratch}/audit").collect()]
    assert_same_rows(audit, [tuple(r) for r in cleaning.cleaning_audit(raw).collect()])
    clean = cleaning.clean_trips(raw)
    batch_rate = clean.groupBy("pickup_hour").agg(F.avg("long_trip").alias("r"))
    assert_same_rows([tuple(r) for r in spark.read.parquet(f"{scratch}/rate").collect()],
                     [tuple(r) for r in batch_rate.collect()])


def test_merge_replaces_copies_and_is_idempotent(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/taxi_trips.parquet")
    path = f"{scratch}/by_id"
    merge.reset_keyed_table(spark, path, raw.schema)
    merge.upsert(spark, path, raw.where(F.col("trip_id") % 2 == 0), "trip_id")
    merge.upsert(spark, path, raw, "trip_id")
    merge.upsert(spark, path, raw, "trip_id")
    table = merge.read_keyed_table(spark, path)
    assert table.count() == raw.select("trip_id").distinct().count()
    assert table.groupBy("trip_id").count().where("count > 1").count() == 0


def test_running_audit_and_rate_survive_a_restart(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/taxi_trips.parquet")
    landing = f"{scratch}/landing"
    raw.where(F.col("trip_id") % 2 == 0).coalesce(1).write.parquet(landing)
    args = (f"{scratch}/audit", f"{scratch}/ck_audit")
    rate_args = (f"{scratch}/rate", f"{scratch}/ck_rate")
    streams.stream_cleaning_audit(spark, landing, *args).awaitTermination()
    streams.stream_hourly_long_trip_rate(spark, landing, *rate_args).awaitTermination()
    # More rows arrive while the jobs are stopped; both resume from their checkpoints.
    raw.where(F.col("trip_id") % 2 == 1).coalesce(1).write.mode("append").parquet(landing)
    streams.stream_cleaning_audit(spark, landing, *args).awaitTermination()
    streams.stream_hourly_long_trip_rate(spark, landing, *rate_args).awaitTermination()
    assert_same_rows([tuple(r) for r in spark.read.parquet(args[0]).collect()],
                     [tuple(r) for r in cleaning.cleaning_audit(raw).collect()])
    batch_rate = cleaning.clean_trips(raw).groupBy("pickup_hour").agg(F.avg("long_trip").alias("r"))
    assert_same_rows([tuple(r) for r in spark.read.parquet(rate_args[0]).collect()],
                     [tuple(r) for r in batch_rate.collect()])


def test_streaming_scores_match_batch_scores_across_a_restart(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    requests = spark.read.parquet(f"{folder}/trip_requests.parquet")
    terms_df = spark.read.parquet(f"{folder}/model_terms.parquet")
    terms = exported_model.read_model(terms_df)
    landing = f"{scratch}/requests"
    requests.where(F.col("trip_number") <= 1000).coalesce(1).write.parquet(landing)
    out, ck = f"{scratch}/scored", f"{scratch}/ck"
    streams.stream_score_requests(spark, landing, terms, out, ck).awaitTermination()
    requests.where(F.col("trip_number") > 1000).coalesce(1).write.mode("append").parquet(landing)
    streams.stream_score_requests(spark, landing, terms, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == requests.count() == got.select("trip_number").distinct().count()
    batch = scoring.score_requests(requests, terms)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def test_models_of_any_size_score_alike_in_batch_and_stream(spark, scratch):
    levels = 200_500
    terms = spark.range(levels).selectExpr(
        "id term_id", "'VendorID' feature", "cast(id as string) level", "id / 100000 - 1 coefficient", "cast(null as double) center",
        "cast(null as double) scale", "cast(null as double) fill_number", "id = 3 is_fill", "cast(null as array<string>) members",
    ).unionByName(spark.createDataFrame(
        [(-1, "intercept", None, 0.5, None, None, None, False, None), (-2, "trip_distance", None, 2.0, 1.0, 0.0, 3.0, False, None),
         (-3, "VendorID", "infrequent", 0.25, None, None, None, False, ["7", "-5"])],
        "term_id bigint, feature string, level string, coefficient double, center double, scale double, fill_number double, "
        "is_fill boolean, members array<string>",
    ))
    # Half of all requests share one vendor.
    requests = spark.range(5000).selectExpr(
        "id trip_number", "'2024-01-15' pickup_datetime", "if(id % 7 = 0, null, 1.5D) trip_distance", "1 passenger_count",
        "cast(case when id % 2 = 0 then 200499 when id = 1 then null when id = 3 then -5 when id = 5 then -9 else id end as int) vendor_id",
        "1 ratecode_id", "1 pu_location_id", "1 do_location_id",
    )
    requests.write.parquet(f"{scratch}/landing")
    model = exported_model.read_model(terms)
    streams.stream_score_requests(spark, f"{scratch}/landing/*", model, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    scored = {r.trip_number: r.long_trip_probability for r in scoring.score_requests(requests, model).collect()}
    assert scored == {r.trip_number: r.long_trip_probability for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert len(scored) == 5000
    for i, got in scored.items():
        vendor = {1: 3 / 100000 - 1, 3: 0.25, 5: 0.0}.get(i, (200499 if i % 2 == 0 else i) / 100000 - 1)
        z = 0.5 + 2.0 * ((3.0 if i % 7 == 0 else 1.5) - 1.0) + vendor
        assert abs(got - 1 / (1 + math.exp(-z))) <= 5.1e-5, i
