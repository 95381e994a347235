"""Exact sizes, quotas and repeatability of sampling and splitting."""

from pyspark.sql import functions as F

from cabmeter.operators import sampling


def _rows(spark, n, long_every=9, copies=()):
    df = spark.range(n).select(
        F.col("id").alias("trip_id"), (F.col("id") % long_every == 0).cast("int").alias("long_trip")
    )
    extra = spark.createDataFrame([(c, 0) for c in copies], "trip_id long, long_trip int") if copies else None
    return df.unionByName(extra) if extra is not None else df


def test_exact_sample_size_and_repeatability(spark):
    df = _rows(spark, 5000, copies=(7, 7, 11))
    a = sampling.exact_sample(df, 1234, seed=42)
    b = sampling.exact_sample(df.repartition(7), 1234, seed=42)
    ra = sorted(tuple(r) for r in a.collect())
    assert len(ra) == 1234
    assert ra == sorted(tuple(r) for r in b.collect())
    assert sampling.exact_sample(df, 0).count() == df.count()
    assert sampling.exact_sample(df, 10**6).count() == df.count()


def test_other_seed_draws_other_rows(spark):
    df = _rows(spark, 3000)
    a = {r.trip_id for r in sampling.exact_sample(df, 100, seed=1).collect()}
    b = {r.trip_id for r in sampling.exact_sample(df, 100, seed=2).collect()}
    assert a != b


def test_split_quotas_from_published_counts(spark):
    rows = [(0,)] * 109463 + [(1,)] * 10537
    df = spark.createDataFrame(rows, "long_trip int")
    q = {r.long_trip: (r.train_quota, r.quota) for r in sampling.split_quotas(df).collect()}
    assert q[0][1] == 21893 and q[1][1] == 2107
    assert q[0][0] + q[1][0] == 96000


def test_stratified_split_meets_quotas_and_is_stable(spark):
    df = _rows(spark, 4321)
    split = sampling.stratified_split(df)
    quotas = {r.long_trip: r.quota for r in sampling.split_quotas(df).collect()}
    got = {r.long_trip: r.n for r in split.where("split = 'test'").groupBy("long_trip").agg(F.count("*").alias("n")).collect()}
    assert got == quotas
    assert split.count() == 4321
    again = sampling.stratified_split(df.repartition(5))
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in again.collect())


def test_tiny_and_empty_inputs(spark):
    one = _rows(spark, 1)
    assert sampling.stratified_split(one).where("split = 'test'").count() == 1
    empty = _rows(spark, 0)
    assert sampling.stratified_split(empty).count() == 0
    assert sampling.exact_sample(empty, 5).count() == 0


def test_every_row_has_the_same_chance(spark):
    # 300 rows, 60 drawn per seed: each row should be drawn in about a fifth of 40 seeds.
    df = _rows(spark, 300).cache()
    hits = {i: 0 for i in range(300)}
    seeds = 40
    for seed in range(seeds):
        for r in sampling.exact_sample(df, 60, seed=seed).select("trip_id").collect():
            hits[r.trip_id] += 1
    mean = sum(hits.values()) / 300
    assert mean == 60 * seeds / 300
    # Binomial(40, 0.2): mean 8, sd ~2.5; a row far outside [0, 20] would mean a biased draw.
    assert max(hits.values()) <= 20 and sum(1 for v in hits.values() if v == 0) <= 3
    df.unpersist()


def test_copies_are_drawn_one_by_one(spark):
    # One row has 25,000 copies; a fifth of all rows should take about a fifth of them.
    df = _rows(spark, 1000).unionByName(spark.range(25_000).selectExpr("7L trip_id", "0 long_trip")).unionByName(
        spark.range(600).selectExpr("id % 300 trip_id", "cast(id % 300 % 9 = 0 as int) long_trip"))
    sample = {r.trip_id: r.n for r in sampling.exact_sample(df, 5320).groupBy("trip_id").agg(F.count("*").alias("n")).collect()}
    assert sum(sample.values()) == 5320 and 4700 < sample[7] < 5300
    split = sampling.stratified_split(df)
    assert split.count() == 26_600 and 4700 < split.where("split = 'test' and trip_id = 7").count() < 5300
    # Rows with three copies each: if copies went together, none would be split.
    parts = split.where("trip_id < 300 and trip_id <> 7").groupBy("trip_id").agg(F.count_if(F.col("split") == "test").alias("n"))
    counts = [r.n for r in parts.collect()]
    assert len(counts) == 299 and all(counts.count(n) > 0 for n in (0, 1, 2)) and 100 < sum(n in (1, 2) for n in counts) < 185


def test_only_drawn_rows_are_moved(spark):
    # Joins of tables that are not known to be small move both sides, unless told otherwise.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = sampling.exact_sample(_rows(spark, 3000, copies=(7, 7)), 100)
        plan = sample._jdf.queryExecution().executedPlan().toString()
        assert sample.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_split_leaves_rows_without_copies_where_they_are(spark):
    # 5 partitions of 1,000 ids each; three rows have copies.
    df = spark.range(0, 5000, 1, 5).selectExpr("id trip_id", "cast(id % 9 = 0 as int) long_trip")
    df = df.unionByName(spark.createDataFrame([(5, 0), (5, 0), (1234, 0), (4001, 0)], df.schema))
    split = sampling.stratified_split(df).withColumn("part", F.spark_partition_id())
    single = split.where("trip_id not in (5, 1234, 4001)")
    assert split.count() == 5004 and single.count() == 4997
    assert single.where("part <> floor(trip_id / 1000)").count() == 0


def test_split_is_the_same_when_many_keys_repeat(spark, monkeypatch):
    # Trips without an id count as copies of each other.
    df = _rows(spark, 2000, copies=(7, 7, 11, *range(100, 130), None, None, None))
    df = df.withColumn("long_trip", F.coalesce((F.col("trip_id") % 9 == 0).cast("int"), F.lit(0)))
    few = sorted(map(str, sampling.stratified_split(df).collect()))
    monkeypatch.setattr(sampling, "SENT_REPEATS", 0)
    assert len(few) == 2036 and few == sorted(map(str, sampling.stratified_split(df).collect()))
