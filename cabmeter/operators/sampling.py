"""Exact-size, repeatable sampling and stratified splitting.

Every row gets a 64-bit hash of (seed, salt, key, copy number).  Within each
group (the whole table, or one class) the rows with the lowest hashes are chosen
until the group's quota is met.  The choice depends only on the seed and the key
values, never on partitioning or file order, and every row has the same chance.
Rows that share a key are whole-row copies.  They are counted first and drawn
one by one, each with a hash of its own.

Finding the cut needs no global sort: the top 16 bits of the hash split each
group into 65,536 buckets.  A histogram of rows per (group, bucket) - at most
65,536 rows per group, whatever the data size - gives the bucket that holds
the cut and how many of its rows are still needed.  Only the rows of that one
bucket are ranked, in a window over roughly 1/65,536 of the group; all other
rows are decided by comparing their bucket with the cut.

Only keys are moved to count copies.  Rows without copies are drawn or split
where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.session import ensure_checkpoint_dir

DEFAULT_SEED = 42
SAMPLE_SALT = "model_sample"
SCATTER_SALT = "scatter_sample"
SPLIT_SALT = "train_test_split"
DEFAULT_SAMPLE_SIZE = 120_000
SCATTER_SIZE = 20_000
TEST_SHARE = 0.2
BUCKET_BITS = 16
#: Copies of one row that are told apart at a time.
COPY_STEP = 10_000
#: Largest sample whose keys are sent to every task, so that the other rows stay where they are.
SENT_KEYS = 1_000_000
#: Most repeated keys that a split sends to every task; with more, it gathers all rows by key.
SENT_REPEATS = 2_000_000


def _hashed(rows: DataFrame, key: str, seed: int, salt: str) -> DataFrame:
    """Add the hash ``_h`` of a row's key and ``_copy`` number, and its hash bucket."""
    rows = rows.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(key), F.col("_copy")))
    return rows.withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))


def _draws(counted: DataFrame, key: str, seed: int, salt: str) -> DataFrame:
    """One row per copy, with its own hash ``_h`` and hash bucket, from one row per key with ``_copies``."""
    last = F.col("_copies") - 1
    steps = F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPY_STEP).cast("long")))
    each = counted.withColumn("_from", steps).withColumn(
        "_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + COPY_STEP - 1, last)))
    )
    return _hashed(each, key, seed, salt).drop("_copies", "_from")


def _counted(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def histogram(hashed: DataFrame, groups: list[str]) -> DataFrame:
    """Rows per (group, hash bucket): at most 2^BUCKET_BITS rows per group."""
    return hashed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))


def cut_plan(hist: DataFrame, groups: list[str], quotas: DataFrame) -> DataFrame:
    """Per group: the bucket holding the quota's cut and how many of its rows are needed.

    ``_cut`` is -1 when nothing is chosen and 2^BUCKET_BITS when all rows are.
    """
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_upto", F.sum("_rows").over(running))
    # Quotas hold one row per group (class); broadcasting them is bounded.
    joined = hist.join(F.broadcast(quotas), groups, "left") if groups else hist.crossJoin(F.broadcast(quotas))
    quota = F.coalesce(F.col("quota"), F.lit(0))
    reaches = (F.col("_upto") >= quota) & (quota > 0)
    aggs = [
        # The cut bucket is the first whose running count reaches the quota.
        F.min(F.when(reaches, F.struct("_bucket", (quota - (F.col("_upto") - F.col("_rows"))).alias("_need")))).alias("_c"),
        F.max("_upto").alias("_size"),
        F.max(quota).alias("_q"),
    ]
    plan = joined.groupBy(*groups).agg(*aggs) if groups else joined.agg(*aggs)
    return plan.select(
        *groups,
        F.when(F.col("_q") <= 0, F.lit(-1))
        .when(F.col("_q") >= F.col("_size"), F.lit(1 << BUCKET_BITS))
        .otherwise(F.col("_c._bucket"))
        .alias("_cut"),
        F.coalesce(F.col("_c._need"), F.lit(0)).alias("_need"),
    )


def _plan_columns(plan: DataFrame, groups: list[str]) -> tuple[Column, Column]:
    """Read the cut plan (one row per group) and inline it as literal columns."""
    rows = plan.collect()
    cut, need = F.lit(-1), F.lit(0)
    for r in rows:
        match = F.lit(True)
        for g in groups:
            match = match & (F.col(g) == F.lit(r[g]))
        # An empty group has no cut: nothing to choose.
        group_cut = -1 if r["_cut"] is None else int(r["_cut"])
        group_need = 0 if r["_need"] is None else int(r["_need"])
        cut = F.when(match, F.lit(group_cut)).otherwise(cut)
        need = F.when(match, F.lit(group_need)).otherwise(need)
    return cut, need


def lowest_rows(df: DataFrame, n: int, key: str, seed: int, salt: str) -> DataFrame:
    """The ``n`` rows with the lowest hashes.

    Only keys are counted and drawn.  The rows of the drawn keys are then read
    once; of copies, one row is taken as often as it was drawn.
    """
    quotas = df.sparkSession.range(1).select(F.lit(int(n)).cast("long").alias("quota"))
    draws = _draws(_counted(df, [key]), key, seed, salt)
    cut, need = _plan_columns(cut_plan(histogram(draws, []), [], quotas), [])
    rank = Window.partitionBy("_bucket").orderBy("_h", key)
    taken = (
        draws.where(F.col("_bucket") <= cut)
        .withColumn("_rn", F.row_number().over(rank))
        .where((F.col("_bucket") < cut) | (F.col("_rn") <= need))
        .groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_taken"))
    )
    if n <= SENT_KEYS:
        taken = F.broadcast(taken)
    found = df.select(F.struct("*").alias("_row")).join(taken, F.col(f"_row.{key}").eqNullSafe(F.col("_key")))
    once = found.groupBy("_key").agg(F.any_value("_row").alias("_row"), F.any_value("_taken").alias("_copies"))
    return _draws(once, "_key", seed, salt).select("_row.*")


def exact_sample(
    df: DataFrame,
    n: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    key: str = "trip_id",
    salt: str = SAMPLE_SALT,
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement; all rows when n is 0."""
    if n <= 0:
        return df
    return lowest_rows(df, n, key, seed, salt)


def scatter_sample(clean: DataFrame, n: int = SCATTER_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``n`` (distance, duration, label) triples for a distance-duration chart."""
    return exact_sample(clean, n, seed, salt=SCATTER_SALT).select(
        "trip_distance", "trip_duration_min", "long_trip"
    )


def quotas_from_counts(counts: DataFrame, label: str = "long_trip", test_share: float = TEST_SHARE) -> DataFrame:
    """Per-class train and test quotas from one row of class counts ``c0``, ``c1``.

    test = ceil(test_share * N); train quotas are floor(train * c / N) with the
    leftover row going to the class with the larger remainder (class 0 on a
    tie); test quota = c - train quota.  Integer arithmetic keeps it exact.
    """
    counts = counts.withColumn("n", F.col("c0") + F.col("c1"))
    test = F.ceil(F.col("n") * F.lit(float(test_share))).cast("long")
    train = F.col("n") - test
    parts = {}
    n = F.col("n").cast("decimal(38,0)")
    for c in (0, 1):
        prod = train.cast("decimal(38,0)") * F.col(f"c{c}").cast("decimal(38,0)")
        parts[c] = (
            F.when(n > 0, F.floor(prod / n)).otherwise(F.lit(0)).cast("long"),
            F.when(n > 0, F.pmod(prod, n)).otherwise(F.lit(0)),
        )
    leftover = train - parts[0][0] - parts[1][0]
    give0 = (leftover > 0) & (parts[0][1] >= parts[1][1])
    give1 = (leftover > 0) & ~give0
    train0 = parts[0][0] + F.when(give0, 1).otherwise(0)
    train1 = parts[1][0] + F.when(give1, 1).otherwise(0)
    rows = F.array(
        F.struct(F.lit(0).cast("int").alias(label), train0.alias("train_quota"), (F.col("c0") - train0).alias("quota")),
        F.struct(F.lit(1).cast("int").alias(label), train1.alias("train_quota"), (F.col("c1") - train1).alias("quota")),
    )
    return counts.select(F.inline(rows))


def split_quotas(df: DataFrame, label: str = "long_trip", test_share: float = TEST_SHARE) -> DataFrame:
    """Per-class quotas of a stratified split of ``df`` (see ``quotas_from_counts``)."""
    counts = df.agg(F.count_if(F.col(label) == 0).alias("c0"), F.count_if(F.col(label) == 1).alias("c1"))
    return quotas_from_counts(counts, label, test_share)


def stratified_split(
    df: DataFrame,
    label: str = "long_trip",
    key: str = "trip_id",
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """All rows with a ``split`` column, ``train`` or ``test``, class ratio kept.

    The class counts behind the quotas come from the same hash histogram that
    locates the cuts.  Rows stay where they are; only those with copies are gathered
    by key, to be split one by one.  ``df`` is read several times; store it first if it
    takes work to compute.
    """
    counted = _counted(df, [label, key])
    hist = histogram(_draws(counted, key, seed, SPLIT_SALT), [label])
    counts = hist.agg(
        F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("_rows"))), F.lit(0)).alias("c0"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("_rows"))), F.lit(0)).alias("c1"),
    )
    quotas = quotas_from_counts(counts, label, test_share).select(label, "quota")
    cut, need = _plan_columns(cut_plan(hist, [label], quotas), [label])
    bucket, first = F.col("_bucket"), F.lit(0).cast("long")
    # Keys with copies, and those that the cut may divide.
    ensure_checkpoint_dir(df.sparkSession)
    keys = _hashed(counted.withColumn("_copy", first), key, seed, SPLIT_SALT)
    keys = keys.where((F.col("_copies") > 1) | (bucket == cut)).select(label, key, "_copies").checkpoint()
    place = F.struct("_h", key, "_copy")
    last = (
        _draws(keys, key, seed, SPLIT_SALT).where(bucket == cut)
        .withColumn("_rn", F.row_number().over(Window.partitionBy(label).orderBy(place)))
        .where(F.col("_rn") == need).select(label, place.alias("_last"))
    )
    repeated = keys.where("_copies > 1").select(F.col(key).alias("_key")).distinct()
    copied, single = df, None
    if repeated.count() <= SENT_REPEATS:
        same = F.col(key).eqNullSafe(F.col("_key"))
        copied = df.join(F.broadcast(repeated), same, "left_semi")
        single = _hashed(df.join(F.broadcast(repeated), same, "left_anti").withColumn("_copy", first), key, seed, SPLIT_SALT)
    once = copied.groupBy(label, key).agg(F.any_value(F.struct(*df.columns)).alias("_row"), F.count(F.lit(1)).alias("_copies"))
    rows = _draws(once, key, seed, SPLIT_SALT).select("_row.*", "_copy", "_h", "_bucket")
    if single is not None:
        rows = single.unionByName(rows)
    # At most one row per class.
    test = (bucket < cut) | ((bucket == cut) & (place <= F.col("_last")))
    return rows.join(F.broadcast(last), label, "left").select(*df.columns, F.when(test, "test").otherwise("train").alias("split"))
