"""Jobs over a folder of trip tables.

Each function takes a session and a folder holding one Parquet file per
table (``taxi_trips``, ``trip_requests``, ``model_terms``,
``holdout_scores``), runs one job of the library over the whole tables and
returns its result as a DataFrame.  Jobs that write tables put them below the
shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions import trip_columns as tc
from cabmeter.functions.trip_columns import duration_minutes, round_half_up
from cabmeter.operators import (
    calibration,
    cleaning,
    conditions,
    drift,
    durations,
    evaluation,
    exported_model,
    fleet,
    modeling,
    preprocessing,
    profiling,
    sampling,
    scoring,
)
from cabmeter.plans import training
from cabmeter.session import job_dir
from cabmeter.sources import merge, months, sinks, tables
from cabmeter.streaming import trips as streams


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_trips(spark, tables.table_path(data_dir, "taxi_trips"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_raw(spark, data_dir))


# Cleaning -----------------------------------------------------------------


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_raw(spark, data_dir))


def _filter(step: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        raw = _raw(spark, data_dir)
        return cleaning.apply_rule(raw, step).select(*tables.RAW_TRIP_COLUMN_NAMES)

    run.__name__ = step.split("_", 1)[1]
    run.__doc__ = f"Raw trips that pass rule {step}, all columns unchanged."
    return run


filter_pickup_month = _filter("03_filter_pickup_month")
filter_duration = _filter("04_filter_duration")
filter_distance = _filter("05_filter_distance")
filter_passengers = _filter("06_filter_passengers")
filter_positive_fare = _filter("07_filter_positive_fare")
filter_positive_total = _filter("08_filter_positive_total")
filter_standard_ratecode = _filter("09_filter_standard_ratecode")
filter_pickup_zone = _filter("10_filter_pickup_zone")
filter_dropoff_zone = _filter("11_filter_dropoff_zone")


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejected_trips(_raw(spark, data_dir).select(*tables.RAW_TRIP_COLUMN_NAMES))


# Profiling ----------------------------------------------------------------


def hourly_long_trip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hourly_long_trip_rate(_clean(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_summary(_raw(spark, data_dir))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_dataset_summary(_raw(spark, data_dir))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.target_distribution(_clean(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duration_histogram(_clean(spark, data_dir))


# Evaluation of held-out scores --------------------------------------------


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_holdout_scores(spark, tables.table_path(data_dir, "holdout_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_holdout(spark, data_dir), ["model"])


def _one_metric(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return evaluation.binary_metrics(_holdout(spark, data_dir), ["model"]).select("model", name)

    run.__name__ = name
    run.__doc__ = f"{name} of each model's held-out predictions, 4 decimals."
    return run


accuracy = _one_metric("accuracy")
precision = _one_metric("precision")
recall = _one_metric("recall")
f1 = _one_metric("f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    auc = evaluation.roc_auc(_holdout(spark, data_dir), ["model"])
    return auc.select("model", round_half_up(F.col("roc_auc"), 4).alias("roc_auc"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(_holdout(spark, data_dir), ["model"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_holdout(spark, data_dir), ["model"])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_comparison(_holdout(spark, data_dir), ["model"])


# The exported model --------------------------------------------------------


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_model_terms(spark, tables.table_path(data_dir, "model_terms"))


def _model(spark: SparkSession, data_dir: str) -> exported_model.ExportedModel:
    return exported_model.read_model(_terms(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_requests(spark, tables.table_path(data_dir, "trip_requests"))


def coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exported_model.coefficient_summary(_terms(spark, data_dir))


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return exported_model.top_coefficients(_terms(spark, data_dir))


def predict_class_and_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = exported_model.score(_clean(spark, data_dir), _model(spark, data_dir), ["trip_id", "long_trip"])
    return scored.withColumn("predicted_class", (F.col("probability") > F.lit(0.5)).cast("int"))


def evaluate_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    # Score once into a narrow table; the metrics then read only that table.
    path = _work(spark, data_dir, "evaluate_exported_model") + "/scored"
    scored = sinks.materialize(predict_class_and_probability(spark, data_dir), path)
    counts = evaluation.confusion_counts(scored, [], "long_trip", "predicted_class")
    metrics = counts.select(
        F.col("n").cast("long").alias("n"),
        *[round_half_up(c, 4).alias(k) for k, c in evaluation.metric_columns().items()],
    )
    auc = evaluation.roc_auc(scored, [], "long_trip", "probability")
    return metrics.crossJoin(auc.select(round_half_up(F.col("roc_auc"), 4).alias("roc_auc")))


def subgroup_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the exported model misses long trips or raises false alarms."""
    keep = ["PULocationID", "pickup_hour", "long_trip"]
    scored = exported_model.score(_clean(spark, data_dir), _model(spark, data_dir), keep)
    flagged = scored.withColumn("predicted_class", (F.col("probability") > F.lit(0.5)).cast("int"))
    return evaluation.subgroup_error_rates(flagged, spark.read.parquet(tables.table_path(data_dir, "taxi_zones")))


def zone_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and long trip durations per pickup zone."""
    return profiling.zone_duration_quantiles(_clean(spark, data_dir))


def parse_pickup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.parsed_pickups(_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_features(_requests(spark, data_dir))


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = scoring.request_features(_requests(spark, data_dir))
    scored = exported_model.score(feats, _model(spark, data_dir), ["trip_number"])
    return scoring.finish_scores(scored, ["trip_number"])


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each model input raises or lowers the risk of every request."""
    return exported_model.explain(request_features(spark, data_dir), _model(spark, data_dir), "trip_number")


# Sampling and splitting ------------------------------------------------------


def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.exact_sample(_clean(spark, data_dir), sampling.DEFAULT_SAMPLE_SIZE)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.scatter_sample(_clean(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(_clean(spark, data_dir)).select("trip_id", "long_trip", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.split_summary_from_quotas(sampling.split_quotas(_clean(spark, data_dir)))


def audit_with_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.audit_with_sample(_raw(spark, data_dir), sampling.DEFAULT_SAMPLE_SIZE)


# Input preparation fitted on all clean trips -------------------------------


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("trip_id", *exported_model.MODEL_INPUTS, "long_trip")


def _fitted(
    spark: SparkSession, data_dir: str, numeric: bool = True, categorical: bool = True
) -> preprocessing.FittedInputs:
    return preprocessing.fit_inputs(model_inputs(spark, data_dir), numeric=numeric, categorical=categorical)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, categorical=False)
    feats = scoring.request_features(_requests(spark, data_dir))
    return feats.select(
        "trip_number",
        *[preprocessing.filled_numeric(fitted, n).alias(n) for n in exported_model.NUMERIC_FEATURES],
    )


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = preprocessing.numeric_statistics(model_inputs(spark, data_dir), exact=False)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("feature"), F.col(f"{n}__median").cast("double").alias("fill_value"))
            for n in exported_model.NUMERIC_FEATURES
        ]
    )
    return stats.select(F.inline(rows))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, categorical=False)
    feats = scoring.request_features(_requests(spark, data_dir))
    return feats.select(
        "trip_number",
        *[preprocessing.scaled_numeric(fitted, n).alias(n) for n in exported_model.NUMERIC_FEATURES],
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = preprocessing.FittedInputs(modes=preprocessing.category_modes(model_inputs(spark, data_dir)))
    feats = scoring.request_features(_requests(spark, data_dir))
    return feats.select(
        "trip_number",
        *[preprocessing.filled_category(fitted, n).alias(n) for n in exported_model.CATEGORICAL_FEATURES],
    )


def bucket_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocessing.category_levels(model_inputs(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train = model_inputs(spark, data_dir)
    return preprocessing.encode_categories(
        scoring.request_features(_requests(spark, data_dir)), "trip_number",
        preprocessing.level_table(train), preprocessing.category_modes(train),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = model_inputs(spark, data_dir)
    fitted = preprocessing.fit_inputs(train, categorical=False)
    fitted.modes = preprocessing.category_modes(train)
    feats = scoring.request_features(_requests(spark, data_dir))
    return preprocessing.encode_vectors(feats, fitted, preprocessing.level_table(train)).select("trip_number", "features")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.balanced_class_weights(_clean(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.baseline_scores(_clean(spark, data_dir), _requests(spark, data_dir), ["trip_number"])


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    train = sinks.materialize(model_inputs(spark, data_dir), _work(spark, data_dir, "fit_logistic_regression") + "/rows")
    model = modeling.fit_logistic_regression(train)
    rows = [*model.coefficients(), (exported_model.INTERCEPT, model.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


# Whole jobs that write tables -------------------------------------------------


def _work(spark: SparkSession, data_dir: str, job: str) -> str:
    return job_dir(spark, job, training.data_key(data_dir))


def train_long_trip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with the default sample size and write all outputs."""
    work = _work(spark, data_dir, "train_long_trip_model")
    raw = _raw(spark, data_dir)
    settings = training.TrainingSettings()
    trained_on = lambda state: sinks.write_table(spark.createDataFrame([(state,)], "files string"), f"{work}/trained_on")
    # The outputs count as those of the current files only once all of them are written.
    state = sinks.file_state(spark, tables.table_path(data_dir, "taxi_trips"))
    trained_on("")
    result = training.train(spark, raw, work, settings)
    training.write_outputs(spark, raw, result, settings, f"{work}/reports", f"{work}/model", data_dir)
    outcome = sinks.materialize(training.outcome_row(result), f"{work}/outcome")
    trained_on(state)
    return outcome


def _trained_reports(spark: SparkSession, data_dir: str) -> str:
    """Folder of the training job's reports; the job runs first if the trip files have changed since."""
    work = _work(spark, data_dir, "train_long_trip_model")
    state = sinks.file_state(spark, tables.table_path(data_dir, "taxi_trips"))
    saved = sinks.path_exists(spark, f"{work}/trained_on/_SUCCESS") and spark.read.parquet(f"{work}/trained_on").first()
    if not saved or saved["files"] != state:
        train_long_trip_model(spark, data_dir)
    return f"{work}/reports"


def trained_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models trained on the split of all clean trips, compared on its test rows."""
    work = _work(spark, data_dir, "trained_model_comparison")
    result = training.train(spark, _raw(spark, data_dir), work, training.TrainingSettings(sample_size=0))
    return result.comparison


def _all_rows_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, bool, str]:
    work = _work(spark, data_dir, "scoring_model")
    model_dir = f"{work}/model"
    model, trained = training.load_or_train(spark, _raw(spark, data_dir), model_dir, work)
    return model, trained, model_dir


def load_or_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model, trained, model_dir = _all_rows_model(spark, data_dir)
    lr = model.stages[-1]
    return spark.createDataFrame(
        [(model_dir, trained, int(lr.numFeatures), float(lr.intercept))],
        "model_path string, trained_now boolean, encoded_features int, intercept double",
    )


def score_requests_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = _all_rows_model(spark, data_dir)
    feats = scoring.request_features(_requests(spark, data_dir))
    scored = modeling.predict(model, feats, ["trip_number"])
    return scoring.finish_scores(scored, ["trip_number"])


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all clean trips, save, reload and check that both score alike."""
    work = _work(spark, data_dir, "save_model")
    rows = sinks.materialize(model_inputs(spark, data_dir), f"{work}/rows")
    model = modeling.fit_logistic_regression(rows)
    path = f"{work}/model"
    model.pipeline.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    # Each row passes both models in turn, as trip ids may repeat.
    before = modeling.predict(model.pipeline, rows, rows.columns).withColumnRenamed("probability", "p0")
    after = modeling.predict(reloaded, before.drop("predicted_class"), ["p0"])
    both = after.withColumnRenamed("probability", "p1")
    return both.agg(
        F.lit(path).alias("model_path"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.max(F.abs(F.col("p0") - F.col("p1"))).alias("max_probability_change"),
    )


def write_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report tables of the training job and list them with their rows."""
    reports, out, listed = _trained_reports(spark, data_dir), _work(spark, data_dir, "write_report_tables"), []
    for name in ("preprocessing_audit", "target_distribution", "model_metrics", "model_coefficients"):
        table = spark.read.option("header", True).option("escape", '"').csv(f"{reports}/{name}")
        sinks.write_report_csv(table, f"{out}/{name}")
        listed.append((name, f"{out}/{name}", table.count()))
    return spark.createDataFrame(listed, "report string, path string, rows bigint")


def write_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary document of the training job and read it back."""
    path = _work(spark, data_dir, "write_run_summary") + "/summary"
    sinks.write_summary_json(spark.read.json(f"{_trained_reports(spark, data_dir)}/metrics"), path)
    return spark.read.json(path)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trip table (overwriting) and return it."""
    path = _work(spark, data_dir, "clean_trips") + "/clean_trips"
    sinks.write_table(_clean(spark, data_dir), path)
    return spark.read.parquet(path)


def ingest_trip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, type and write the raw trip file; return the written table."""
    path = _work(spark, data_dir, "ingest_trip_file") + "/trips"
    sinks.write_table(tables.typed_trips(_raw(spark, data_dir)), path)
    return spark.read.parquet(path)


def rejected_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of removed rows and return it."""
    path = _work(spark, data_dir, "rejected_trips") + "/rejected"
    sinks.write_table(rejected_trips(spark, data_dir), path)
    return spark.read.parquet(path)


def score_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the exported model, write and return the table."""
    path = _work(spark, data_dir, "score_trip_requests") + "/scored_requests"
    scored = scoring.score_requests(_requests(spark, data_dir), _model(spark, data_dir))
    sinks.write_table(scored, path)
    return spark.read.parquet(path)


def merge_redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole trip file into an empty table keyed by trip_id."""
    path = _work(spark, data_dir, "merge_redelivered_trips") + "/trips_by_id"
    raw = _raw(spark, data_dir).select(*tables.RAW_TRIP_COLUMN_NAMES)
    merge.reset_keyed_table(spark, path, raw.schema)
    merge.upsert(spark, path, raw, "trip_id")
    return merge.read_keyed_table(spark, path)


# Streaming jobs ------------------------------------------------------------------


def _stream_source(data_dir: str, name: str) -> str:
    # A glob lets the file source watch the table's own file(s).
    return tables.table_path(data_dir, name) + "*"


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir, "stream_clean_trips")
    streams.stream_clean_trips(
        spark, _stream_source(data_dir, "taxi_trips"), f"{work}/clean_trips", f"{work}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{work}/clean_trips")


def stream_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir, "stream_cleaning_audit")
    streams.stream_cleaning_audit(
        spark, _stream_source(data_dir, "taxi_trips"), f"{work}/audit", f"{work}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{work}/audit")


def stream_hourly_long_trip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir, "stream_hourly_long_trip_rate")
    streams.stream_hourly_long_trip_rate(
        spark, _stream_source(data_dir, "taxi_trips"), f"{work}/hourly_rate", f"{work}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{work}/hourly_rate")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir, "stream_score_requests")
    streams.stream_score_requests(
        spark, _stream_source(data_dir, "trip_requests"), _model(spark, data_dir), f"{work}/scored_requests", f"{work}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{work}/scored_requests")


# Per-row derived fields of raw trips -------------------------------------------


def _per_row(name: str, column):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        raw = _raw(spark, data_dir)
        return raw.select("trip_id", column(raw).alias(name))

    run.__doc__ = f"{name} of every raw trip, nothing filtered."
    return run


def _duration(raw: DataFrame):
    return duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")


trip_duration = _per_row("trip_duration_min", _duration)
pickup_hour = _per_row("pickup_hour", lambda raw: tc.pickup_hour("tpep_pickup_datetime"))
pickup_dayofweek = _per_row("pickup_dayofweek", lambda raw: tc.pickup_dayofweek("tpep_pickup_datetime"))
is_weekend = _per_row("is_weekend", lambda raw: tc.is_weekend(tc.pickup_dayofweek("tpep_pickup_datetime")))
airport_trip = _per_row("airport_trip", lambda raw: tc.airport_trip("PULocationID", "DOLocationID"))
long_trip_label = _per_row("long_trip", lambda raw: tc.long_trip(_duration(raw)))


def categorical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    dtypes = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        "trip_id", *[tc.integer_text(n, dtypes[n]).alias(n) for n in cleaning.CATEGORICAL_ID_COLUMNS]
    )


# Further views of clean trips and of the exported model ------------------------


def zone_long_trip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zone_long_trip_rate(_clean(spark, data_dir))


def weekday_hour_long_trip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.weekday_hour_long_trip_rate(_clean(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.probability_calibration(predict_class_and_probability(spark, data_dir))


def zone_pair_long_trip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zone_pair_long_trip_rate(_clean(spark, data_dir))


# Several months and outside conditions ------------------------------------


def load_clean_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the January file and the later deliveries into one table by month."""
    path = _work(spark, data_dir, "clean-months")
    months.load_months(_raw(spark, data_dir).withColumn("file_month", F.lit("2024-01")), "file_month", path)
    months.load_months(tables.read_trips(spark, tables.table_path(data_dir, "later_trips")), "file_month", path)
    return months.read_months(spark, path)


def monitor_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every model input and the label have moved since January."""
    numeric = ["trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek", "is_weekend", "airport_trip"]
    return drift.monthly_shift(
        load_clean_months(spark, data_dir), "2024-01", [*numeric, "long_trip"], list(cleaning.CATEGORICAL_ID_COLUMNS)
    )


def enrich_trips_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips with borough, weather and open street events."""
    other = [spark.read.parquet(tables.table_path(data_dir, t)) for t in ("taxi_zones", "weather_readings", "street_events")]
    return sinks.materialize(
        conditions.add_conditions(_clean(spark, data_dir), *other), _work(spark, data_dir, "enriched-trips")
    )


# Planning: calibrated risks, and where the vehicles are -----------------------


def calibrated_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's score, and the long-trip rate that past trips with such a score had."""
    return calibration.calibrate(
        predict_class_and_probability(spark, data_dir), score_trips(spark, data_dir).select("trip_number", "long_trip_probability")
    )


def expected_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long trips to expect per pickup zone and planned hour."""
    requests = _requests(spark, data_dir)
    dtype = requests.schema["pu_location_id"].dataType
    planned = requests.select(
        "trip_number", tc.integer_text("pu_location_id", dtype).alias("PULocationID"),
        scoring.parse_pickup_text("pickup_datetime").alias("pickup_at"),
    )
    return calibration.expected_long_trips(planned.join(calibrated_request_scores(spark, data_dir), "trip_number"))


def vehicles_on_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where long trips tie up vehicles."""
    return fleet.vehicles_under_way(_clean(spark, data_dir).where("long_trip = 1"))


def monitor_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes a mile takes per borough and hour of all months, against what is usual then."""
    zones = spark.read.parquet(tables.table_path(data_dir, "taxi_zones"))
    return fleet.congestion(load_clean_months(spark, data_dir), zones)


def estimate_request_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical and the slow duration of past trips like each request."""
    return durations.expected_durations(request_features(spark, data_dir), _clean(spark, data_dir))


def vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vehicles pile up or run short."""
    return fleet.vehicle_balance(_clean(spark, data_dir))


# Other ways to test the model -------------------------------------------------


def tree_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tree ensemble next to the regression and the baseline, on the test rows of all clean trips."""
    work = _work(spark, data_dir, "tree_model_comparison")
    result = training.train(spark, _raw(spark, data_dir), work, training.TrainingSettings(sample_size=0))
    return training.compare_with_trees(result, work)


def conditions_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether weather and street events improve the model."""
    trips = enrich_trips_with_conditions(spark, data_dir)
    return training.compare_with_conditions(trips, _work(spark, data_dir, "conditions_model_comparison"))


def backtest_later_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's quality in every later month, trained on the months before."""
    return training.backtest(load_clean_months(spark, data_dir), "2024-01", _work(spark, data_dir, "backtest"))
