"""The training job: clean, sample, split, fit, evaluate and write the outputs.

One Spark application runs the whole job.  The raw table is scanned for the
cleaning counts, then the modelling rows (the sample, or every clean row when
the sample size is 0) are split 80/20 by class and written once as a compact
Parquet table in the job's output folder.  Everything after that - fitting
statistics, the logistic regression's iterations, scoring and evaluation -
reads that table, so the lineage is short and a lost executor costs a re-read
of a few columns rather than a re-run of the cleaning.  Only statistics,
vocabularies and coefficients ever reach the driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import nan_to_null
from cabmeter.operators import cleaning, evaluation, exported_model, modeling, preprocessing, profiling, sampling
from cabmeter.sources import sinks

MODEL_INPUT_COLUMNS = ("trip_id", *exported_model.MODEL_INPUTS, "long_trip")
#: Conditions at the pickup that a model may use as further inputs.
CONDITION_NUMBERS = ("temperature_c", "precipitation_mm", "open_events")
CONDITION_TEXTS = ("sky",)


@dataclass(frozen=True)
class TrainingSettings:
    sample_size: int = sampling.DEFAULT_SAMPLE_SIZE
    seed: int = sampling.DEFAULT_SEED
    test_share: float = sampling.TEST_SHARE
    min_frequency: int = 50
    bounds: cleaning.CleaningBounds = field(default_factory=cleaning.CleaningBounds)


@dataclass
class TrainingResult:
    model: modeling.TrainedModel
    raw_rows: int
    clean_rows: int
    survivors: dict[str, int]
    modelled: DataFrame
    scored: DataFrame
    comparison: DataFrame
    report: DataFrame


def modelling_rows(
    spark: SparkSession, raw: DataFrame, settings: TrainingSettings, work_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Clean rows (sampled when 0 < n < clean rows) with their split, written once.

    Returns the re-read table and the survivor counts of the cleaning steps.
    """
    survivors = cleaning.survivor_counts(raw, settings.bounds).collect()[0].asDict()
    clean_rows = int(survivors[f"kept_{len(cleaning.CLEANING_RULES)}"])
    clean = cleaning.clean_trips(raw, settings.bounds).select(*MODEL_INPUT_COLUMNS, "trip_duration_min")
    n = settings.sample_size
    rows = sampling.exact_sample(clean, n, settings.seed) if 0 < n < clean_rows else clean
    # The narrow modelling rows are written once; the split reads them, not the raw file.
    rows = sinks.materialize(rows, f"{work_dir}/model_rows")
    split = sampling.stratified_split(rows, test_share=settings.test_share, seed=settings.seed)
    return sinks.materialize(split, f"{work_dir}/modelling_rows"), survivors


def _scores(scored: DataFrame, name: str) -> DataFrame:
    return scored.select(
        F.lit(name).alias("model"), F.col("long_trip").alias("y_true"), F.col("predicted_class").alias("y_pred"),
        F.col("probability").alias("y_score"),
    )


def fit_and_evaluate(modelled: DataFrame, settings: TrainingSettings) -> tuple[modeling.TrainedModel, DataFrame]:
    """Fit both models on the train split and score the test split with each."""
    train = modelled.where(F.col("split") == "train")
    test = modelled.where(F.col("split") == "test")
    model = modeling.fit_logistic_regression(train, min_frequency=settings.min_frequency)
    keep = ["trip_id", "long_trip"]
    lr = _scores(modeling.predict(model.pipeline, test, keep), modeling.MODEL_NAME)
    base = modeling.baseline_scores(train, test, keep).select(
        F.lit(modeling.BASELINE_NAME).alias("model"),
        F.col("long_trip").alias("y_true"),
        "y_pred",
        "y_score",
    )
    return model, base.unionByName(lr)


def compare_models(scored: DataFrame) -> DataFrame:
    """Baseline first, then the regression, as in the written reports."""
    order = F.when(F.col("model") == modeling.BASELINE_NAME, 0).otherwise(1)
    return evaluation.model_comparison(scored, ["model"]).orderBy(order)


def terms_frame(spark: SparkSession, model: modeling.TrainedModel) -> DataFrame:
    return spark.createDataFrame(modeling.export_terms(model), modeling.TERMS_SCHEMA)


def train(spark: SparkSession, raw: DataFrame, work_dir: str, settings: TrainingSettings = TrainingSettings()) -> TrainingResult:
    modelled, survivors = modelling_rows(spark, raw, settings, work_dir)
    model, scored = fit_and_evaluate(modelled, settings)
    scored = sinks.materialize(scored, f"{work_dir}/test_scores")
    return TrainingResult(
        model=model,
        raw_rows=int(survivors["raw_rows"]),
        clean_rows=int(survivors[f"kept_{len(cleaning.CLEANING_RULES)}"]),
        survivors={k: int(v) for k, v in survivors.items()},
        modelled=modelled,
        scored=scored,
        comparison=compare_models(scored),
        report=evaluation.classification_report(scored, ["model"]),
    )


def run_summary(spark: SparkSession, result: TrainingResult, settings: TrainingSettings, source: str) -> DataFrame:
    """One row of nested structs describing the run."""
    modelled = result.modelled
    dataset = profiling.sample_summary(modelled, F.lit(result.raw_rows), F.lit(result.clean_rows)).select(
        F.struct(F.lit(source).alias("source"), "*").alias("dataset")
    )
    classes = profiling.target_distribution(modelled).agg(
        F.collect_list(F.struct("target_value", "label", "rows", "share")).alias("target_distribution")
    )
    inputs = spark.range(1).select(
        F.struct(
            F.array(*[F.lit(n) for n in exported_model.NUMERIC_FEATURES]).alias("numeric"),
            F.array(*[F.lit(n) for n in exported_model.CATEGORICAL_FEATURES]).alias("categorical"),
            F.lit("long_trip").alias("target"),
            F.lit(len(modeling.preprocessing.feature_names(result.model.fitted))).alias("encoded_features"),
        ).alias("model_inputs")
    )
    split = profiling.split_summary(modelled).agg(
        F.struct(
            F.first(F.when(F.col("split") == "train", F.col("rows")), ignorenulls=True).alias("train_rows"),
            F.first(F.when(F.col("split") == "test", F.col("rows")), ignorenulls=True).alias("test_rows"),
            F.first(F.when(F.col("split") == "train", F.col("long_trip_rate")), ignorenulls=True).alias(
                "train_long_trip_rate"
            ),
            F.first(F.when(F.col("split") == "test", F.col("long_trip_rate")), ignorenulls=True).alias(
                "test_long_trip_rate"
            ),
            F.lit(settings.test_share).alias("test_share"),
            F.lit(settings.seed).alias("seed"),
        ).alias("train_test_split")
    )
    metric_cols = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    comp = result.comparison
    models = comp.agg(
        *[
            F.first(
                F.when(F.col("model") == name, F.struct(*metric_cols)), ignorenulls=True
            ).alias(alias)
            for name, alias in (
                (modeling.BASELINE_NAME, "baseline_most_frequent"),
                (modeling.MODEL_NAME, "logistic_regression"),
            )
        ]
    )
    order = F.array_position(F.array(*[F.lit(x) for x in evaluation.REPORT_LABELS]), F.col("row_label"))
    report = result.report.where(F.col("model") == modeling.MODEL_NAME).agg(
        F.sort_array(
            F.collect_list(F.struct(order.alias("_order"), "row_label", "precision", "recall", "f1_score", "support"))
        ).alias("_rows")
    ).select(F.transform("_rows", lambda r: r.dropFields("_order")).alias("classification_report"))
    return dataset.crossJoin(classes).crossJoin(inputs).crossJoin(split).crossJoin(models).crossJoin(report)


def outcome_row(result: TrainingResult) -> DataFrame:
    """Counts of the run and the regression's test metrics, one row."""
    modelled = result.modelled
    counts = modelled.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if((F.col("split") == "test") & (F.col("long_trip") == 1)).alias("test_long_trips"),
    )
    lr = result.comparison.where(F.col("model") == modeling.MODEL_NAME).select(
        *[F.col(m).alias(f"model_{m}") for m in ("accuracy", "precision", "recall", "f1", "roc_auc")]
    )
    return counts.crossJoin(lr).select(
        F.lit(result.raw_rows).cast("long").alias("raw_rows"),
        F.lit(result.clean_rows).cast("long").alias("clean_rows"),
        F.col("sample_rows").cast("long"),
        F.col("train_rows").cast("long"),
        F.col("test_rows").cast("long"),
        F.col("test_long_trips").cast("long"),
        "model_accuracy", "model_precision", "model_recall", "model_f1", "model_roc_auc",
    )


def write_outputs(
    spark: SparkSession,
    raw: DataFrame,
    result: TrainingResult,
    settings: TrainingSettings,
    report_dir: str,
    model_dir: str,
    source: str,
) -> dict[str, str]:
    """Write the report tables, the run summary and the fitted model."""
    n = settings.sample_size
    sample_n = n if 0 < n < result.clean_rows else 0
    paths = {
        "preprocessing_audit": f"{report_dir}/preprocessing_audit",
        "target_distribution": f"{report_dir}/target_distribution",
        "model_metrics": f"{report_dir}/model_metrics",
        "model_coefficients": f"{report_dir}/model_coefficients",
        "metrics": f"{report_dir}/metrics",
        "model_terms": f"{report_dir}/model_terms",
        "model": model_dir,
    }
    terms = terms_frame(spark, result.model)
    # The audit is rebuilt from the counts the job already took; no new pass over the trips.
    counts = spark.createDataFrame([result.survivors]).select(
        *[F.col(k).cast("long").alias(k) for k in result.survivors]
    )
    audit = cleaning.audit_from_counts(counts, [cleaning.sample_step(sample_n)])
    sinks.write_report_csv(audit, paths["preprocessing_audit"])
    sinks.write_report_csv(profiling.target_distribution(result.modelled), paths["target_distribution"])
    sinks.write_report_csv(result.comparison, paths["model_metrics"])
    # Largest effect first: sorted, then gathered into one ordered file.
    sinks.write_report_csv(
        exported_model.coefficient_summary(terms).orderBy("rank").drop("rank"), paths["model_coefficients"]
    )
    sinks.write_summary_json(run_summary(spark, result, settings, source), paths["metrics"])
    terms.coalesce(1).write.mode("overwrite").parquet(paths["model_terms"])
    result.model.pipeline.write().overwrite().save(model_dir)
    return paths


def data_key(path: str) -> str:
    """Short stable name of an input location, for per-input output folders."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def compare_with_trees(result: TrainingResult, work_dir: str) -> DataFrame:
    """Metrics of a tree ensemble, fitted on the same training rows, next to both models of a run."""
    part = lambda name: result.modelled.where(F.col("split") == name)
    trees = modeling.fit_trees(part("train"), result.model.fitted, result.model.class_rows)
    scored = _scores(modeling.predict(trees, part("test"), ["long_trip"]), modeling.TREE_NAME)
    scored = sinks.materialize(scored, f"{work_dir}/tree_scores")
    return result.comparison.unionByName(evaluation.model_comparison(scored, ["model"]))


def compare_with_conditions(
    trips: DataFrame, work_dir: str, settings: TrainingSettings = TrainingSettings(sample_size=0)
) -> DataFrame:
    """Metrics of the regression with and without weather and street events, on the same rows.

    ``trips`` are clean trips with their conditions.  Missing conditions are filled
    like any other input; one that no training row has is left out.  ``trips`` are read
    several times; store them first if they take work to compute.
    """
    inputs = [*MODEL_INPUT_COLUMNS, *CONDITION_NUMBERS, *CONDITION_TEXTS]
    split = sampling.stratified_split(trips.select(*inputs), test_share=settings.test_share, seed=settings.seed)
    rows = sinks.materialize(split, f"{work_dir}/modelling_rows")
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    known = train.agg(
        F.count("*").alias("rows"), *[F.count(nan_to_null(c)).alias(c) for c in CONDITION_NUMBERS],
        *[F.count(c).alias(c) for c in CONDITION_TEXTS],
    ).first()
    more = [tuple(c for c in names if known[c]) for names in (CONDITION_NUMBERS, CONDITION_TEXTS)]
    # Both models prepare their common inputs alike, so all inputs are fitted together.
    every = preprocessing.fit_inputs(train, settings.min_frequency, more_numeric=more[0], more_categorical=more[1])
    scored = None
    for name, fitted in ((modeling.MODEL_NAME, preprocessing.model_inputs_only(every)), (modeling.CONDITIONS_NAME, every)):
        model = modeling.fit_logistic_regression(train, fitted)
        part = _scores(modeling.predict(model.pipeline, test, ["long_trip"]), name)
        scored = part if scored is None else scored.unionByName(part)
    scored = sinks.materialize(scored, f"{work_dir}/test_scores")
    return evaluation.model_comparison(scored, ["model"]).select(
        "model", F.lit(known["rows"]).cast("bigint").alias("train_rows"), F.lit(test.count()).cast("bigint").alias("test_rows"),
        "accuracy", "precision", "recall", "f1", "roc_auc",
    )


def backtest(
    months: DataFrame, first: str, work_dir: str, min_frequency: int = preprocessing.MIN_FREQUENCY
) -> DataFrame:
    """Test the model on every month after ``first``, trained on all months before it.

    ``months`` holds clean trips with their ``month``.  Fill values, scales and
    categories come from the earlier months as well.  Metrics are NULL for a month
    without earlier trips.
    """
    spark = months.sparkSession
    rows = sinks.materialize(months.select("month", *MODEL_INPUT_COLUMNS), f"{work_dir}/model_rows")
    counts = rows.groupBy("month").agg(F.count("*").alias("rows"), F.count_if(F.col("long_trip") == 1).alias("long"))
    # The driver sees one row per calendar month.
    report, scores, earlier = [], [], 0
    for row in counts.orderBy("month").collect():
        month = row["month"]
        if month > first:
            report.append((month, earlier, row["rows"], row["long"]))
            if earlier:
                model = modeling.fit_logistic_regression(rows.where(F.col("month") < month), min_frequency=min_frequency)
                tested = modeling.predict(model.pipeline, rows.where(F.col("month") == month), ["month", "long_trip"])
                scores.append(sinks.materialize(tested, f"{work_dir}/scores/{month}"))
        earlier += row["rows"]
    columns = "month string, train_rows bigint, test_rows bigint, test_long_trips bigint"
    scored = spark.createDataFrame([], "month string, long_trip int, probability double, predicted_class int")
    for part in scores:
        scored = scored.unionByName(part)
    metrics = evaluation.model_comparison(scored, ["month"], "long_trip", "predicted_class", "probability")
    return spark.createDataFrame(report, columns).join(metrics, "month", "left")


def load_or_train(
    spark: SparkSession,
    raw: DataFrame,
    model_dir: str,
    work_dir: str,
    settings: TrainingSettings = TrainingSettings(sample_size=0),
) -> tuple[PipelineModel, bool]:
    """The saved model at ``model_dir``; if absent, fit it on ``raw`` and save it first.

    The fit uses every clean row (or an exact sample when ``settings.sample_size``
    is positive), with no held-out split, so the saved model serves scoring.
    """
    if sinks.path_exists(spark, f"{model_dir}/complete/_SUCCESS"):
        return PipelineModel.load(model_dir), False
    clean = cleaning.clean_trips(raw, settings.bounds).select(*MODEL_INPUT_COLUMNS)
    if settings.sample_size > 0:
        clean = sampling.exact_sample(clean, settings.sample_size, settings.seed)
    rows = sinks.materialize(clean, f"{work_dir}/training_rows")
    model = modeling.fit_logistic_regression(rows, min_frequency=settings.min_frequency)
    model.pipeline.write().overwrite().save(model_dir)
    # Written last, so that a model whose saving was cut short is trained again.
    spark.range(1).write.parquet(f"{model_dir}/complete")
    return PipelineModel.load(model_dir), True
