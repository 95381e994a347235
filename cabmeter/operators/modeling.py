"""The class-balanced logistic regression and the majority-class baseline.

The model is a stock Spark ML ``PipelineModel``:

1. ``SQLTransformer`` with the fitted fill values, centres, scales and rare
   lists as literals (see ``preprocessing.preparation_sql``);
2. ``StringIndexerModel`` built from the fitted vocabularies, with unseen
   texts sent to an extra index;
3. ``OneHotEncoder`` that drops that extra index, so an unseen text sets no
   indicator;
4. ``VectorAssembler``: six scaled numbers, then the four indicator blocks;
5. ``LogisticRegressionModel`` with the weights that minimise
   0.5 * |w|^2 + sum(weight * log-loss), each row weighted by n / (2 * n_class).

The weights come from Newton's method (see ``newton``), which needs about ten
passes over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators import newton, preprocessing
from cabmeter.operators.exported_model import INFREQUENT_LEVEL

LABEL = "long_trip"
WEIGHT = "class_weight"
FEATURES = "features"

MODEL_NAME = "Balanced logistic regression"
BASELINE_NAME = "Most frequent baseline"
TREE_NAME = "Tree-based model"
CONDITIONS_NAME = "With weather and events"
TREES = 20
TREE_DEPTH = 8
#: Most rows of a task that grows trees, as it holds them in memory.
TREE_TASK_ROWS = 500_000


@dataclass
class TrainedModel:
    pipeline: PipelineModel
    fitted: preprocessing.FittedInputs
    class_rows: dict[int, int]

    @property
    def logistic(self):
        return self.pipeline.stages[-1]

    def coefficients(self) -> list[tuple[str, float]]:
        names = preprocessing.feature_names(self.fitted)
        values = self.logistic.coefficients.toArray().tolist()
        return list(zip(names, values))

    @property
    def intercept(self) -> float:
        return float(self.logistic.intercept)


def class_rows(train: DataFrame, label: str = LABEL) -> dict[int, int]:
    rows = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).collect()
    return {int(r[label]): int(r["rows"]) for r in rows}


def balanced_class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per class present: rows and weight = all rows / (2 * rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return counts.crossJoin(total).select(
        F.col(label).cast("int").alias(label),
        F.col("rows").cast("long").alias("rows"),
        (F.col("_total").cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    )


def weight_column(rows: dict[int, int], label: str = LABEL) -> Column:
    total = sum(rows.values())
    expr = None
    for cls, n in sorted(rows.items()):
        w = F.lit(total / (2.0 * n))
        expr = F.when(F.col(label) == cls, w) if expr is None else expr.when(F.col(label) == cls, w)
    return expr if expr is not None else F.lit(1.0)


def _indexing_stages(fitted: preprocessing.FittedInputs) -> list:
    prep = SQLTransformer(statement=preprocessing.preparation_sql(fitted))
    # One indexer per input: a multi-column indexer pads short vocabularies.
    indexers = [
        StringIndexerModel.from_labels(
            fitted.vocabulary(n), inputCol=f"{n}__level", outputCol=f"{n}__index", handleInvalid="keep"
        )
        for n in fitted.categorical_inputs
    ]
    return [prep, *indexers]


def _assembler(fitted: preprocessing.FittedInputs, categories: str) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[f"{n}__scaled" for n in fitted.numeric_inputs]
        + [f"{n}__{categories}" for n in fitted.categorical_inputs],
        outputCol=FEATURES,
    )


def preparation_stages(fitted: preprocessing.FittedInputs) -> list:
    encoder = OneHotEncoder(
        inputCols=[f"{n}__index" for n in fitted.categorical_inputs],
        outputCols=[f"{n}__onehot" for n in fitted.categorical_inputs],
        dropLast=True,
    )
    return [*_indexing_stages(fitted), encoder, _assembler(fitted, "onehot")]


def encoded_rows(
    train: DataFrame, fitted: preprocessing.FittedInputs, levels: DataFrame, rows: dict[int, int]
) -> DataFrame:
    """Label, weight, scaled numbers and category slots of each row, as ``newton`` reads them."""
    columns = [F.col(LABEL).alias("label"), weight_column(rows).alias("weight")]
    columns += [preprocessing.scaled_numeric(fitted, n).alias(f"x{i}") for i, n in enumerate(fitted.numeric_inputs)]
    first = len(fitted.numeric_inputs)
    for name in fitted.categorical_inputs:
        columns.append(F.coalesce(F.col(f"slot_{name}") + first, F.lit(-1)).alias(f"slot_{name}"))
        first += len(fitted.vocabulary(name))
    # Most trips share a few vendors and rate codes, so rows stay where they are and the
    # levels come to them.  The model holds its vocabulary in any case.
    return preprocessing.with_slots(train, F.broadcast(levels), fitted.modes, fitted.categorical_inputs).select(*columns)


def logistic_model(train: DataFrame, weights: list[float], intercept: float) -> LogisticRegressionModel:
    """A Spark ML model with the given weights."""
    spark = train.sparkSession
    java = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        "long_trip_model", _py2java(spark.sparkContext, DenseVector(weights)), float(intercept)
    )
    return LogisticRegressionModel(java).setFeaturesCol(FEATURES)


def fit_logistic_regression(
    train: DataFrame,
    fitted: preprocessing.FittedInputs | None = None,
    min_frequency: int = preprocessing.MIN_FREQUENCY,
) -> TrainedModel:
    """Fit preparation and the weighted, L2-penalized logistic regression.

    ``train`` is read several times; store it first if it takes work to compute.
    """
    if fitted is None:
        fitted = preprocessing.fit_inputs(train, min_frequency)
    rows = class_rows(train)
    if not rows:
        raise ValueError("no training rows")
    levels = preprocessing.fitted_levels(train.sparkSession, fitted)
    encoded = encoded_rows(train, fitted, levels, rows)
    numbers = len(fitted.numeric_inputs)
    weights, intercept = newton.minimise(encoded, numbers, len(preprocessing.feature_names(fitted)) - numbers)
    prepared = Pipeline(stages=preparation_stages(fitted)).fit(train)
    return TrainedModel(PipelineModel([*prepared.stages, logistic_model(train, weights, intercept)]), fitted, rows)


def fit_trees(
    train: DataFrame, fitted: preprocessing.FittedInputs, rows: dict[int, int], seed: int = 42
) -> PipelineModel:
    """A random forest over the same prepared inputs, with categories as they are.

    Missing values are filled, and a category that training did not see is one of its own.
    """
    most = max(len(fitted.vocabulary(n)) for n in fitted.categorical_inputs)
    forest = RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, numTrees=TREES, maxDepth=TREE_DEPTH, seed=seed,
        maxBins=max(32, most + 1),
    )
    stages = [*_indexing_stages(fitted), _assembler(fitted, "index"), forest]
    return Pipeline(stages=stages).fit(spread_rows(train, sum(rows.values())).withColumn(WEIGHT, weight_column(rows)))


def spread_rows(train: DataFrame, rows: int) -> DataFrame:
    """``train`` in enough partitions for about ``TREE_TASK_ROWS`` in each; small tables stay as they are."""
    tasks = -(-rows // TREE_TASK_ROWS)
    return train.repartition(tasks) if tasks > train.rdd.getNumPartitions() else train


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` (of class 1) and ``predicted_class``."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(*keep, p.alias("probability")).withColumn(
        "predicted_class", (F.col("probability") > F.lit(0.5)).cast("int")
    )


def baseline_scores(train: DataFrame, target: DataFrame, keep: list[str], label: str = LABEL) -> DataFrame:
    """Score ``target`` rows with the majority class and rate of ``train``."""
    stats = train.agg(
        F.count_if(F.col(label) == 0).alias("_n0"),
        F.count_if(F.col(label) == 1).alias("_n1"),
        F.avg(F.col(label).cast("double")).alias("_rate"),
    ).select(
        F.when(F.col("_n1") > F.col("_n0"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("y_pred"),
        F.coalesce(F.col("_rate"), F.lit(0.0)).alias("y_score"),
    )
    # One row of statistics, broadcast to every task of the target.
    return target.select(*keep).crossJoin(F.broadcast(stats))


def export_terms(model: TrainedModel) -> list[tuple]:
    """Terms table rows (term_id, feature, level, coefficient, center, scale,
    fill_number, is_fill, members) of a trained model."""
    fitted = model.fitted
    coefs = dict(model.coefficients())
    out = [(1, "intercept", None, model.intercept, None, None, None, False, None)]
    tid = 1
    for name in fitted.numeric_inputs:
        tid += 1
        out.append(
            (tid, name, None, coefs[name], fitted.centers[name], fitted.scales[name], fitted.medians.get(name), False, None)
        )
    for name in fitted.categorical_inputs:
        mode = fitted.modes.get(name)
        rare = fitted.rare(name)
        fill_level = INFREQUENT_LEVEL if mode in rare else mode
        for level in fitted.vocabulary(name):
            tid += 1
            members = rare if level == INFREQUENT_LEVEL else None
            out.append(
                (tid, name, level, coefs[f"{name}_{level}"], None, None, None, level == fill_level, members)
            )
    return out


TERMS_SCHEMA = (
    "term_id bigint, feature string, level string, coefficient double, center double, scale double, "
    "fill_number double, is_fill boolean, members array<string>"
)
