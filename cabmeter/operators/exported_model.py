"""A fitted long-trip model exported as a table of terms, and scoring with it.

The terms table has one row per weight: the intercept, one per numeric input
(with its training centre, scale and fill value) and one per level of each
categorical input (with the fill level flagged and, on the pooled
``infrequent`` level, the list of rare categories it covers).

Scoring adds the numeric contributions as arithmetic on constants, and looks the
weight of each category up in a table of weights by a left join.  Spark sends
small tables to every task and splits busy categories of larger joins, so a
model may have any number of terms, in batch jobs as in streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import nan_to_null
from cabmeter.session import ensure_checkpoint_dir

NUMERIC_FEATURES = (
    "trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek", "is_weekend", "airport_trip",
)
CATEGORICAL_FEATURES = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES
INFREQUENT_LEVEL = "infrequent"
INTERCEPT = "intercept"

HIGHER_RISK = "Higher long-trip risk"
LOWER_RISK = "Lower long-trip risk"


@dataclass
class ExportedModel:
    """A model that is ready to score: a few constants, and the weight of every category."""

    intercept: float = 0.0
    #: Weight, centre, scale and fill value of each numeric input.
    numeric: dict[str, tuple[float, float, float, float | None]] = field(default_factory=dict)
    fill_levels: dict[str, str] = field(default_factory=dict)
    #: ``feature``, ``value`` and ``weight``, one row per category.
    categories: DataFrame | None = None


def read_model(terms: DataFrame) -> ExportedModel:
    """Read a terms table once; unknown feature names are ignored.

    A category has the weight of its own level, else that of the pooled level
    that lists it.
    """
    ensure_checkpoint_dir(terms.sparkSession)
    known = terms.where(F.col("feature").isin(INTERCEPT, *MODEL_INPUTS)).select(
        "feature", "level", "coefficient", "center", "scale", "fill_number", "is_fill", "members"
    ).checkpoint()
    out = ExportedModel()
    categorical = F.col("feature").isin(*CATEGORICAL_FEATURES)
    # The intercept, the numeric terms and one fill level an input.
    for r in known.where(~categorical | F.col("is_fill")).drop("members").collect():
        coef = float(r["coefficient"])
        if r["feature"] == INTERCEPT:
            out.intercept += coef
        elif r["feature"] in NUMERIC_FEATURES:
            center = float(r["center"]) if r["center"] is not None else 0.0
            scale = float(r["scale"]) if r["scale"] is not None else 1.0
            fill = float(r["fill_number"]) if r["fill_number"] is not None else None
            out.numeric[r["feature"]] = (coef, center, scale, fill)
        elif r["level"] is not None:
            out.fill_levels[r["feature"]] = r["level"]
    weights = known.where(categorical & F.col("level").isNotNull())
    own = weights.select("feature", F.col("level").alias("value"), F.col("coefficient").alias("own"))
    pooled = weights.where(F.col("level") == INFREQUENT_LEVEL).select(
        "feature", F.explode("members").alias("value"), F.col("coefficient").alias("pooled")
    )
    out.categories = own.unionByName(pooled, allowMissingColumns=True).groupBy("feature", "value").agg(
        F.coalesce(F.max("own"), F.max("pooled")).alias("weight")
    ).checkpoint()
    return out


def _with_effects(features: DataFrame, model: ExportedModel, keep: list[str]) -> DataFrame:
    """``keep`` columns and, as ``_<input>``, what every model input adds to the score's log-odds.

    A NULL (or NaN) numeric input takes its fill value and a scale of 0 counts as
    1.  A NULL category takes the fill level; an unknown one adds nothing.
    """
    effects = []
    for name in NUMERIC_FEATURES:
        coef, center, scale, fill = model.numeric.get(name, (0.0, 0.0, 1.0, None))
        x = nan_to_null(F.col(name).cast("double"))
        if fill is not None:
            x = F.coalesce(x, F.lit(fill))
        s = scale if scale != 0 else 1.0
        effects.append(F.coalesce(F.lit(coef) * (x - F.lit(center)) / F.lit(s), F.lit(0.0)).alias(f"_{name}"))
    texts = [
        F.coalesce(F.col(n).cast("string"), F.lit(model.fill_levels.get(n))).alias(f"_{n}_text") for n in CATEGORICAL_FEATURES
    ]
    rows = features.select(*keep, *effects, *texts)
    for name in CATEGORICAL_FEATURES:
        weights = model.categories.where(F.col("feature") == name).select(
            F.col("value").alias(f"_{name}_text"), F.col("weight").alias(f"_{name}")
        )
        rows = rows.join(weights, f"_{name}_text", "left")
    looked_up = [F.coalesce(f"_{n}", F.lit(0.0)).alias(f"_{n}") for n in CATEGORICAL_FEATURES]
    return rows.select(*keep, *[f"_{n}" for n in NUMERIC_FEATURES], *looked_up)


def score(features: DataFrame, model: ExportedModel, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``probability`` of each row that holds the ten model inputs."""
    z = F.lit(float(model.intercept))
    for name in MODEL_INPUTS:
        z = z + F.col(f"_{name}")
    return _with_effects(features, model, keep).select(*keep, (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("probability"))


def explain(features: DataFrame, model: ExportedModel, key: str) -> DataFrame:
    """How much each model input raises or lowers the score of each row, largest effect first.

    One row per ``key`` and input.  The contributions of a row and the intercept
    add up to its log-odds.  ``filled`` marks inputs without a value of their own.
    Inputs are put in order within their row, so nothing is shuffled for it.
    """
    missing = lambda n: nan_to_null(F.col(n).cast("double")).isNull() if n in NUMERIC_FEATURES else F.col(n).isNull()
    marked = features.select("*", F.array(*[missing(n) for n in MODEL_INPUTS]).alias("_missing"))
    effect = lambda i, n: F.struct(
        (-F.abs(f"_{n}")).alias("order"), F.lit(n).alias("feature"), F.col(f"_{n}").alias("contribution"),
        F.col("_missing")[i].alias("filled"),
    )
    effects = F.sort_array(F.array(*[effect(i, n) for i, n in enumerate(MODEL_INPUTS)]))
    return _with_effects(marked, model, [key, "_missing"]).select(key, F.posexplode(effects).alias("place", "e")).select(
        key, (F.col("place") + 1).alias("rank"), "e.feature", "e.contribution", _direction("e.contribution").alias("direction"),
        "e.filled",
    )


def _direction(effect: str) -> Column:
    return F.when(F.col(effect) >= 0, F.lit(HIGHER_RISK)).otherwise(F.lit(LOWER_RISK))


def term_names(terms: DataFrame) -> Column:
    return F.when(F.col("level").isNull(), F.col("feature")).otherwise(
        F.concat(F.col("feature"), F.lit("_"), F.col("level"))
    )


def coefficient_summary(terms: DataFrame) -> DataFrame:
    """Every term but the intercept with absolute value, direction and rank.

    Largest absolute value first, ties by feature name.  The table has one
    row per vocabulary entry of the model, so ranking it in one window is
    cheap whatever the size of the trip data.
    """
    order = Window.orderBy(F.desc("absolute_coefficient"), F.asc("feature"))
    return _effects(terms).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "feature", "coefficient", "absolute_coefficient", "direction",
    )


def _effects(terms: DataFrame) -> DataFrame:
    rows = terms.where(F.col("feature") != INTERCEPT).select(
        term_names(terms).alias("feature"),
        F.col("coefficient").cast("double").alias("coefficient"),
    )
    return rows.withColumn("absolute_coefficient", F.abs("coefficient")).withColumn("direction", _direction("coefficient"))


def top_coefficients(terms: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` terms of largest absolute weight (the coefficient chart)."""
    best = terms.where(F.col("feature") != INTERCEPT).orderBy(
        F.desc(F.abs(F.col("coefficient").cast("double"))), term_names(terms)
    ).limit(k)
    return coefficient_summary(best)
