"""Fitting and applying the input preparation of the long-trip model.

Numeric inputs: a NULL takes the exact training median, then the value is
centred on the training mean and divided by the population standard
deviation (a deviation of 0 counts as 1).  Categorical inputs (integer
text): a NULL takes the training mode (ties to the smallest text), texts seen
fewer than ``min_frequency`` times share one ``infrequent`` level, and an
unseen text sets no indicator.

All statistics come from aggregates over the training rows: one pass for the
means, population deviations and counts of the six numeric inputs (the
deviation after filling being pooled from the non-NULL moments), a
distributed selection for their exact medians, and one grouped count of
(input, text) pairs with map-side combining.  Categories are encoded by joining
rows to a table of levels, so there may be any number of them.  A fitted
pipeline carries its vocabulary, as Spark ML's own indexers do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import nan_to_null
from cabmeter.operators import quantiles
from cabmeter.operators.exported_model import CATEGORICAL_FEATURES, INFREQUENT_LEVEL, NUMERIC_FEATURES
from cabmeter.session import ensure_checkpoint_dir

MIN_FREQUENCY = 50


@dataclass
class FittedInputs:
    """Training statistics of the model inputs."""

    medians: dict[str, float | None] = field(default_factory=dict)
    centers: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    min_frequency: int = MIN_FREQUENCY
    train_rows: int = 0
    numeric_inputs: tuple[str, ...] = NUMERIC_FEATURES
    categorical_inputs: tuple[str, ...] = CATEGORICAL_FEATURES

    def frequent(self, name: str) -> list[str]:
        return sorted(v for v, n in self.counts.get(name, {}).items() if n >= self.min_frequency)

    def rare(self, name: str) -> list[str]:
        return sorted(v for v, n in self.counts.get(name, {}).items() if n < self.min_frequency)

    def vocabulary(self, name: str) -> list[str]:
        """Levels in slot order: frequent texts in code-point order, then the pooled level."""
        return self.frequent(name) + ([INFREQUENT_LEVEL] if self.rare(name) else [])


def numeric_statistics(
    train: DataFrame, exact: bool = True, accuracy: int = 10000, inputs: tuple[str, ...] = NUMERIC_FEATURES
) -> DataFrame:
    """One row with mean, deviation, counts and median of each numeric input.

    Exact medians come from distributed selection (``quantiles``) and are
    added as literals; approximate ones from a sketch in the same pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in inputs:
        x = nan_to_null(F.col(name).cast("double"))
        aggs += [
            F.avg(x).alias(f"{name}__mean"),
            F.stddev_pop(x).alias(f"{name}__std"),
            F.count(x).alias(f"{name}__count"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, 0.5, accuracy).cast("double").alias(f"{name}__median"))
    stats = train.agg(*aggs)
    if exact:
        medians = quantiles.exact_medians(train, list(inputs))
        stats = stats.select(
            "*", *[F.lit(medians[n]).cast("double").alias(f"{n}__median") for n in inputs]
        )
    return stats


def category_counts(train: DataFrame, inputs: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, value, rows) of every categorical input text; value NULL counts NULLs."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("feature"), F.col(n).cast("string").alias("value")) for n in inputs]
    )
    return train.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))


def category_levels(
    train: DataFrame, min_frequency: int = MIN_FREQUENCY, inputs: tuple[str, ...] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Every category with its rows, missing ones filled with the mode, and its level.

    Works for any number of categories, as only the four modes are broadcast.
    """
    counts = category_counts(train, inputs)
    fills = counts.groupBy("feature").agg(
        F.min_by("value", F.when(F.col("value").isNotNull(), F.struct(-F.col("rows"), F.col("value")))).alias("_mode"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("_missing"),
    )
    extra = F.when(F.col("value") == F.col("_mode"), F.coalesce("_missing", F.lit(0))).otherwise(0)
    filled = counts.where("value is not null").join(F.broadcast(fills), "feature").withColumn(
        "rows", F.col("rows") + extra
    )
    level = F.when(F.col("rows") >= min_frequency, F.col("value")).otherwise(F.lit(INFREQUENT_LEVEL))
    return filled.select("feature", "value", "rows", level.alias("level"))


def category_modes(train: DataFrame) -> dict[str, str]:
    """The most frequent text of each categorical input, ties to the smallest."""
    order = F.when(F.col("value").isNotNull(), F.struct(-F.col("rows"), F.col("value")))
    modes = category_counts(train).groupBy("feature").agg(F.min_by("value", order).alias("mode"))
    return {r["feature"]: r["mode"] for r in modes.collect()}


def level_table(
    train: DataFrame, min_frequency: int = MIN_FREQUENCY, inputs: tuple[str, ...] = CATEGORICAL_FEATURES
) -> DataFrame:
    """``feature``, ``value``, ``level`` and ``slot`` of every category seen in training.

    Slots count from 0 within an input, levels in code-point order and the pooled
    level last.  Levels are sorted and numbered where they are, not in one task.
    """
    seen = category_levels(train, min_frequency, inputs).select("feature", "value", "level", (F.col("rows") < min_frequency).alias("pooled"))
    ensure_checkpoint_dir(train.sparkSession)
    seen = seen.checkpoint()
    levels = seen.select("feature", "pooled", "level").distinct().orderBy("feature", "pooled", "level")
    columns = "feature string, pooled boolean, level string, place bigint"
    placed = train.sparkSession.createDataFrame(levels.rdd.zipWithIndex().map(lambda x: (*x[0], x[1])), columns)
    first = placed.groupBy("feature").agg(F.min("place").alias("first"))
    slots = placed.join(first, "feature").withColumn("slot", (F.col("place") - F.col("first")).cast("int"))
    return seen.join(slots, ["feature", "pooled", "level"]).select("feature", "value", "level", "slot").checkpoint()


def fitted_levels(spark: SparkSession, fitted: FittedInputs) -> DataFrame:
    """The same table from fitted inputs, without another pass over the training rows."""
    found = []
    for name in fitted.categorical_inputs:
        slots = {level: slot for slot, level in enumerate(fitted.vocabulary(name))}
        for value in fitted.counts[name]:
            level = value if fitted.counts[name][value] >= fitted.min_frequency else INFREQUENT_LEVEL
            found.append((name, value, level, slots[level]))
    return spark.createDataFrame(found, "feature string, value string, level string, slot int")


def with_slots(
    rows: DataFrame, levels: DataFrame, modes: dict[str, str], inputs: tuple[str, ...] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Add ``slot_<input>`` per categorical input: its place in the level table, NULL when unseen."""
    for name in inputs:
        text = F.coalesce(F.col(name).cast("string"), F.lit(modes.get(name)))
        slots = levels.where(F.col("feature") == name).select(F.col("value").alias("_value"), F.col("slot").alias(f"slot_{name}"))
        rows = rows.join(slots, text == F.col("_value"), "left").drop("_value")
    return rows


def fit_numeric(train: DataFrame, out: FittedInputs, exact: bool = True) -> FittedInputs:
    """Medians, centres and scales of the numeric inputs, from one aggregate."""
    stats = numeric_statistics(train, exact, inputs=out.numeric_inputs).collect()[0]
    n = int(stats["_rows"])
    out.train_rows = n
    for name in out.numeric_inputs:
        med = stats[f"{name}__median"]
        na = int(stats[f"{name}__count"])
        mean_a = stats[f"{name}__mean"]
        std_a = stats[f"{name}__std"]
        out.medians[name] = None if med is None else float(med)
        if na == 0 or n == 0:
            out.centers[name], out.scales[name] = 0.0, 1.0
            continue
        # Filling k NULLs with the median m pools two groups: the na observed
        # values and k copies of m.
        k = n - na
        m = float(med)
        mean = (na * mean_a + k * m) / n
        var = (na * std_a * std_a + (na * k / n) * (mean_a - m) ** 2) / n
        std = math.sqrt(max(var, 0.0))
        out.centers[name] = mean
        out.scales[name] = std if std > 0 else 1.0
    return out


def fit_categories(train: DataFrame, out: FittedInputs) -> FittedInputs:
    """Modes and (after filling) counts of every categorical text, from one grouped count."""
    rows = category_counts(train, out.categorical_inputs).collect()
    raw: dict[str, dict[str | None, int]] = {name: {} for name in out.categorical_inputs}
    for r in rows:
        raw[r["feature"]][r["value"]] = int(r["rows"])
    for name in out.categorical_inputs:
        seen = {v: c for v, c in raw[name].items() if v is not None}
        mode = min(seen, key=lambda v: (-seen[v], v)) if seen else None
        out.modes[name] = mode
        nulls = raw[name].get(None, 0)
        if mode is not None and nulls:
            seen[mode] += nulls
        out.counts[name] = seen
    return out


def fit_inputs(
    train: DataFrame,
    min_frequency: int = MIN_FREQUENCY,
    exact: bool = True,
    numeric: bool = True,
    categorical: bool = True,
    more_numeric: tuple[str, ...] = (),
    more_categorical: tuple[str, ...] = (),
) -> FittedInputs:
    """Compute the statistics of the input preparation from training rows.

    ``more_numeric`` and ``more_categorical`` are columns to use next to the ten model inputs.
    """
    out = FittedInputs(
        min_frequency=min_frequency, numeric_inputs=NUMERIC_FEATURES + more_numeric,
        categorical_inputs=CATEGORICAL_FEATURES + more_categorical,
    )
    if numeric:
        fit_numeric(train, out, exact)
    if categorical:
        fit_categories(train, out)
    return out


def model_inputs_only(fitted: FittedInputs) -> FittedInputs:
    """The same statistics for the ten model inputs alone."""
    return replace(fitted, numeric_inputs=NUMERIC_FEATURES, categorical_inputs=CATEGORICAL_FEATURES)


def _dbl(v: float) -> Column:
    return F.lit(float(v)).cast("double")


def filled_numeric(fitted: FittedInputs, name: str) -> Column:
    x = nan_to_null(F.col(name).cast("double"))
    med = fitted.medians.get(name)
    return F.coalesce(x, _dbl(med)) if med is not None else x


def scaled_numeric(fitted: FittedInputs, name: str) -> Column:
    return (filled_numeric(fitted, name) - _dbl(fitted.centers[name])) / _dbl(fitted.scales[name])


def filled_category(fitted: FittedInputs, name: str) -> Column:
    text = F.col(name).cast("string")
    mode = fitted.modes.get(name)
    return F.coalesce(text, F.lit(mode)) if mode is not None else text


def encode_categories(rows: DataFrame, key: str, levels: DataFrame, modes: dict[str, str]) -> DataFrame:
    """``key``, ``feature``, ``level`` and ``slot`` for each categorical input of a row; NULL when unseen."""
    cells = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.coalesce(F.col(n).cast("string"), F.lit(modes.get(n))).alias("value"))
        for n in CATEGORICAL_FEATURES
    ])
    return rows.select(key, F.inline(cells)).join(levels, ["feature", "value"], "left").select(key, "feature", "level", "slot")


def encode_vectors(rows: DataFrame, fitted: FittedInputs, levels: DataFrame) -> DataFrame:
    """Add ``features``: the scaled numbers, then one block per categorical input with a 1 in its slot."""
    sizes = {r["feature"]: r["size"] for r in levels.groupBy("feature").agg((F.max("slot") + 1).alias("size")).collect()}
    blocks = [F.array(*[scaled_numeric(fitted, n) for n in NUMERIC_FEATURES])]
    for name in CATEGORICAL_FEATURES:
        slot, size = F.col(f"slot_{name}"), sizes.get(name, 0)
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        blocks.append(F.when(slot.isNull(), zeros(size)).otherwise(
            F.concat(zeros(slot), F.array(F.lit(1.0)), zeros(size - 1 - slot))
        ))
    return with_slots(rows, levels, fitted.modes).select(*rows.columns, F.concat(*blocks).alias("features"))


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def preparation_sql(fitted: FittedInputs) -> str:
    """SQL of the fitted preparation, for a ``SQLTransformer`` stage.

    Keeping the statistics as literals in SQL makes the whole model a stock
    ``PipelineModel`` that saves and loads with no custom code.
    """
    items = ["*"]
    for name in fitted.numeric_inputs:
        med = fitted.medians.get(name)
        x = f"nanvl(CAST({name} AS DOUBLE), CAST(NULL AS DOUBLE))"
        filled = f"coalesce({x}, {_sql_literal(med)})" if med is not None else x
        items.append(
            f"({filled} - {_sql_literal(fitted.centers[name])}) / {_sql_literal(fitted.scales[name])} AS {name}__scaled"
        )
    for name in fitted.categorical_inputs:
        mode = fitted.modes.get(name)
        text = f"CAST({name} AS STRING)"
        filled = f"coalesce({text}, {_sql_literal(mode)})" if mode is not None else text
        rare = fitted.rare(name)
        if rare:
            listed = ", ".join(_sql_literal(v) for v in rare)
            level = f"CASE WHEN {filled} IN ({listed}) THEN '{INFREQUENT_LEVEL}' ELSE {filled} END"
        else:
            level = filled
        items.append(f"coalesce({level}, '') AS {name}__level")
    return "SELECT " + ",\n       ".join(items) + "\nFROM __THIS__"


def feature_names(fitted: FittedInputs) -> list[str]:
    """Names of the encoded vector's entries, in order."""
    names = list(fitted.numeric_inputs)
    for name in fitted.categorical_inputs:
        names += [f"{name}_{level}" for level in fitted.vocabulary(name)]
    return names
