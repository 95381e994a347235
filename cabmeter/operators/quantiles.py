"""Exact medians by distributed selection.

1. One aggregate counts the values of every column and brackets the middle
   ranks with a quantile sketch (``percentile_approx``, rank error 1/accuracy).
2. A second one counts the values below the bracket and builds the histogram of
   the values inside it - about 6/accuracy of the rows, whatever their number -
   with map-side combining.
3. The middle values are read from that small histogram.

The requested columns are written once (narrow, on shared storage), and
every pass handles all of them at once.  If a bracket misses the middle ranks
(possible only for tiny inputs), that column is retried with the full range; a
band of very many distinct values is narrowed again with a sketch of the band.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import nan_to_null
from cabmeter.session import ensure_checkpoint_dir, job_dir
from cabmeter.sources import sinks

SKETCH_ACCURACY = 10_000
# Most distinct values of a band read back in one go.
MAX_BAND = 2_000_000


def _middle_ranks(n: int) -> tuple[int, int]:
    return (n - 1) // 2, n // 2


def _interpolate(lower: float, upper: float) -> float:
    # The same arithmetic as a linear-interpolation percentile at 0.5.
    return lower + (upper - lower) * 0.5


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Exact median (mean of the two middle values for an even count) of each column.

    NULL and NaN are ignored; a column with no value gives None.
    """
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    # The later passes read these narrow columns from the shared work folder instead
    # of recomputing them from the source.  Tasks can share a Parquet file, while one
    # task would have to read a whole partition of a checkpoint.
    ensure_checkpoint_dir(values.sparkSession)
    values = sinks.materialize(values, job_dir(values.sparkSession, "median_values", uuid.uuid4().hex))
    margin = 3.0 / accuracy
    probs = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    first = values.agg(
        *[F.count(c).alias(f"{c}__n") for c in columns],
        *[F.percentile_approx(c, probs, accuracy).alias(f"{c}__q") for c in columns],
    ).collect()[0]
    counts = {c: int(first[f"{c}__n"]) for c in columns}
    brackets = {c: (first[f"{c}__q"][0], first[f"{c}__q"][1]) for c in columns if counts[c] > 0}
    out: dict[str, float | None] = {c: None for c in columns if counts[c] == 0}
    pending = dict(brackets)
    while pending:
        found = _select_in_bands(values, pending, counts, accuracy)
        pending = {c: r for c, r in found.items() if isinstance(r, tuple)}
        out.update({c: r for c, r in found.items() if not isinstance(r, tuple)})
    return out


def _select_in_bands(
    values: DataFrame,
    brackets: dict[str, tuple[float | None, float | None]],
    counts: dict[str, int],
    accuracy: int,
) -> dict[str, float | tuple]:
    """One pass: rows below each bracket and the band histograms.

    Returns each column's median, or a narrower (or wider) bracket to try.
    """
    cols = list(brackets)

    def in_band(c: str):
        lo, hi = brackets[c]
        cond = F.col(c).isNotNull()
        if lo is not None:
            cond = cond & (F.col(c) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(c) <= F.lit(hi))
        return cond

    below = values.agg(
        *[
            F.count_if(F.col(c) < F.lit(brackets[c][0])).alias(c) if brackets[c][0] is not None else F.lit(0).alias(c)
            for c in cols
        ]
    ).collect()[0]
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.when(in_band(c), F.col(c)).alias("value")) for c in cols])
    band = (
        values.select(F.inline(cells))
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    sizes = {
        r["column"]: (int(r["distinct"]), int(r["rows"]))
        for r in band.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"), F.sum("rows").alias("rows")).collect()
    }
    small = [c for c in cols if sizes.get(c, (0, 0))[0] <= MAX_BAND]
    hists: dict[str, list[tuple[float, int]]] = {c: [] for c in small}
    if small:
        for r in band.where(F.col("column").isin(*small)).collect():
            hists[r["column"]].append((r["value"], int(r["rows"])))
    result: dict[str, float | tuple] = {}
    for c in cols:
        k_lo, k_hi = _middle_ranks(counts[c])
        offset = int(below[c])
        band_rows = sizes.get(c, (0, 0))[1]
        if offset > k_lo or offset + band_rows <= k_hi:
            # The bracket missed the middle ranks: use the whole range.
            result[c] = (None, None)
        elif c in small:
            hist = sorted(hists[c])
            result[c] = _interpolate(_value_at(hist, k_lo - offset), _value_at(hist, k_hi - offset))
        else:
            # Too many distinct values in the band: bracket again within it.
            finer = accuracy * 10
            margin = 3.0 / finer
            probs = [max(0.0, (k_lo - offset) / band_rows - margin), min(1.0, (k_hi - offset + 1) / band_rows + margin)]
            q = values.where(in_band(c)).agg(F.percentile_approx(c, probs, finer)).collect()[0][0]
            result[c] = (q[0], q[1])
    return result


def _value_at(hist: list[tuple[float, int]], rank: int) -> float:
    seen = 0
    for value, k in hist:
        seen += k
        if rank < seen:
            return value
    raise ValueError("rank outside the histogram")
