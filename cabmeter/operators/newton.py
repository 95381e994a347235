"""Newton's method for the weighted, penalised logistic regression.

Each step reads the rows once and adds up the loss, its gradient and its second
derivatives; about ten steps reach the minimum.  A row has a few numbers and at
most one slot per category, so tasks only return the pairs of slots that occur
together.  The driver solves for the next weights: it holds one square matrix of
the model's size, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.session import ensure_checkpoint_dir

MAX_STEPS = 50
#: Largest change of a weight in the last step.
PRECISION = 1e-7
#: Sums that a task holds before it adds up equal places.
HELD_SUMS = 2_000_000
#: Places that are summed in one array; above, equal places are found by sorting.
DIRECT_PLACES = 4_000_000
#: Rows that a task adds up at a time.
BLOCK_ROWS = 100_000


def _added(places: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    place, value = np.concatenate(places), np.concatenate(values)
    if place.max(initial=0) < DIRECT_PLACES:
        sums = np.bincount(place, value)
        place = np.flatnonzero(sums)
        return place, sums[place]
    place, at = np.unique(place, return_inverse=True)
    return place, np.bincount(at, value, minlength=len(place))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of small batches in tables of about ``BLOCK_ROWS``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many rows in one value, with their least and largest label."""
    for block in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(block.combine_chunks())
        labels = block.column("label").to_numpy()
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
            "least": pa.array([labels.min()], pa.int32()), "most": pa.array([labels.max()], pa.int32()),
        })


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            yield from pa.ipc.open_stream(block.as_buffer())


def _task_sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray, numbers: int) -> Iterator[pa.RecordBatch]:
    """Loss, gradient and second derivatives over the rows of one task, by place in a square matrix.

    The last entry of ``weights`` is the intercept; the matrix has one more line, for the
    gradient, whose own corner takes the loss.
    """
    size = len(weights) + 1
    edge = size - 1
    padded = np.append(weights, 0.0)
    dense = np.append(np.arange(numbers), size - 2)
    upper = np.triu_indices(len(dense))
    places, values, held = [np.empty(0, np.int64)], [np.empty(0)], 0

    def add(place: np.ndarray, value: np.ndarray) -> None:
        nonlocal held
        places.append(place[value != 0])
        values.append(value[value != 0])
        held += len(place)

    for block in _blocks(batches):
        column = lambda name: block.column(name).to_numpy()
        label, weight = column("label").astype(float), column("weight")
        x = np.column_stack([*(column(f"x{i}") for i in range(numbers)), np.ones(len(label))])
        # A category without a slot meets the weight past the end, which is zero.
        slots = [np.where(s < 0, edge, s) for s in (column(n).astype(np.int64) for n in block.column_names if n.startswith("slot"))]
        z = x @ padded[dense] + sum(padded[s] for s in slots)
        chance = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
        slope, bend = weight * (chance - label), weight * chance * (1 - chance)
        add(np.array([size * size - 1]), np.array([(weight * (np.logaddexp(0, z) - label * z)).sum()]))
        add(dense * size + edge, x.T @ slope)
        add((dense[:, None] * size + dense)[upper], (x.T @ (bend[:, None] * x))[upper])
        every = np.arange(edge)
        for i, slot in enumerate(slots):
            by_slot = lambda value: np.bincount(slot, value, minlength=size)[:edge]
            add(every * size + edge, by_slot(slope))
            add(every * (size + 1), by_slot(bend))
            for at, numbers_at in zip(dense, x.T):
                add(at * size + every, by_slot(bend * numbers_at))
            for other in slots[i + 1 :]:
                both = (slot < edge) & (other < edge)
                add(*_added([(slot * size + other)[both]], [bend[both]]))
        if held > HELD_SUMS:
            place, value = _added(places, values)
            places, values, held = [place], [value], len(place)
    place, value = _added(places, values)
    yield pa.RecordBatch.from_pydict({"place": place, "value": value})


def minimise(rows: DataFrame, numbers: int, slots: int) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least 0.5 * |w|^2 + sum of weight * log-loss.

    ``rows`` has ``label``, ``weight``, the numbers ``x0``, ``x1``, ... and columns
    ``slot...`` with the place of a category among all weights, or -1.  They are computed
    once and stored in packed blocks, as handing single rows to Python at every step
    takes longer than adding them up.  With one class only, the weights are zero and
    the intercept is infinite.
    """
    size = numbers + slots + 1
    ensure_checkpoint_dir(rows.sparkSession)
    stored = rows.mapInArrow(_packed, "block binary, least int, most int").checkpoint()
    labels = stored.agg(F.min("least").alias("least"), F.max("most").alias("most")).first()
    if labels["least"] == labels["most"]:
        return np.zeros(size - 1), float("inf") if labels["most"] == 1 else float("-inf")
    blocks = stored.select("block")
    penalty = np.append(np.ones(size - 1), 0.0)
    weights, step, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(MAX_STEPS):
        at = weights + step
        sums = (
            blocks.mapInArrow(lambda b: _task_sums(_unpacked(b), at, numbers), "place bigint, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
        square = np.zeros((size + 1, size + 1))
        square.ravel()[sums["place"].to_numpy()] = sums["value"].to_numpy()
        loss = square[-1, -1] + 0.5 * (penalty * at * at).sum()
        if loss > least * (1 + 1e-10):
            step = step / 2
            continue
        weights, least = at, loss
        # Pairs are summed in the order of the columns, so either half may hold them.
        bends = square[:size, :size]
        bends = bends + bends.T - np.diag(np.diag(bends)) + np.diag(penalty)
        step = -np.linalg.solve(bends, square[:size, -1] + penalty * weights)
        if np.abs(step).max() < PRECISION:
            weights = weights + step
            break
    return weights[:-1], float(weights[-1])
