"""Make forecasts of parts and totals agree by weighted least squares.

Cells are the parts; rows, columns and the whole are sums of cells.  At the
best solution every cell is its own forecast less its weight times three
prices: what its row, its column and the whole exceed their own forecasts by.
Given the prices of columns, each row settles its own price alone, so the work is
spread by row, and only column sums and how they react come together.
A few Newton steps on the column prices then make all sums fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle_row(own: float, base: np.ndarray, price: np.ndarray) -> tuple[np.ndarray, float]:
    """Cells of one row, none negative, and the row's weight with its positive cells', given the columns' prices."""
    weight = np.maximum(base, 1)
    limit = base / weight - price
    order = np.argsort(-limit)
    total = np.maximum(own, 1) + np.cumsum(weight[order])
    prices = (np.cumsum((base - weight * price)[order]) - own) / total
    # Cells stay positive as long as the row's price is below their limit; prices rise up to that point.
    count = int(np.sum(prices < limit[order]))
    row_price = prices[count - 1] if count else -own / np.maximum(own, 1)
    return np.maximum(weight * (limit - row_price), 0), total[count - 1] if count else 1.0


def reconcile(rows: DataFrame, columns: DataFrame, step: str, close: float = 1e-5, most_rounds: int = 60) -> DataFrame:
    """Non-negative cells whose sums are closest to all forecasts, each difference squared and divided by the forecast (1 at least).

    ``rows`` has ``step`` (each is solved for itself), any keys, ``own`` (the
    row's forecast) and ``cells``, an array of (column, base).  ``columns`` has
    ``step``, ``column`` and ``own``; the whole has a null column.  They are
    brought to the driver, so there must be few enough columns for a square table of them.
    Returns ``rows`` with ``cells`` as an array of (column, base, value).
    """
    known = {(r[0], r[1]): r[2] for r in columns.select(step, "column", "own").collect()}
    names = sorted({c for _, c in known if c is not None})
    place, n = {c: i for i, c in enumerate(names)}, len(names)
    steps = sorted({s for s, _ in known})
    own = {s: np.array([known.get((s, c), 0.0) for c in [*names, None]]) for s in steps}

    def sums(prices: dict) -> dict:
        """Column sums at these prices, and by how much they fall as the prices rise."""
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {}
            for batch in batches:
                for s, mine, cells in zip(*(batch[c].to_pylist() for c in (step, "own", "cells"))):
                    at = np.array([place[c["column"]] for c in cells])
                    base = np.array([c["base"] for c in cells])
                    value, total = settle_row(mine, base, prices[s][at])
                    weight = np.maximum(base, 1) * (value > 0)
                    both = found.setdefault(s, np.zeros((n + 1, n)))
                    both[n, at] += value
                    both[at, at] += weight
                    both[np.ix_(at, at)] -= np.outer(weight, weight) / total
            yield pa.record_batch({"step": pa.array(found.keys(), pa.int64()), "sums": pa.array([t.ravel() for t in found.values()], pa.list_(pa.float64()))})
        total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
        found = rows.mapInArrow(work, "step long, sums array<double>").groupBy("step").agg(total).collect()
        return {r["step"]: np.array(r["sums"]).reshape(n + 1, n) for r in found}

    # One price per column, then that of the whole.
    prices, moves, off = ({s: v for s in steps} for v in (np.zeros(n + 1), np.zeros(n + 1), np.inf))
    for _ in range(most_rounds):
        trial = {s: prices[s] + moves[s] for s in steps}
        found = sums({s: trial[s][:n] + trial[s][n] for s in steps})
        for s in steps:
            value, slope = found[s][n], found[s][:n]
            weight = np.maximum(own[s], 1)
            gap = weight * trial[s] + own[s] - np.append(value, value.sum())
            if np.abs(gap / np.sqrt(weight)).max() < off[s]:
                both = np.block([[slope, slope.sum(axis=1)[:, None]], [slope.sum(axis=0)[None], slope.sum()]]) + np.diag(weight)
                prices[s], moves[s], off[s] = trial[s], -np.linalg.solve(both, gap), np.abs(gap / np.sqrt(weight)).max()
            else:
                moves[s] = moves[s] / 2
        if max(off.values(), default=0) < close:
            break
    else:
        raise RuntimeError("the forecasts could not be reconciled")
    final = {s: prices[s][:n] + prices[s][n] for s in steps}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for s, mine, row in zip(*(batch[c].to_pylist() for c in (step, "own", "cells"))):
                value, _ = settle_row(mine, np.array([c["base"] for c in row]), final[s][[place[c["column"]] for c in row]])
                cells.append([c | {"value": float(v)} for c, v in zip(row, value)])
            at = batch.schema.get_field_index("cells")
            kind = pa.list_(pa.struct([("column", pa.string()), ("base", pa.float64()), ("value", pa.float64())]))
            yield batch.set_column(at, "cells", pa.array(cells, kind))
    schema = rows.withColumn("cells", F.transform("cells", lambda c: F.struct(c["column"].alias("column"), c["base"].alias("base"), c["base"].alias("value")))).schema
    return rows.mapInArrow(settle, schema)
