"""Prediction of bed usage from the words a community uses, tested on communities left out.

A linear model with a penalty on its weights is fitted from sums over all
communities: a matrix with one row and column for each term, whatever the number
of communities.  Leaving a community out changes these sums by its own share
alone, so its prediction by all others follows from the one common solution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 0.1
#: The driver solves a system with a row and a column for each term; this many take 130 MB.
MAX_TERMS = 4000


def _rows(batch: pa.RecordBatch, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The batch's usages after a column of ones, and its outcomes."""
    x = np.zeros((len(batch), terms + 1))
    x[:, 0] = 1
    entries = batch.column("usages")
    row = np.repeat(np.arange(len(batch)), np.diff(entries.offsets.to_numpy()))
    number, usage = (entries.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("number", "usage"))
    x[row, number + 1] = usage
    return x, batch.column("outcome").to_numpy()


def predict_left_out(usage: DataFrame, outcomes: DataFrame, terms: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each point's outcome as predicted by a model that was fitted to all other points.

    The model has an intercept and a weight for each of ``terms``, which minimise the
    squared errors plus ``penalty`` times the squared weights.  ``outcomes`` has one
    ``outcome`` per ``point``, ``usage`` the ``usage`` of each ``term`` at the points where it
    isn't 0.  Returns ``point, outcome, prediction, baseline``, the last being the mean
    of the other outcomes; both are null if there is no other point.  ``outcomes`` is
    read twice and should be a written table, as should ``usage``.
    """
    names = [r.term for r in terms.select("term").distinct().orderBy("term").limit(MAX_TERMS + 1).collect()]
    if len(names) > MAX_TERMS:
        raise ValueError(f"The model takes {MAX_TERMS} terms at most.")
    size = len(names)
    numbers = terms.sparkSession.createDataFrame(list(enumerate(names)), "number int, term string")
    entries = usage.join(F.broadcast(numbers), "term").groupBy("point").agg(F.collect_list(F.struct("number", "usage")).alias("usages"))
    none = F.array().cast("array<struct<number:int,usage:double>>")
    points = outcomes.join(entries, "point", "left").select("point", "outcome", F.coalesce("usages", none).alias("usages"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size + 2))
        for batch in batches:
            x, y = _rows(batch, size)
            sums += x.T @ np.column_stack((x, y))
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], ["row", "sums"])

    partial = points.mapInArrow(add_up, "row int, sums array<double>").select("row", F.posexplode("sums").alias("column", "value"))
    cells = partial.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros((size + 1, size + 2))
    sums[cells["row"], cells["column"]] = cells["value"]
    count, total = sums[0, 0], sums[0, -1]
    if not count:
        return outcomes.select("point", "outcome", F.lit(0.0).alias("prediction"), F.lit(0.0).alias("baseline"))
    inverse = np.linalg.inv(sums[:, :-1] + np.diag([0.0] + [penalty] * size))
    weights = inverse @ sums[:, -1]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _rows(batch, size)
            own = np.einsum("ij,jk,ik->i", x, inverse, x, optimize=True)  # a point's share in its own fitted value
            alone = np.full(len(y), count == 1)
            left_out = np.where(alone, 0, x @ weights - own * y) / np.where(alone, 1, 1 - own)
            others = (total - y) / max(count - 1, 1)
            columns = [batch.column("point"), batch.column("outcome"), pa.array(left_out, mask=alone), pa.array(others, mask=alone)]
            yield pa.RecordBatch.from_arrays(columns, ["point", "outcome", "prediction", "baseline"])

    point_type = points.schema["point"].dataType.simpleString()
    return points.mapInArrow(predict, f"point {point_type}, outcome double, prediction double, baseline double")
