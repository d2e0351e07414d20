"""Dense count arrays gathered from every task of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(docs: DataFrame, cells: int, add: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None]) -> np.ndarray:
    """Element-wise sum over all tasks of an int64 array of fixed length ``cells``.

    ``add(total, batches)`` adds a task's counts into ``total``. Tasks send their
    non-zero cells, Spark sums them per cell, and the driver receives at most
    ``cells`` numbers however large the input is.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=np.int64)
        add(total, batches)
        cell = np.flatnonzero(total)
        for first in range(0, len(cell), 1 << 16):
            part = cell[first:first + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["cell", "n"])

    found = (docs.mapInArrow(partial, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(cells, dtype=np.int64)
    total[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return total
