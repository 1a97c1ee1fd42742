"""Sum one long vector over all rows of a table, in bounded memory wherever it runs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outbreak_analytics.llm.storage import WRITE_SETTINGS, settings

#: Entries of a vector that travel in one row.
BLOCK = 4096


def _rows(blocks):
    part, values = zip(*blocks)
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(values, pa.binary())], names=["part", "sums"])


def _task_sums(add: Callable[[np.ndarray, pa.RecordBatch], None], size: int, kind: str):
    def run(batches):
        total = np.zeros(size, kind)
        for batch in batches:
            add(total, batch)
        parts = enumerate(total[i : i + BLOCK] for i in range(0, size, BLOCK))
        if found := [(i, part.tobytes()) for i, part in parts if part.any()]:
            yield _rows(found)

    return run


def _joined(kind: str):
    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(*(c.to_pylist() for c in batch.columns)):
                values = np.frombuffer(values, kind)
                sums[part] = sums[part] + values if part in sums else values
        if sums:
            yield _rows([(part, values.tobytes()) for part, values in sums.items()])

    return run


def summed(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], size: int, kind: str = "int64") -> np.ndarray:
    """The vector that ``add`` fills from the record batches of ``rows``, summed over all tasks.

    Each task sends its sums once, in blocks.  Those of one block meet in one
    task, which adds them as they come, so the driver gets the vector and
    nothing that grows with the input.
    """
    with settings(rows.sparkSession, WRITE_SETTINGS):
        parts = rows.mapInArrow(_task_sums(add, size, kind), "part int, sums binary")
        found = parts.repartition("part").mapInArrow(_joined(kind), "part int, sums binary").collect()
    total = np.zeros(size, kind)
    for row in found:
        total[row.part * BLOCK : (row.part + 1) * BLOCK] = np.frombuffer(row.sums, kind)
    return total
