"""Sums of long vectors of counts, one from each task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PART = 1 << 16
BRANCHES = 32
PARTS = "part long, branch long, counts binary"


def _rows(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())]
    columns.append(pa.array([r[2].tobytes() for r in rows], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["part", "branch", "counts"])


def parts_of(counts: np.ndarray) -> pa.RecordBatch:
    """A task's whole vector (int64) as rows of PART counts; parts without any are left out."""
    branch = TaskContext.get().partitionId() % BRANCHES
    parts = [(k, branch, counts[k * PART :][:PART]) for k in range(-(-len(counts) // PART))]
    return _rows([part for part in parts if part[2].any()])


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    """Sums of the parts that share `keys`."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, branch, counts in zip(*(c.to_pylist() for c in batch.columns)):
                key = part, branch if len(keys) > 1 else 0
                sums[key] = sums.get(key, 0) + np.frombuffer(counts, dtype=np.int64)
        yield _rows([(part, branch, vector) for (part, branch), vector in sums.items()])

    return parts.repartition(*keys).mapInArrow(add, parts.schema)


def tree_sum(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' vectors of `size` counts: first within branches, then over them."""
    total = np.zeros(size, dtype=np.int64)
    for row in _summed(_summed(parts, "part", "branch"), "part").collect():
        total[row["part"] * PART :][:PART] = np.frombuffer(row["counts"], dtype=np.int64)
    return total
