"""Small helpers shared by operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType


def row_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of ``column`` (at least one row).

    Bounds what a task keeps in Python at once however long single values are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        slot = np.cumsum(sizes) // max_bytes
        cuts = np.flatnonzero(np.diff(slot)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def with_fields(schema: StructType, **added: str) -> StructType:
    """A schema with further fields, given by name and type."""
    return StructType([*schema, *(StructField(name, DataType.fromDDL(kind)) for name, kind in added.items())])
