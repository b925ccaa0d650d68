"""Apply Python functions to columns in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from viewtide.functions.columns import ColumnOrName, fill_null
from viewtide.tasks import ship_package


def map_arrays(
    column: Column, transform: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``transform`` to a column as an Arrow UDF, one batch at a time."""
    ship_package(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        return transform(batch)

    return apply(column)


def map_texts(
    text: ColumnOrName, func: Callable[[str], object], result_type: str
) -> Column:
    """Apply ``func`` to each value of a text column."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_arrays(
        sanitize_utf8(text),
        lambda texts: pa.array([func(value.as_py()) for value in texts], arrow_type),
        result_type,
    )


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(fill_null(text, ""))


def slices_by_size(sizes: np.ndarray | pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is at most ``limit``."""
    sizes = np.asarray(sizes, np.int64)
    return slices_by_value((sizes.cumsum() - sizes) // limit)


def slices_by_value(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``n_bytes`` of a string or binary column. Values are never split."""
    for batch in batches:
        for row_slice in slices_by_size(pc.binary_length(batch[column]), n_bytes):
            yield batch[row_slice]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the offsets of its values."""
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
