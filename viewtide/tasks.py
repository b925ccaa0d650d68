"""Helpers for running Python functions on executors over Arrow record batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from viewtide.workspace import resolve_hadoop_path, new_scratch_path

Columns = Mapping[str, object]

_PACKAGE = Path(__file__).parent
_ARCHIVE_NAME = "viewtide-source.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so executors can import it without having it installed."""
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        file_system, archive_path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark)}/{_ARCHIVE_NAME}"
        )
        stream = file_system.create(archive_path)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(archive_path.toString())


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches. It must yield name-to-array mappings for ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def group_offsets(keys: pa.Array) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset. Keys must be non-null."""
    is_boundary = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.r_[0, np.flatnonzero(is_boundary) + 1, len(keys)]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already grouped by ``key`` so no group spans batches. Only the trailing group is buffered."""

    def concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            pa.concat_arrays(chunks)
            for chunks in zip(*(part.columns for part in parts))
        ]
        return pa.record_batch(columns, schema=parts[0].schema)

    buffer = []
    for batch in filter(len, batches):
        last_group_start = int(group_offsets(batch[key])[-2])
        if last_group_start or (buffer and buffer[0][key][0] != batch[key][0]):
            yield concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield concat_batches(buffer)


def select_array_elements(
    df: DataFrame,
    column: str,
    selector: Callable[[list[tuple]], list[int]],
    fields: Sequence[str],
) -> DataFrame:
    """Filter each array of structs in ``column`` to the indices that ``selector`` returns, given their ``fields``.

    Use this when each selection depends on all previous ones. Spark's ``aggregate`` copies its accumulator at every
    step, which takes quadratic time on long arrays.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield dict(zip(batch.column_names, batch.columns)) | {
                column: _apply_selector(batch[column], selector, fields)
            }

    return map_batches(df, transform, df.schema.toNullable().toDDL())


def select_rows_per_group(
    df: DataFrame,
    key: str,
    output_col: str,
    selector: Callable[[list[tuple]], list[int]],
    fields: Sequence[str],
) -> DataFrame:
    """Select rows for each ``key`` as in ``select_array_elements``, returning them as an array in ``output_col``.

    The input must be partitioned by the key. Each group is sorted by its non-key columns. Groups are streamed in
    sequence, which is much cheaper than aggregating them into arrays and then discarding most of the elements.
    """
    value_cols = df.drop(key).columns
    sort_keys = [(name, "ascending") for name in (key, *value_cols)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, key):
            batch = batch.take(
                pc.sort_indices(batch, sort_keys, null_placement="at_start")
            )
            offsets = group_offsets(batch[key])
            arrays = pa.ListArray.from_arrays(
                offsets, batch.select(value_cols).to_struct_array()
            )
            yield {
                key: batch[key].take(offsets[:-1]),
                output_col: _apply_selector(arrays, selector, fields),
            }

    template_df = df.select(key, F.array(F.struct(*value_cols)).alias(output_col))
    return map_batches(
        df.sortWithinPartitions(key), transform, template_df.schema.toNullable().toDDL()
    )


def _apply_selector(
    arrays: pa.ListArray,
    selector: Callable[[list[tuple]], list[int]],
    fields: Sequence[str],
) -> pa.ListArray:
    elements = arrays.flatten()
    offsets = accumulate(arrays.value_lengths().to_pylist(), initial=0)
    # Convert through pandas so that equal strings share a single Python object.
    field_values = [elements.field(name).to_pandas().to_numpy() for name in fields]
    selected_indices = [
        [
            start + index
            for index in selector(
                list(zip(*(values[start:end].tolist() for values in field_values)))
            )
        ]
        for start, end in pairwise(offsets)
    ]
    selected_elements = elements.take(
        pa.array(chain.from_iterable(selected_indices), pa.int64())
    )
    return pa.ListArray.from_arrays(
        list(accumulate(map(len, selected_indices), initial=0)), selected_elements
    )
