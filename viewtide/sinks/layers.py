"""An append-only, single-writer Parquet table."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.skew import join_aggregate
from viewtide.sources.files import create_empty_df
from viewtide.workspace import list_child_names, exists, touch

Resolver = Callable[[DataFrame], DataFrame]

UPDATE_NO = "update_no"

_LAYER_NAME = re.compile(r"(\d+)-(\d+)-\w+")
_COMPLETE = "_COMPLETE"


class _Layer(NamedTuple):
    """A folder containing updates ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


def make_latest_update_resolver(keys: Sequence[str]) -> Resolver:
    """Build a last-write-wins resolver that keeps only the rows from the latest update for each key."""

    def resolve(rows: DataFrame) -> DataFrame:
        latest_updates = rows.groupBy(*keys).agg(F.max(UPDATE_NO).alias(UPDATE_NO))
        return join_aggregate(rows, latest_updates, [*keys, UPDATE_NO], "left_semi")

    return resolve


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table: each update is appended as a new layer, and ``resolve`` merges the layers at read time.

    ``resolve`` receives rows with their ``update_no`` and must return the same result if some were already resolved.
    Compaction is tiered: every ``fan_in``-th update compacts the layers since the previous compaction, every
    ``fan_in ** 2``-th compacts those compacted layers, and so on. Read and write amplification therefore grow
    logarithmically with the number of updates. Layers are immutable and visible only once committed, so a job can
    safely be interrupted at any point.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Resolver | None = None
    fan_in: int = 8

    def is_new(self) -> bool:
        """Return whether the table has no committed layers."""
        return not self._layers()

    def read(self) -> DataFrame:
        """Return the current rows. Call again after an update to see its changes."""
        return self._shaped(self._resolved(self._scan(self._layers())))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as the next update, compacting earlier layers when needed."""
        layers = self._layers()
        update_no, span = layers[0].last + 1 if layers else 1, 1
        while update_no % (span * self.fan_in) == 0:
            span *= self.fan_in
        update_metadata = {UPDATE_NO: F.lit(update_no).cast("bigint")}
        if span > 1:
            rows_to_compact = self._scan(
                [layer for layer in layers if layer.last > update_no - span]
            )
            rows = self._resolved(
                rows_to_compact.union(self._shaped(rows).withColumns(update_metadata))
            )
        folder = f"{self.path}/{update_no - span + 1:09d}-{update_no:09d}-{uuid.uuid4().hex[:8]}"
        self._shaped(rows).withColumns(update_metadata).write.parquet(folder)
        touch(self.spark, f"{folder}/{_COMPLETE}")

    def unused_folders(self) -> list[str]:
        """Return the paths of deletable layers: those that are uncommitted or superseded by compaction."""
        return sorted(
            layer.path for layer in set(self._folders()) - set(self._layers())
        )

    def _folders(self) -> list[_Layer]:
        matches = filter(
            None, map(_LAYER_NAME.fullmatch, list_child_names(self.spark, self.path))
        )
        return [
            _Layer(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _layers(self) -> list[_Layer]:
        """Return the committed layers that together cover every update exactly once, latest first."""
        layers = []
        for layer in sorted(self._folders(), key=lambda layer: -layer.last):
            if (not layers or layer.last < layers[-1].first) and exists(
                self.spark, f"{layer.path}/{_COMPLETE}"
            ):
                layers.append(layer)
        return layers

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        schema = f"{self.schema}, {UPDATE_NO} bigint"
        if not layers:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*(layer.path for layer in layers))

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return self.resolve(rows) if self.resolve else rows

    def _shaped(self, rows: DataFrame) -> DataFrame:
        fields = create_empty_df(self.spark, self.schema).schema
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
