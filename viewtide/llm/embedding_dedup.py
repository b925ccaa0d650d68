"""Near-duplicate detection for embeddings, using a self-join on spherical-cap filters.

Each vector matches a few dozen filters, so the join runs in two passes to keep full vectors out of the large shuffle.
The first pass shuffles a compact sketch that never overestimates a distance, and finds the candidate vectors in each
filter bucket. The second pass shuffles only the candidates' full vectors and verifies their cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null
from viewtide.llm.cap_filters import CapFilters
from viewtide.llm.support.forest import UnionFind
from viewtide.llm.support.tasks import map_arrays
from viewtide.llm.support.text import hash_128
from viewtide.llm.support.tiles import Tile, self_join_in_tiles
from viewtide.llm.support.vectors import (
    get_count_and_dimension,
    to_list_array,
    to_matrix,
    normalize_rows,
    vectors_by_id,
)
from viewtide.operators.components import connected_components
from viewtide.tasks import Columns
from viewtide.workspace import materialize_to_scratch

_VECTORS_PER_FILTER = 24
_MIN_SKETCH_SIZE = 20


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    *,
    miss: float = 1e-5,
    tile_size: int = 192,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``) by linking pairs with cosine similarity >= ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of linked vectors), ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether it has that id). Similarities are verified in double precision,
    so there are no false positives. A pair exactly at the threshold is missed with probability ``miss`` regardless of
    table size, and more similar pairs far less often. Exact duplicates are compared only once. Counting links is
    quadratic in the size of a cluster of distinct near-duplicates, and that work is distributed across tiles.

    Null, empty and zero vectors, and vectors with a null or non-finite component, are never linked. Shorter vectors
    are zero-padded. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest
    vector. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    n_vectors, dimension = get_count_and_dimension(embeddings)
    cap_filters = CapFilters(
        dimension, n_vectors // _VECTORS_PER_FILTER, min_cosine, miss, seed
    )
    comparator = _VectorComparator(dimension, min_cosine)

    def encode_vectors(vectors: pa.ListArray) -> pa.StructArray:
        normalized = normalize_rows(to_matrix(vectors, dimension))
        return pa.StructArray.from_arrays(
            [cap_filters.passing(normalized), comparator.sketch(normalized)],
            ["filters", "sketch"],
        )

    content_hash = F.when(F.isnotnull("vector"), hash_128("vector"))
    vectors = vectors_by_id(embeddings).withColumn("content", content_hash)
    distinct_vectors = materialize_to_scratch(
        vectors.dropna()
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("member"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn(
            "code",
            map_arrays(
                F.col("vector"),
                encode_vectors,
                "filters array<bigint>, sketch array<tinyint>",
            ),
        )
    )
    links = materialize_to_scratch(_find_links(distinct_vectors, comparator, tile_size))
    edges = (
        links.filter(F.col("member") != F.col("root"))
        .select("member", "root")
        .toDF("high", "low")
    )
    clusters = (
        distinct_vectors.select("content", "member", "copies")
        .join(
            links.groupBy("member").agg(F.sum("n_links").alias("n_links")),
            "member",
            "left",
        )
        .join(connected_components(edges).toDF("member", "root"), "member", "left")
    )
    component_id = F.coalesce("root", "member", "vec_id")
    return vectors.join(clusters, "content", "left").select(
        "vec_id",
        (fill_null("n_links", 0) + fill_null("copies", 1) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _find_links(
    distinct_vectors: DataFrame, comparator: _VectorComparator, tile_size: int
) -> DataFrame:
    """Return partial ``n_links`` counts per ``member``, each with a ``root`` that the member is connected to."""
    sketches = distinct_vectors.select(
        "member", "code.sketch", F.explode("code.filters").alias("bucket")
    )
    screened = self_join_in_tiles(
        sketches, comparator.screen, "member long, bucket long", tile_size
    )
    member_buckets = screened.groupBy("member").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )
    candidates = (
        materialize_to_scratch(
            distinct_vectors.select("member", "copies", "vector").join(
                member_buckets, "member"
            )
        )
        .select("*", F.posexplode("buckets").alias("n_earlier", "bucket"))
        .select(
            "member",
            "copies",
            "vector",
            "bucket",
            F.slice("buckets", 1, F.col("n_earlier")).alias("earlier"),
        )
    )
    schema = "member long, n_links long, root long"
    return self_join_in_tiles(candidates, comparator.verify, schema, tile_size)


@dataclass(frozen=True)
class _VectorComparator:
    """Executor-side sketching, screening and verification of the vectors in a filter bucket."""

    width: int
    min_cosine: float

    @property
    def _sketch_width(self) -> int:
        return min(self.width, max(_MIN_SKETCH_SIZE, self.width // 4))

    @property
    def _sketch_scale(self) -> float:
        return 32 * math.sqrt(self.width)

    def sketch(self, normalized: np.ndarray) -> pa.ListArray:
        """Quantize the leading components to int8. Dropping and clipping components can only reduce distances."""
        scaled = normalized[:, : self._sketch_width] * self._sketch_scale
        return to_list_array(scaled.round().clip(-127, 127).astype(np.int8))

    def screen(self, batch: pa.RecordBatch, tiles: list[Tile]) -> Columns:
        """Return the rows whose sketch is within the link distance of another, allowing for rounding error."""
        sketches = to_matrix(batch["sketch"], self._sketch_width)
        sq_norms = (sketches**2).sum(axis=1)
        max_distance = math.sqrt(
            2 - 2 * self.min_cosine
        ) * self._sketch_scale + math.sqrt(self._sketch_width)
        is_candidate = np.zeros(len(batch), bool)
        for tile in tiles:
            left_rows, right_rows = tile
            sq_distances = (
                sq_norms[left_rows, None]
                + sq_norms[right_rows]
                - 2 * sketches[left_rows] @ sketches[right_rows].T
            )
            is_close = (sq_distances <= max_distance**2) & tile.distinct_pairs()
            is_candidate[left_rows[is_close.any(axis=1)]] = is_candidate[
                right_rows[is_close.any(axis=0)]
            ] = True
        return {name: batch[name].filter(is_candidate) for name in ("member", "bucket")}

    def verify(self, batch: pa.RecordBatch, tiles: list[Tile]) -> Columns:
        """Count and union the pairs that meet the threshold. Each pair counts only in its first shared bucket."""
        normalized = normalize_rows(to_matrix(batch["vector"], self.width))
        copies = batch["copies"].to_numpy()
        earlier_buckets = batch["earlier"].flatten().to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), batch["earlier"].value_lengths())
        union_find = UnionFind(batch["member"].to_numpy())
        n_links = np.zeros(len(union_find.members), np.int64)
        for tile in tiles:
            left_rows, right_rows = tile
            is_linked = (
                normalized[left_rows] @ normalized[right_rows].T >= self.min_cosine
            ) & tile.distinct_pairs()
            left, right = (
                is_linked & ~_shared_filter_mask(tile, row_indices, earlier_buckets)
            ).nonzero()
            if len(left):
                left, right = left_rows[left], right_rows[right]
                np.add.at(
                    n_links,
                    union_find.node_of_row[np.r_[left, right]],
                    copies[np.r_[right, left]],
                )
                union_find.link(left, right)
        roots = union_find.roots()
        has_links = (n_links > 0) | (roots != union_find.members)
        return {
            "member": union_find.members[has_links],
            "n_links": n_links[has_links],
            "root": roots[has_links],
        }


def _shared_filter_mask(
    tile: Tile, row_indices: np.ndarray, filters: np.ndarray
) -> np.ndarray:
    """Return a mask of the tile's row pairs that share one of ``filters``. ``row_indices`` must be ascending."""
    start = min(tile.askers[0], tile.answerers[0])
    end = max(tile.askers[-1], tile.answerers[-1]) + 1
    entries = slice(*row_indices.searchsorted([start, end]))
    _, filter_indices, filter_counts = np.unique(
        filters[entries], return_inverse=True, return_counts=True
    )
    membership = np.zeros((end - start, len(filter_counts)), bool)
    membership[row_indices[entries] - start, filter_indices] = True
    membership = membership[:, filter_counts > 1].astype(np.float32)
    return membership[tile.askers - start] @ membership[tile.answerers - start].T > 0
