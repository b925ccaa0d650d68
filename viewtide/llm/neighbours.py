"""Approximate nearest neighbour search by inner product, using cross-polytope LSH and exact reranking.

The first hash table is searched separately. Its k-th best score becomes a per-query threshold, and the other tables
only emit candidates that meet it, so the number of shuffled candidates does not grow with the number of probes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.cross_polytope import CrossPolytopeHash
from viewtide.llm.support.tasks import map_arrays
from viewtide.llm.support.tiles import Tile, join_in_tiles
from viewtide.llm.support.vectors import (
    get_count_and_dimension,
    to_list_array,
    to_matrix,
    normalize_rows,
    vectors_by_id,
)
from viewtide.operators.ranking import top_n
from viewtide.tasks import Columns, map_batches
from viewtide.workspace import materialize_to_scratch

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_VECTORS_PER_BUCKET = 512
_MIN_BUCKETS = 16
_WIDENING_FACTOR = 8
_VALUES_PER_BATCH = 2**21
_ROUNDING_MARGIN = 1e-9


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    n_tables: int = 6,
    target_recall: float = 0.97,
    sample_size: int = 200,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` of ``embeddings`` by inner product for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding`` columns; a query never matches its own id. Returns ``query_id``, a
    1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties are broken by the smaller id, and a
    query has fewer than ``k`` rows only if there are no more candidates.

    Every vector is indexed. The probe count is the smallest that reaches ``target_recall`` against a brute-force
    search of all vectors, measured on a hash-based sample of at most ``sample_size`` queries. ``sample_recall`` is
    the recall achieved on that sample.

    Rows are skipped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Shorter vectors are zero-padded, and duplicate ids are deduplicated by keeping the greatest vector. Other columns
    are ignored. The result is empty if there are no queries or no candidates.
    """
    n_vectors, dimension = get_count_and_dimension(embeddings)
    dimension = max(dimension, get_count_and_dimension(queries)[1])
    hasher = CrossPolytopeHash(
        dimension, max(_MIN_BUCKETS, n_vectors // _VECTORS_PER_BUCKET), n_tables, seed
    )
    search = _NeighbourSearch(hasher, dimension, k, tile_size)
    index = materialize_to_scratch(
        vectors_by_id(embeddings)
        .dropna()
        .withColumn("homes", search.buckets(range(n_tables), 1))
    )
    valid_queries = materialize_to_scratch(
        vectors_by_id(queries).dropna().withColumnRenamed("vec_id", "query_id")
    )
    sample = valid_queries.orderBy(
        F.xxhash64(F.lit(seed), "query_id"), "query_id"
    ).limit(sample_size)
    n_probes, recall = search.calibrate(index, sample.toArrow(), target_recall)

    candidates = search.fill_from_first_table(
        index, valid_queries.withColumn("floor", F.lit(-np.inf)), n_probes
    )
    if n_tables > 1:
        thresholds = candidates.groupBy("query_id").agg(F.min("score").alias("floor"))
        bounded_queries = materialize_to_scratch(
            valid_queries.join(thresholds, "query_id")
        )
        candidates = candidates.union(
            search.probe(index, bounded_queries, range(1, n_tables), n_probes)
        ).distinct()
    return search.ranked(candidates).select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("sample_recall")
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Stages of the LSH search. ``index`` has ``vec_id``, ``vector`` and ``homes`` (its bucket in each hash table)."""

    hashing: CrossPolytopeHash
    width: int
    k: int
    tile_size: int

    def buckets(self, tables: Sequence[int], n_probes: int) -> Column:
        """Return the ``n_probes`` buckets nearest to ``vector`` in each table, concatenated in table order."""

        def get_nearest_buckets(vectors: pa.ListArray) -> pa.ListArray:
            unit_vectors = normalize_rows(to_matrix(vectors, self.width))
            return to_list_array(
                np.hstack(
                    [
                        self.hashing.probes(unit_vectors, table, n_probes)
                        for table in tables
                    ]
                )
            )

        return map_arrays(F.col("vector"), get_nearest_buckets, "array<bigint>")

    def ranked(self, pairs: DataFrame) -> DataFrame:
        """Rank already deduplicated pairs by score and keep the top ``k`` per query."""
        return top_n(pairs, self.k, [F.desc("score"), "vec_id"], ["query_id"], "rank")

    def probe(
        self, index: DataFrame, queries: DataFrame, tables: range, n_probes: int
    ) -> DataFrame:
        """Return pairs that meet their query's ``floor`` threshold, including its top ``k`` in the probed buckets."""
        bucket = F.explode(F.slice("homes", tables.start + 1, len(tables))).alias(
            "bucket"
        )
        index_rows = index.select(
            bucket,
            F.col("vec_id").alias("member"),
            "vector",
            F.lit(np.inf).alias("floor"),
        )
        query_rows = queries.select(
            F.explode_outer(self.buckets(tables, n_probes)),
            "query_id",
            "vector",
            "floor",
        )
        members = index_rows.withColumn("asks", F.lit(False)).union(
            query_rows.withColumn("asks", F.lit(True))
        )
        return join_in_tiles(
            members.withColumn("answers", ~F.col("asks")),
            self._rerank,
            _PAIRS_SCHEMA,
            self.tile_size,
        )

    def fill_from_first_table(
        self, index: DataFrame, queries: DataFrame, n_probes: int
    ) -> DataFrame:
        """Find ``k`` pairs per query, retrying those that have fewer with more probes, up to the whole first table."""
        pairs = materialize_to_scratch(
            self.ranked(self.probe(index, queries, range(1), n_probes))
        )
        complete_ids = pairs.filter(F.col("rank") == self.k).select("query_id")
        incomplete = queries.join(complete_ids, "query_id", "left_anti")
        pairs = pairs.drop("rank")
        if (
            n_probes >= self.hashing.n_buckets
            or complete_ids.count() == queries.count()
        ):
            return pairs
        retried = self.fill_from_first_table(
            index, incomplete, min(n_probes * _WIDENING_FACTOR, self.hashing.n_buckets)
        )
        return pairs.join(complete_ids, "query_id", "left_semi").union(retried)

    def calibrate(
        self, index: DataFrame, sample: pa.Table, target_recall: float
    ) -> tuple[int, float]:
        """Return the minimum probes per table that reach ``target_recall`` on the sample, and the recall achieved."""
        ids = sample["query_id"].to_numpy()
        vectors = to_matrix(sample["vector"].combine_chunks(), self.width)
        ground_truth = index.join(
            F.broadcast(self._brute_force(index, ids, vectors)), "vec_id"
        )  # k rows per query
        ground_truth = ground_truth.select("query_id", "homes").toArrow()
        if not len(ground_truth):
            return 1, 1.0
        true_buckets = to_matrix(
            ground_truth["homes"].combine_chunks(), self.hashing.n_tables, np.int64
        )
        query_idx = ids.argsort()[
            np.searchsorted(np.sort(ids), ground_truth["query_id"].to_numpy())
        ]
        min_probes = np.full(len(ground_truth), np.inf)
        probe_limit = 1
        unit_vectors = normalize_rows(vectors)
        while np.isfinite(min_probes).mean() < target_recall:
            probe_limit = min(probe_limit * _WIDENING_FACTOR, self.hashing.n_buckets)
            for table in range(self.hashing.n_tables):
                pair_idx, probe_idx = (
                    self.hashing.probes(unit_vectors, table, probe_limit)[query_idx]
                    == true_buckets[:, [table]]
                ).nonzero()
                min_probes[pair_idx] = np.minimum(min_probes[pair_idx], probe_idx + 1)
        n_probes = int(np.quantile(min_probes, target_recall, method="inverted_cdf"))
        return n_probes, float((min_probes <= n_probes).mean())

    def _brute_force(
        self, index: DataFrame, query_ids: np.ndarray, queries: np.ndarray
    ) -> DataFrame:
        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                vectors = to_matrix(batch["vector"], self.width)
                yield self._best(
                    [self._shortlist(query_ids, queries, ids, vectors, -np.inf)]
                )

        return self.ranked(
            map_batches(index.select("vec_id", "vector"), score_batches, _PAIRS_SCHEMA)
        )

    def _rerank(self, batch: pa.RecordBatch, tiles: list[Tile]) -> Columns:
        ids = batch["member"].to_numpy()
        thresholds = batch["floor"].to_numpy()
        vectors = to_matrix(batch["vector"], self.width)
        return self._best(
            [
                self._shortlist(
                    ids[query_rows],
                    vectors[query_rows],
                    ids[index_rows],
                    vectors[index_rows],
                    thresholds[query_rows],
                )
                for query_rows, index_rows in tiles
            ]
        )

    def _shortlist(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        thresholds: np.ndarray,
    ) -> Columns:
        """Return each query's top ``k`` among the vectors that meet its score threshold.

        Matrix multiplication rounds differently from tile to tile, so it is only used as a prefilter. Scores are then
        recomputed by summing in component order, which gives a pair the same score in every tile.
        """
        scores = queries @ vectors.T
        not_self = query_ids[:, None] != ids
        scores[~not_self] = -np.inf
        if len(ids) > self.k:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        tolerance = (
            _ROUNDING_MARGIN * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        )
        query_idx, vector_idx = (
            not_self & (scores >= (thresholds - tolerance)[:, None])
        ).nonzero()
        exact_scores = np.empty(len(query_idx))
        chunk_size = max(1, _VALUES_PER_BATCH // self.width)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            exact_scores[chunk] = (
                queries[query_idx[chunk]] * vectors[vector_idx[chunk]]
            ).cumsum(axis=1)[:, -1]
        return self._best(
            [
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[vector_idx],
                    "score": exact_scores,
                }
            ]
        )

    def _best(self, chunks: list[Columns]) -> Columns:
        """Merge and deduplicate the pairs, keeping the top ``k`` per query."""
        query_ids, vec_ids, scores = (
            np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
        )
        order = np.lexsort((vec_ids, -scores, query_ids))
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[1:] = (np.diff(query_ids[order]) == 0) & (
            np.diff(vec_ids[order]) == 0
        )
        order = order[~is_duplicate]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < self.k
        ]
        return {
            "query_id": query_ids[order],
            "vec_id": vec_ids[order],
            "score": scores[order],
        }
