"""Assign source blocks to the slots of each output shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import total
from viewtide.tasks import ship_package

_SLOTS_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, length bigint"
_SHARDS_PER_STAGE = 16
_DRAWS_PER_RUN = 2**16
_FEISTEL_ROUNDS = 4

_div = partial(F.call_function, "div")


def schedule_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample ``quota`` words from each source into shards of about ``shard_blocks`` blocks.

    ``sources`` has the columns ``source_no``, ``source_size`` (in words) and ``quota``. Returns one row per ``shard``
    and ``slot``, with its ``source_no``, ``epoch``, ``block`` and the ``length`` read from that block.

    Shards are grouped into stages, and each stage is allocated an equal share of every source's draws. Each source has
    its own rounding phase so that small sources do not all land in the same stage. This keeps stages small regardless
    of the number or size of the sources. Within a stage, each shard samples its per-source counts from a multinomial
    over the remaining draws, so the counts are random but their totals are exact.

    A source's blocks are reshuffled pseudorandomly every epoch. Its trailing partial block comes last in each epoch,
    and the final draw is truncated to the quota; all other blocks are full.
    """
    size, quota, n_draws, first = map(
        F.col, ("source_size", "quota", "n_draws", "first_draw")
    )
    epoch_blocks, tail_blocks = (
        _div(words + block_words - 1, F.lit(block_words))
        for words in (size, quota % size)
    )
    draw_counts = sources.filter(quota > 0).withColumn(
        "n_draws", _div(quota, size) * epoch_blocks + tail_blocks
    )
    n_shards = max(1, -(-draw_counts.agg(total("n_draws")).first()[0] // shard_blocks))

    runs = draw_counts.withColumn(
        "first_draw",
        F.explode(F.sequence(F.lit(0), n_draws - 1, F.lit(_DRAWS_PER_RUN))),
    )
    partitioned = runs.repartition(
        n_shards * shard_blocks // (16 * _DRAWS_PER_RUN) + 1, "source_no", "first_draw"
    )
    draws = partitioned.withColumn(
        "draw",
        F.explode(F.sequence(first, F.least(first + _DRAWS_PER_RUN, n_draws) - 1)),
    )
    phase = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(n_shards))
    target_shard = _div(
        (F.col("draw") + 1).cast("decimal(19,0)") * n_shards - phase - 1, n_draws
    )
    stages = draws.select(
        _div(target_shard, F.lit(_SHARDS_PER_STAGE)).alias("stage"),
        "source_no",
        size,
        quota,
        "draw",
    )

    def assign_slots(stage_draws: pa.Table) -> pa.Table:
        return _fill_stage(stage_draws, n_shards, block_words, seed)

    ship_package(sources.sparkSession)
    return stages.groupBy("stage").applyInArrow(assign_slots, _SLOTS_SCHEMA)


def _fill_stage(
    draws: pa.Table, n_shards: int, block_words: int, seed: int
) -> pa.Table:
    sorted_draws = draws.sort_by([("source_no", "ascending"), ("draw", "ascending")])
    stage, source, size, quota, draw = (
        column.to_numpy() for column in sorted_draws.columns
    )
    shards = range(
        stage[0] * _SHARDS_PER_STAGE, min((stage[0] + 1) * _SHARDS_PER_STAGE, n_shards)
    )
    _, next_row, remaining = np.unique(source, return_index=True, return_counts=True)
    shard_ids, slot_ids = np.zeros((2, len(source)), np.int64)
    for shard in shards:
        rng = np.random.default_rng([seed, shard])
        counts = _sample_capped_multinomial(
            rng, remaining.sum() // (shards.stop - shard), remaining
        )
        rows = np.arange(counts.sum()) + np.repeat(
            next_row + counts - counts.cumsum(), counts
        )
        shard_ids[rows], slot_ids[rows] = shard, rng.permutation(len(rows))
        next_row = next_row + counts
        remaining = remaining - counts

    epoch, position = np.divmod(draw, -(-size // block_words))
    length = np.minimum(
        np.minimum(size, quota - epoch * size) - position * block_words, block_words
    )
    keys = _splitmix64(
        _splitmix64(_splitmix64(source) + np.uint64(seed)) + epoch.astype(np.uint64)
    )
    block = position.copy()
    is_full = position < size // block_words
    block[is_full] = permute(
        position[is_full], size[is_full] // block_words, keys[is_full]
    )
    columns = {"shard": shard_ids, "slot": slot_ids, "source_no": source}
    return pa.table(columns | {"epoch": epoch, "block": block, "length": length})


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` through a keyed pseudorandom permutation of ``range(size)`` without materializing it.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the value is below ``size``
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    half_bits = ((np.frexp(size - 1)[1] + 1) // 2).astype(np.uint64)
    values = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64(key[pending] + right * _FEISTEL_ROUNDS + round_no) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= size[pending]]
    return values.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _sample_capped_multinomial(
    rng: np.random.Generator, n: int, caps: np.ndarray
) -> np.ndarray:
    """Sample ``n`` draws in proportion to ``caps``, resampling any that exceed a source's cap."""
    counts = np.zeros_like(caps)
    while n_missing := n - counts.sum():
        capacity = caps - counts
        counts += np.minimum(
            rng.multinomial(n_missing, capacity / capacity.sum()), capacity
        )
    return counts
