"""Join helpers that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null, total
from viewtide.workspace import materialize

BROADCAST_SETTING = "spark.viewtide.broadcastBytes"
BROADCAST_BYTES = 64 * 1024**2
TEXT_KEY = "_text_key"

# A salted lookup is replicated once per salt. Use as many salts as fit this byte budget, clamped to these bounds.
_SALTED_BYTES = 32 * 1024**3
_MIN_SALTS, _MAX_SALTS = 2, 32

_BITMAP_WORD_BITS = 21
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table, such as channel totals, onto rows with possibly skewed keys (inner or any left join).

    The lookup is materialized and its size estimated first. Up to ``spark.viewtide.broadcastBytes`` it is broadcast,
    which avoids shuffling the rows. Larger lookups use a salted join, which distributes a hot key across partitions
    and lets adaptive query execution (AQE) split it further.
    """
    lookup = materialize(lookup)
    size_bytes = lookup.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if size_bytes <= int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    ):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    num_salts = min(max(_SALTED_BYTES // size_bytes, _MIN_SALTS), _MAX_SALTS)
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate that is too large to replicate onto rows with possibly skewed keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not the case after a
    ``groupBy`` on the join keys. The rebalance hint adds that shuffle.
    """
    return rows.join(aggregate.hint("rebalance"), list(join_keys), how)


def prefilter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``filter_keys``, plus some false positives, without shuffling them.

    The keys are hashed into a single-hash Bloom filter of at most ``2 ** 21`` words, so the broadcast size is bounded;
    more keys only raise the false positive rate. Use it as an optimization where false positives are harmless.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BITMAP_WORD_BITS).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = filter_keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    matched = rows.select("*", word_index).join(F.broadcast(bitmap), "_word")
    return matched.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def analyse_distinct_texts(
    rows: DataFrame,
    analyse_fn: Callable[[DataFrame], DataFrame],
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``analyse_fn`` to the distinct ``text`` values and join the results back on ``TEXT_KEY``.

    Null text is treated as empty. Analysis expands each text into many rows, so the partition count is fixed at
    ``tasks`` (default: ``get_shuffle_partitions``). AQE sizes partitions by bytes and would allocate too few.
    """
    text = fill_null("text", "")
    tasks = tasks or get_shuffle_partitions(rows.sparkSession)
    key = F.unhex(F.left(F.sha2(text, 256), F.lit(32)))
    texts = (
        rows.select(text.alias("text"))
        .distinct()
        .withColumn(TEXT_KEY, key)
        .repartition(tasks, TEXT_KEY)
    )
    joined = join_aggregate(
        rows.withColumn(TEXT_KEY, key), analyse_fn(texts), [TEXT_KEY], "left"
    )
    return joined if TEXT_KEY in rows.columns else joined.drop(TEXT_KEY)
