import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.builders import collect_with_task_ids, with_conflicting_columns
from viewtide.llm.mixing import compute_capped_targets, cycle_weights, mix_sources
from viewtide.llm.shard_schedule import permute, schedule_slots
from viewtide.workspace import materialize_to_scratch


def make_corpus_df(spark, corpus):
    return with_conflicting_columns(
        spark.createDataFrame(corpus, "doc_id bigint, text string, source string")
    )


def collect_slots(spark, sizes, quotas, **schedule_options):
    sources = [
        (source_no, *source) for source_no, source in enumerate(zip(sizes, quotas))
    ]
    sources_df = spark.createDataFrame(
        sources, "source_no bigint, source_size bigint, quota bigint"
    )
    return schedule_slots(sources_df, seed=0, **schedule_options).toArrow().to_pylist()


def reference_targets(sizes, weights, budget=1):
    targets, remaining = dict.fromkeys(sizes, 0), budget * Fraction(sum(sizes.values()))
    pending = {source for source in sizes if weights[source]}
    while pending:
        pending_weight = sum(weights[source] for source in pending)
        shares = {s: remaining * weights[s] / pending_weight for s in pending}
        allocated = {
            s: 3 * sizes[s] for s in pending if shares[s] > 3 * sizes[s]
        } or shares
        targets, remaining, pending = (
            targets | allocated,
            remaining - sum(allocated.values()),
            pending - set(allocated),
        )
    return targets


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_valid_permutation(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or (permutations[0] != permutations[1]).mean() > 0.7


@pytest.mark.parametrize(
    ("n_sources", "budget"),
    [(1, 1), (3, 1), (40, 1), (300, 1), (300, 2), (40, 5), (7, 0)],
)
def test_capped_targets_match_iterative_redistribution(spark, n_sources, budget):
    rng = random.Random(n_sources)
    sizes = {n: int(2 ** rng.uniform(-2, 20)) for n in range(n_sources)}
    weights = {n: rng.choice([0, 1, 1, 2, 2, 3, 3]) for n in sizes}
    sources_df = spark.createDataFrame(
        [(n, sizes[n], weights[n]) for n in sizes],
        "n int, source_size bigint, weight int",
    )
    actual = dict(
        rows(
            compute_capped_targets(materialize_to_scratch(sources_df), budget, 3),
            "n",
            "target",
        )
    )
    assert actual == pytest.approx(
        {
            n: float(target)
            for n, target in reference_targets(sizes, weights, budget).items()
        }
    )


@pytest.mark.parametrize("n_sources", [1, 200])
def test_schedule_meets_quotas_without_repeating_blocks_within_an_epoch(
    spark, n_sources
):
    rng = random.Random(0)
    sizes = [
        rng.choice([rng.randrange(16), rng.randrange(500)]) for _ in range(n_sources)
    ]
    quotas = [int(size * rng.choice([1, 3, rng.uniform(0, 3)])) for size in sizes]
    slots = collect_slots(spark, sizes, quotas, block_words=7, shard_blocks=4)
    assert len({(slot["shard"], slot["slot"]) for slot in slots}) == len(slots)
    assert len(
        {(slot["source_no"], slot["epoch"], slot["block"]) for slot in slots}
    ) == len(slots)
    assert all(
        slot["epoch"] < 3
        and slot["block"] * 7 + slot["length"] <= sizes[slot["source_no"]]
        for slot in slots
    )
    assert [
        sum(slot["length"] for slot in slots if slot["source_no"] == n)
        for n in range(len(sizes))
    ] == quotas


def test_source_counts_per_shard_have_multinomial_variance(spark):
    slots = collect_slots(
        spark, [10**12] * 2, [24_000, 72_000], block_words=1, shard_blocks=100
    )
    assert set(Counter(slot["shard"] for slot in slots).values()) == {100}
    counts = list(
        Counter(slot["shard"] for slot in slots if slot["source_no"] == 0).values()
    )
    assert np.mean(counts) == 25 and 0.7 < np.var(counts) / (100 * 0.25 * 0.75) < 1.5


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus in which each word encodes its document ID and position."""
    doc_specs = [
        (n, 1 + n * 7 % 40, "big" if n % 3 else "Z" if n % 2 else None)
        for n in range(90)
    ]
    doc_specs += [
        (100, 2000, "big"),
        (101, 9, "tiny"),
        (101, 9, "tiny"),
        (None, 30, "é"),
    ]
    documents = [
        (n, " \n".join(f"{n}:{position}" for position in range(size)), source)
        for n, size, source in doc_specs
    ]
    return [*documents, (102, None, "big"), (103, " ", "blank")]


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return mix_sources(
        make_corpus_df(spark, corpus),
        cycle_weights(1, 2, 3),
        block_words=16,
        shard_blocks=8,
    )


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def test_sources_meet_targets_without_exceeding_epoch_cap(corpus, usage):
    sizes = Counter((doc_id, len((text or "").split())) for doc_id, text, _ in corpus)
    assert Counter((row.doc_id, row.size) for row in usage) == sizes
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    targets = {row.source: row.target for row in usage}
    assert (targets["tiny"], targets["é"], targets["blank"]) == (54, 90, 0)
    assert targets["big"] > targets["Z"] and sum(targets.values()) == pytest.approx(
        sum(row.size for row in usage)
    )
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix, usage):
    blocks = mix.blocks().collect()
    documents_df = mix.documents()
    block_word_counts = Counter(
        word for block in blocks for text in block.texts for word in text.split()
    )
    assert documents_df.columns == mix.corpus.columns
    assert (
        Counter(word for (text,) in rows(documents_df, "text") for word in text.split())
        == block_word_counts
    )
    assert Counter(
        word.split(":")[0] for word in block_word_counts.elements()
    ) == Counter(str(row.doc_id) for row in usage for _ in range(row.taken))
    assert (
        max(Counter(block.source for block in blocks if block.n_words != 16).values())
        <= 3
    )


def test_texts_are_shuffled_only_once(mix):
    plan = mix.documents()._jdf.queryExecution().executedPlan().toString()
    assert "cast(key" not in plan


def test_heavily_duplicated_row_is_sampled_across_tasks(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "7L AS doc_id", "'once more' AS text", "'web' AS source"
    )
    mix = mix_sources(skewed_df, {"web": 1}, block_words=16)
    usage = collect_with_task_ids(mix.usage())
    documents = collect_with_task_ids(mix.documents())
    assert Counter(row.taken for row in usage) == {2: 20_000}
    assert Counter(row.text for row in documents) == {"once more": 20_000}
    assert mix.spans.select("shard", "slot", "position").distinct().count() == 20_000
    for result in (usage, documents):
        assert max(Counter(row.task for row in result).values()) < 12_000


def test_mix_is_independent_of_input_order_and_partitioning(spark, corpus, usage):
    reordered_df = make_corpus_df(spark, corpus[::-1]).repartition(3)
    rerun_mix = mix_sources(
        reordered_df, cycle_weights(1, 2, 3), block_words=16, shard_blocks=8
    )
    assert Counter(rerun_mix.usage().collect()) == Counter(usage)


def test_mix_is_unchanged_after_losing_all_shuffle_output(spark, mix):
    spans_df = mix.spans.select(
        "key", "copy_no", "shard", "slot", "position", "n_words"
    )
    expected = spans_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(spans_df.collect()) == Counter(expected)


def test_scales_to_200_000_sources_with_weights_dataframe(spark):
    source_col = F.format_string("s%06d", "id").alias("source")
    documents_df = spark.range(200_000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), source_col
    )
    weights_df = spark.range(200_000).select(
        source_col, (F.col("id") % 4).alias("weight")
    )
    usage_df = mix_sources(documents_df, weights_df).usage()
    assert rows(usage_df.groupBy(F.col("doc_id") % 4, "target", "taken").count()) == [
        (weight, 2 * weight, 2 * weight, 50_000) for weight in range(4)
    ]


def test_slots_are_not_broadcast_for_trillion_word_corpus(spark, monkeypatch):
    monkeypatch.setattr("viewtide.llm.mixing.word_count", lambda _: F.lit(10**12))
    spans_df = mix_sources(
        make_corpus_df(spark, [(1, "stands for very many words", "web")]), {"web": 1}
    ).spans
    joins = [
        line
        for line in spans_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "Join [" in line
    ]
    assert [("SortMergeJoin" in line) for line in joins if "block" in line] == [True]


def test_empty_input(spark):
    assert mix_sources(make_corpus_df(spark, []), {"web": 1.0}).usage().collect() == []
