import base64
import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.builders import (
    make_edge_case_texts,
    write_corpus_dir,
    prose,
    collect_with_task_ids,
    texts,
    count_unpacked_documents,
)
from viewtide.llm import packing, queries
from viewtide.llm.packing import (
    fill_batches,
    find_optimal_boundaries,
    pack_batches,
    plan_batches,
)
from viewtide.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, SPLIT_PATTERN, Tokenizer
from viewtide.session import session_setting
from viewtide.tasks import map_batches, rebatch_by_group

# Synthetic byte-level vocabulary with one token per byte.
BYTE_TOKENIZER = Tokenizer(
    b"\n".join(
        b"%s %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
)
PAD_ID = 256


def padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        subset
        for size in range(n_buckets)
        for subset in combinations(shorter_lengths, size)
    )
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*subset, max_length]) for subset in candidates
    )


@pytest.fixture(scope="module")
def packed(spark):
    corpus = [(n, prose(n, 1 + n % 23)) for n in range(120)] + [
        (n, "same length") for n in range(200, 260)
    ]
    corpus += [
        (300, prose(0, 4000)),
        (5, prose(5, 6)),
        (5, "reused id"),
        (None, "no id"),
        (301, None),
        (302, ""),
    ] * 2
    documents_df = texts(spark, corpus)
    plan_df = plan_batches(
        documents_df, BYTE_TOKENIZER, max_length=100, n_buckets=4, token_budget=400
    )
    return (
        corpus,
        plan_df.collect(),
        fill_batches(documents_df, plan_df, BYTE_TOKENIZER, PAD_ID).collect(),
    )


def test_texts_round_trip_through_batches(packed):
    corpus, plan, batches = packed
    batches_by_id = {batch.batch_id: batch for batch in batches}
    reassembled = defaultdict(bytes)
    for row in sorted(plan, key=lambda row: row.token_start):
        tokens = (
            []
            if row.batch_id is None
            else batches_by_id[row.batch_id].input_ids[row.slot]
        )
        assert tokens[row.n_tokens :] == [PAD_ID] * (row.padding or 0)
        reassembled[row.doc_id, row.text_hash, row.copy_no] += bytes(
            tokens[: row.n_tokens]
        )
    actual = Counter((key[0], text.decode()) for key, text in reassembled.items())
    assert actual == Counter((doc_id, text or "") for doc_id, text in corpus)


def test_batches_fit_token_budget_and_only_last_per_bucket_is_partial(packed):
    _, plan, batches = packed
    batches = sorted(batches)
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    for batch, next_batch in zip(batches, [*batches[1:], None]):
        assert {len(tokens) for tokens in batch.input_ids} == {batch.padded_length}
        free_slots = 400 // batch.padded_length - len(batch.input_ids)
        assert (
            free_slots == 0
            or free_slots > 0
            and (next_batch is None or next_batch.bucket != batch.bucket)
        )
    histogram = Counter(row.n_tokens for row in plan if row.n_tokens)
    assert sum(row.padding or 0 for row in plan) == padding(
        histogram, find_optimal_boundaries(histogram, 4)
    )


def test_heavily_duplicated_row_is_planned_across_tasks(spark):
    skewed_df = spark.range(40_000).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "IF(id % 2 = 0, 'again', NULL) AS text"
    )
    plan = collect_with_task_ids(
        plan_batches(skewed_df, BYTE_TOKENIZER, max_length=100, token_budget=500)
    )
    for n_tokens in (0, 5):
        assignments = [row for row in plan if row.n_tokens == n_tokens]
        assert sorted(row.copy_no for row in assignments) == list(range(20_000))
        assert max(Counter(row.task for row in assignments).values()) < 12_000
    assert sorted(
        row.batch_id * 100 + row.slot for row in plan if row.n_tokens
    ) == list(range(20_000))


@pytest.mark.parametrize("corpus", [[], [(1, None)]])
def test_input_without_tokens_produces_no_batches(spark, corpus):
    plan_df = plan_batches(texts(spark, corpus), BYTE_TOKENIZER).select(
        "doc_id", "n_tokens", "batch_id"
    )
    assert plan_df.collect() == [(1, 0, None)] * len(corpus)


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(texts(spark, []), BYTE_TOKENIZER, max_length=10, token_budget=9)


def test_packs_every_copy_of_heavily_duplicated_row(spark):
    skewed_df = spark.range(5000).selectExpr("7L AS doc_id", "'again' AS text")
    batches_df = pack_batches(skewed_df, BYTE_TOKENIZER, max_length=4, token_budget=400)
    assert count_unpacked_documents(batches_df) == {(7, tuple(b"again")): 5000}


def test_arrow_batch_size_is_bounded_regardless_of_packed_batch_size(
    spark, monkeypatch
):
    def map_batches_with_size_check(df, transform, schema):
        def check_batch_size(batch):
            if batch.nbytes > 7 * 300:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            return batch

        return map_batches(
            df, lambda batches: transform(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(packing, "map_batches", map_batches_with_size_check)
    corpus = [(n, f"{n:0100d}") for n in range(300)]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        batches_df = pack_batches(
            texts(spark, corpus), BYTE_TOKENIZER, max_length=100, token_budget=5000
        )
        assert [len(batch.doc_ids) for batch in batches_df.collect()] == [50] * 6
        assert count_unpacked_documents(batches_df) == Counter(
            (n, tuple(text.encode())) for n, text in corpus
        )


@given(
    st.lists(st.integers(0, 5)).map(sorted), st.lists(st.integers(0, 20)).map(sorted)
)
def test_rebatch_by_group_merges_groups_split_across_batches(keys, split_points):
    chunks = [
        keys[start:end] for start, end in zip([0, *split_points], [*split_points, None])
    ]
    batches = (
        pa.record_batch({"key": pa.array(chunk, pa.int64())}) for chunk in chunks
    )
    actual = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(actual, []) == keys
    assert sum(len(set(batch)) for batch in actual) == len(set(keys))


@pytest.fixture(scope="module")
def at_once():
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip("needs the published vocabularies")
    vocab_entries = map(bytes.split, Tokenizer.from_file().vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in vocab_entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_job_tokens_match_unchunked_tiktoken_encoding(spark, tmp_path, at_once):
    words = prose(0, 8000).split()
    inputs = [
        separator.join(words)
        for separator in ("\t", ",", " it's  \n\n <|endoftext|> 歌 ")
    ] + make_edge_case_texts(500)
    inputs += [
        "ab" * 100_000 + " " * 100_000,
        "a" + "\n\xa0 " * 50_000 + "b\x1c" + "\n" * 20_001 + "\x1c",
    ]
    batches_df = queries.length_bucket_batches(
        spark, write_corpus_dir(tmp_path, documents=texts(spark, enumerate(inputs)))
    )
    assert count_unpacked_documents(batches_df) == Counter(
        (n, tuple(at_once.encode_ordinary(text))) for n, text in enumerate(inputs)
    )


def test_encodes_whitespace_run_too_long_for_tiktoken_to_split(at_once):
    text = "a" + " " * 1_200_000 + "word"
    assert at_once.decode(Tokenizer.from_file().encode(text).tolist()) == text
