"""Compare token counts with those of the underlying tokenizer libraries. All texts are synthetic."""

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.builders import make_edge_case_texts, write_corpus_dir, prose, texts
from viewtide.llm import queries
from viewtide.llm.subwords import TokenizerFile
from viewtide.llm.support.segments import SegmentedTexts
from viewtide.llm.token_counts import count_tokens, find_whole_tokens

SAMPLE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "x" * 30_000,
    prose(1, 20_000),
    "a▁ b ▁c",
    *make_edge_case_texts(1500),
]


def reference_token_counts(tokenizer_file, values):
    values = [value or "" for value in values]
    if tokenizer_file.suffix == ".model":
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_proto=tokenizer_file.content
                ).encode(values),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_file.content)
    return [len(tokenizer.encode(value, add_special_tokens=False)) for value in values]


def make_small_tokenizer(vocabulary, merges, pre_tokenizer=None):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({token: n for n, token in enumerate(vocabulary)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizer
    return TokenizerFile(".json", tokenizer.to_str().encode())


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(spark, name):
    tokenizer_file = TokenizerFile.read(name)
    assert tokenizer_file.model().cuts_at_words
    actual = rows(count_tokens(texts(spark, enumerate(SAMPLE_TEXTS)), tokenizer_file))
    assert [row[2] for row in actual] == reference_token_counts(
        tokenizer_file, SAMPLE_TEXTS
    )
    assert [row[1] for row in actual] == [
        len((text or "").encode()) for text in SAMPLE_TEXTS
    ]
    assert 0 < sum(row[3] for row in actual) < sum(row[2] for row in actual)


def test_vocabulary_entry_unreachable_by_merges_skips_fast_path(spark):
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer_file = make_small_tokenizer(
        ["a", "b", "c", "bc", "ab", "abc"],
        merges,
        tokenizers.pre_tokenizers.WhitespaceSplit(),
    )
    assert find_whole_tokens(tokenizer_file) == {"a", "b", "c", "ab", "bc"}
    assert rows(count_tokens(texts(spark, [(1, "abc ab abc")]), tokenizer_file)) == [
        (1, 10, 5, 1)
    ]


def test_texts_are_not_split_when_tokenizer_merges_across_spaces(spark):
    tokenizer_file = make_small_tokenizer(
        ["a", " ", "a ", "a a"], [("a", " "), ("a ", "a")]
    )
    values = ["a a", "a a a", " a"]
    assert not tokenizer_file.model().cuts_at_words
    actual = rows(
        count_tokens(texts(spark, enumerate(values)), tokenizer_file),
        "doc_id",
        "n_tokens",
    )
    assert actual == list(enumerate(reference_token_counts(tokenizer_file, values)))


def test_segments_concatenate_to_original_texts():
    values = ["skipped", "", *make_edge_case_texts(200), "", "a b  c\xa0 d"]
    segments = SegmentedTexts.of(pa.array(values)[1:])
    segments_per_text = [
        segments.distinct.take(segments.of_texts(slice(n, n + 1)).codes).to_pylist()
        for n in range(len(values) - 1)
    ]
    assert ["".join(text_segments) for text_segments in segments_per_text] == values[1:]
    assert segments_per_text[-1] == ["a", " b", "  c\xa0 d"]


def test_job_flags_only_documents_over_token_limit(spark, tmp_path):
    input_rows = [
        (1, "cat " * 2048),
        (2, "cat " * 2049),
        (2, "cat " * 2049),
        (None, "<|endoftext|>é"),
        (3, None),
    ]
    result_df = queries.token_counts(
        spark, write_corpus_dir(tmp_path, documents=texts(spark, input_rows))
    )
    assert rows(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (None, 15, 2, False),
        (1, 8192, 2048, False),
        *[(2, 8196, 2049, True)] * 2,
        (3, 0, 0, False),
    ]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_input_and_invalid_utf8(spark):
    tokenizer_file = TokenizerFile.read("word_bpe_49k.json")
    assert count_tokens(texts(spark, []), tokenizer_file).isEmpty()
    invalid_utf8_df = texts(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a \xff").cast("string")
    )
    assert rows(
        count_tokens(invalid_utf8_df, tokenizer_file), "n_bytes", "n_tokens"
    ) == [(3, *reference_token_counts(tokenizer_file, ["a �"]))]
