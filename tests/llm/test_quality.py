import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm.builders import prose, texts
from viewtide.llm.label_model import ABSTAIN, LabelModel
from viewtide.llm.quality import LABELLERS, fit_quality_model
from viewtide.llm.spelling import SpellingModel
from viewtide.llm.word_features import N_HASH_BUCKETS, WordBatch

NEUTRAL_SPELLING_MODEL = SpellingModel(np.zeros((256, 256)))

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTORS = [
    " | ".join,
    lambda words: "!! ".join(words).upper(),
    "### ".join,
    lambda words: " ".join(word for word in words[:6] for _ in range(20)),
    lambda words: " ".join(words[:8] * 15),
]


def make_sample_text(n):
    return (
        TEXT_CORRUPTORS[n // 5 % len(TEXT_CORRUPTORS)](prose(n).split())
        if n % 5 == 0
        else prose(n, 5 + n % 200)
    )


def test_expectation_maximization_recovers_unknown_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < 0.3,
        ABSTAIN,
        true_labels == (rng.random((50_000, 5)) < accuracies),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.015)


def test_label_model_matches_per_document_expectation_maximization():
    rng = random.Random(0)
    votes = [
        [rng.choice([n % 3 > 0] * (5 - j) + [0, 1, ABSTAIN]) for j in range(4)]
        for n in range(120)
    ]
    pseudocounts = [[1.0, 0.5, 1.0], [0.05, 1.45, 1.0]]
    posteriors = [[0, 0] for _ in votes]
    for _ in range(300):
        class_counts = [
            1 + sum(posterior[label] for posterior in posteriors) for label in (0, 1)
        ]
        vote_counts = [
            [pseudocounts[label].copy() for label in (0, 1)] for _ in range(4)
        ]
        for doc_votes, posterior in zip(votes, posteriors):
            for labeller, label in product(range(4), (0, 1)):
                vote_counts[labeller][label][doc_votes[labeller]] += posterior[label]
        confusion = [
            [[count / sum(row) for count in row] for row in matrix]
            for matrix in vote_counts
        ]
        joint = [
            [
                class_counts[k]
                * math.prod(confusion[j][k][doc_votes[j]] for j in range(4))
                for k in (0, 1)
            ]
            for doc_votes in votes
        ]
        posteriors = [
            [weight / sum(weights) for weight in weights] for weights in joint
        ]
    model = LabelModel.fit(*np.unique(np.array(votes, int), axis=0, return_counts=True))
    assert model.confusion == pytest.approx(np.array(confusion), abs=1e-4)


@settings(deadline=None)
@given(st.lists(st.text("ab \n", max_size=40), min_size=1, max_size=5))
def test_repeat_detection_does_not_cross_text_boundaries(batch):
    tokenized = [text.split() for text in batch]
    positions = [(words, i) for words in tokenized for i in range(len(words))]
    word_batch = WordBatch(pa.array(["before", *batch])[1:], NEUTRAL_SPELLING_MODEL)
    assert word_batch.counts.tolist() == list(map(len, tokenized))
    assert word_batch.traits["stutter"].tolist() == [
        i > 0 and words[i] == words[i - 1] for words, i in positions
    ]
    assert word_batch.traits["echo"].tolist() == [
        any(words[j - 2 : j + 1] == words[i - 2 : i + 1] for j in range(2, i))
        for words, i in positions
    ]
    per_text_features = [
        WordBatch(pa.array([text]), NEUTRAL_SPELLING_MODEL).sparse_features()[0].as_py()
        for text in batch
    ]
    assert word_batch.sparse_features().to_pylist() == per_text_features


@pytest.fixture(scope="module")
def model(spark):
    corpus = [(n, make_sample_text(n)) for n in range(1500)] + [
        (None, None),
        (1, ""),
        *[(7, make_sample_text(7))] * 700,
    ]
    labellers = LABELLERS | {"coin": lambda metrics: metrics.n_words % 7 < 4}
    return fit_quality_model(texts(spark, corpus), labellers, sample_size=1200)


def test_drops_unseen_corrupted_text_and_keeps_unseen_prose(spark, model):
    documents_df = texts(spark, [(n, make_sample_text(n)) for n in range(2000, 2300)])
    filtered_df = model.keep(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(2000, 2300) if n % 5]


def test_scores_match_sigmoid_of_per_text_weighted_feature_sum(spark, model):
    corpus = [(n, make_sample_text(n)) for n in range(3000, 3060)]
    for (_, text), (_, score, _) in zip(
        corpus, rows(model.score(texts(spark, corpus))), strict=True
    ):
        features = (
            WordBatch(pa.array([text]), model.spelling).sparse_features()[0].as_py()
        )
        margin = model.weights[N_HASH_BUCKETS] + sum(
            model.weights[index] * value for index, value in zip(*features.values())
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)


def test_drops_gibberish_absent_from_training_and_keeps_non_latin_text(spark, model):
    rng = random.Random(0)
    alphabets = ["bcdfghjklmnpqrstvwxz", "abcdefghijklmnopqrstuvwxyz", "asdfghjkl"]
    gibberish = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(300)
        )
        for alphabet in alphabets
    ]
    greek = (
        prose(1)
        .lower()
        .translate(str.maketrans("kalomirentushvédpgü", "καλομιρεντυσηβέδπγϋ"))
    )
    assert rows(
        model.score(texts(spark, enumerate([*gibberish, greek]))), "doc_id", "kept"
    ) == [(n, n == 3) for n in range(4)]


def test_uninformative_labeller_gets_low_estimated_accuracy(model):
    assert model.accuracies["coin"] < 0.65 < 0.95 < model.accuracies["prose"]


def test_scores_null_blank_long_and_duplicate_rows(spark, model):
    text_with_corrupted_tail = prose(1, 5000) + " | x" * 300_000
    corpus = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text_with_corrupted_tail),
        (5, prose(5, 300_000)),
        *[(None, prose(6))] * 2,
    ]
    actual = rows(model.score(texts(spark, corpus)))
    assert [(doc_id, kept) for doc_id, _, kept in actual] == [(None, True)] * 2 + [
        (n, n == 5) for n in range(1, 6)
    ]
    assert [score for _, score, _ in actual[2:5]] == [0, 0, 0]


def test_keeps_all_documents_of_clean_corpus(spark):
    documents_df = texts(spark, [(n, prose(n, 3 + 9 * n)) for n in range(20)])
    assert fit_quality_model(documents_df).keep(documents_df).count() == 20


def test_handles_empty_input(spark):
    model = fit_quality_model(texts(spark, []))
    assert model.score(texts(spark, [])).collect() == []
    assert rows(model.score(texts(spark, [(1, "word")]))) == [(1, 0.5, True)]
