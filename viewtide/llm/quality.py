"""A document quality classifier trained with weak supervision instead of labelled data.

Overlapping heuristic labelling functions vote on every document. A label model estimates their accuracies from their
agreement, and its posteriors are the soft targets of a linear model on hashed features, which alone scores documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName
from viewtide.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from viewtide.llm.spelling import SpellingModel
from viewtide.llm.support.tasks import map_texts
from viewtide.llm.word_features import N_HASH_BUCKETS, WORD_FLAGS, WordBatch, map_words
from viewtide.operators.ranking import top_n
from viewtide.workspace import materialize_to_scratch

# Maps a text's ``n_words`` and word flag ratios to true (good), false (bad) or null (abstain).
Labeller = Callable[[Column], Column]

MAX_LABELLERS = 12

_FEATURES_SCHEMA = ", ".join(
    ["n_words bigint", *(f"{flag} double" for flag in WORD_FLAGS)]
)
_SHARD_SIZE = 1000
_GARBLE_INTERVAL = 20
_STEPS, _STEP_SIZE, _MOMENTUM = 150, 4.0, 0.9


def make_ratio_labeller(*flags: str, good_below: float, bad_above: float) -> Labeller:
    """Create a labeller that votes on the summed ratios of these word flags and abstains between the thresholds."""

    def vote(measures: Column) -> Column:
        ratio = sum(measures[flag] for flag in flags)
        return F.when(ratio > bad_above, False).when(ratio < good_below, True)

    return vote


def _label_prose(measures: Column) -> Column:
    prose_ratio = measures.plain - F.greatest(measures.echo, measures.garbled)
    return F.when((measures.n_words >= 40) & (prose_ratio < 0.5), False).when(
        prose_ratio > 0.6, True
    )


LABELLERS: Mapping[str, Labeller] = {
    "prose": _label_prose,
    "separators": make_ratio_labeller("letterless", good_below=0.05, bad_above=0.2),
    "symbols": make_ratio_labeller("symbolic", good_below=0.05, bad_above=0.2),
    "decoration": make_ratio_labeller("decorated", good_below=0.05, bad_above=0.2),
    "shouting": make_ratio_labeller("capitals", good_below=0.1, bad_above=0.4),
    "stutter": make_ratio_labeller("stutter", good_below=0.05, bad_above=0.2),
    "repeated_phrases": make_ratio_labeller("echo", good_below=0.2, bad_above=0.5),
    "spelling": make_ratio_labeller("garbled", good_below=0.2, bad_above=0.6),
    "clutter": make_ratio_labeller(
        "letterless", "decorated", "capitals", "stutter", good_below=0.1, bad_above=0.3
    ),
}


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: linear ``weights`` (bias last), corpus ``spelling`` model and labeller ``accuracies``."""

    weights: np.ndarray
    spelling: SpellingModel
    accuracies: Mapping[str, float]

    def probability(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is good quality, or 0 for a null, empty or blank text."""
        weights = self.weights

        def predict(words: WordBatch) -> pa.Array:
            logits = (
                words.shares(weights[words.slots()].sum(axis=0))
                + weights[N_HASH_BUCKETS]
            )
            return pa.array(_sigmoid(logits) * (words.counts > 0))

        return map_words(text, self.spelling, predict, "double")

    def score(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, the ``score`` of its ``text``, and ``kept`` (``score >= min_score``).

        Texts without words score 0, and long texts are not truncated. Duplicate rows and null ids get no special
        handling, other columns are ignored, and empty input gives an empty result.
        """
        scored = documents.select("doc_id", self.probability("text").alias("score"))
        return scored.withColumn("kept", F.col("score") >= min_score)

    def keep(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to the rows that score at least ``min_score``, preserving all columns."""
        return documents.filter(self.probability("text") >= min_score)


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    *,
    sample_size: int = 12_000,
) -> QualityModel:
    """Fit a quality model using only the ``text`` column of ``documents``.

    The label model is fitted on the votes for all documents, aggregated into counts of at most ``3 ** len(labellers)``
    vote patterns. The scorer is fitted on a hash-based sample of at most ``sample_size`` distinct texts. A few of them
    are garbled before being labelled like the rest, so the scorer learns to detect gibberish even if the corpus has
    none. If ``documents`` is empty, every text with at least one word scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")
    weak_labels = [labeller(F.col("measures")) for labeller in labellers.values()]
    votes = F.array(
        *(
            F.when(is_good, GOOD).when(~is_good, BAD).otherwise(ABSTAIN)
            for is_good in weak_labels
        )
    )
    spelling = SpellingModel.fit(documents)
    measures = map_words("text", spelling, WordBatch.measures, _FEATURES_SCHEMA).alias(
        "measures"
    )
    histogram = sorted(
        documents.select(measures).groupBy(votes.alias("votes")).count().collect()
    )
    patterns = np.array([row.votes for row in histogram], int).reshape(
        -1, len(labellers)
    )
    counts = np.array([row["count"] for row in histogram])
    label_model = LabelModel.fit(patterns, counts)

    n_documents = max(1, int(counts.sum()))
    hashed = documents.select("text", F.xxhash64("text").alias("draw"))
    sample = materialize_to_scratch(
        hashed.filter(F.pmod(F.xxhash64("draw"), F.lit(n_documents)) < sample_size)
    )
    is_garbled = F.pmod(F.xxhash64("draw", F.lit(1)), F.lit(_GARBLE_INTERVAL)) == 0
    # Materialize, because two Python steps in one task would need two worker processes per core.
    garbled = materialize_to_scratch(
        sample.filter(is_garbled).withColumn(
            "text", map_texts("text", _garble_text, "string")
        )
    )
    features = map_words(
        "text",
        spelling,
        WordBatch.sparse_features,
        "slots array<int>, values array<float>",
    )
    featurized = (
        sample.filter(~is_garbled)
        .union(garbled)
        .select("draw", measures, features.alias("features"))
    )
    examples = featurized.select(
        "draw", "features.*", label_model.posterior(votes).alias("target")
    )
    weights = _fit_scorer(examples, min(sample_size, n_documents))
    return QualityModel(
        weights, spelling, dict(zip(labellers, label_model.accuracies.tolist()))
    )


def _garble_text(text: str) -> str:
    data = np.frombuffer(text.encode(), np.uint8)
    random_letters = np.random.default_rng(zlib.crc32(data)).integers(
        ord("a"), ord("z") + 1, len(data), np.uint8
    )
    return (
        np.where((data >= ord("a")) & (data <= ord("z")), random_letters, data)
        .tobytes()
        .decode()
    )


def _fit_scorer(examples: DataFrame, sample_size: int) -> np.ndarray:
    """Fit a logistic regression on each shard of the examples and average the weights (Mann et al., 2009)."""
    n_shards = math.ceil(sample_size / _SHARD_SIZE)
    sharded = examples.dropDuplicates(["draw"]).withColumn(
        "shard", F.pmod("draw", F.lit(n_shards))
    )
    shards = top_n(sharded, sample_size // n_shards, ["draw"], ["shard"]).groupBy(
        "shard"
    )
    weight_sums = (
        shards.applyInArrow(_fit_shard, "slot bigint, weight double")
        .groupBy("slot")
        .sum("weight")
    )
    feature_ids, totals = weight_sums.toArrow().columns  # at most one row per weight
    weights = np.zeros(N_HASH_BUCKETS + 1, np.float32)
    weights[feature_ids.to_numpy()] = totals.to_numpy() / n_shards
    return weights


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Minimize the cross-entropy between the scores and the soft targets using gradient descent with momentum."""
    examples = examples.sort_by("draw").combine_chunks()
    row_idx = pc.list_parent_indices(examples["slots"]).to_numpy()
    feature_ids, col_idx = np.unique(
        pc.list_flatten(examples["slots"]).to_numpy(), return_inverse=True
    )
    values = pc.list_flatten(examples["values"]).to_numpy()
    targets = examples["target"].to_numpy()
    weights, velocity = np.zeros((2, len(feature_ids) + 1))
    for _ in range(_STEPS):
        logits = (
            np.bincount(row_idx, weights[col_idx] * values, len(targets)) + weights[-1]
        )
        errors = (_sigmoid(logits) - targets) / len(targets)
        gradient = np.append(
            np.bincount(col_idx, errors[row_idx] * values, len(feature_ids)),
            errors.sum(),
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights = weights + velocity
    return pa.table(
        {
            "slot": np.append(feature_ids, N_HASH_BUCKETS).astype(np.int64),
            "weight": weights,
        }
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
