"""Score documents for toxicity by fuzzy matching against a lexicon learned from labels."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import total
from viewtide.llm.abuse_detector import (
    CUE_FACTORS,
    FINDING_SCHEMA,
    AbuseDetector,
    split_words,
)
from viewtide.llm.support.tasks import map_texts
from viewtide.operators.skew import join_aggregate, join_lookup
from viewtide.workspace import materialize_to_scratch

# Common English insults that seed the lexicon before any labels are available.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scum",
    "scumbag",
    "stupid",
)

# Above the evidence from one isolated term, but below that from two terms or from one term aimed at the reader.
DEFAULT_THRESHOLD = 1.1

# Priors: the log odds that a word is abusive, and the fraction of texts containing an abusive word that are clean.
_ABUSIVE_LOG_ODDS = math.log(2e-4)
_CLEAN_USE = 0.05
_STEM_LENGTH = 5
_MIN_WEIGHT = 0.05
_CANDIDATE_THRESHOLDS = np.arange(3, 100) / 10
_STEEPNESS = 4
# The prior variance of the log cue factors, which sets the regularization strength, and the convergence tolerance.
_CUE_VARIANCE, _CUE_TOLERANCE = 0.25, 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A detector and the evidence threshold at which a text is toxic. The default model uses only ``SEED_TERMS``."""

    detector: AbuseDetector = AbuseDetector(tuple((term, 1.0) for term in SEED_TERMS))
    threshold: float = DEFAULT_THRESHOLD

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row of ``documents`` (``doc_id``, ``text``) using only its text.

        Returns ``doc_id``, a ``score`` from 0 to 1 that is 0.5 at the threshold, ``predicted`` (1 if the score is at
        least 0.5), the ``evidence``, the counts of matched, misspelled and quoted terms, and the distinct ``terms``.

        Null and empty texts score 0, and long texts are not truncated. Duplicate rows and null ids are scored like any
        other row, extra columns are ignored, and empty input returns no rows.
        """
        findings = documents.select(
            "doc_id",
            map_texts("text", self.detector.examine, FINDING_SCHEMA).alias("finding"),
        )
        odds = (F.col("finding.evidence") / self.threshold) ** _STEEPNESS
        score = odds / (1 + odds)
        return findings.select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "finding.*",
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = SEED_TERMS,
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Learn the lexicon, allowlist, cue factors and threshold from ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``sample_size`` labelled ids, sampled by hash; this is the only bound on model size. The model
    contains the seed terms that do not occur mostly in clean texts, every word with enough evidence, and every benign
    near match. Null labels and labels without a matching document are ignored; an id labelled both 0 and 1 is toxic.
    No terms are learned unless both classes have examples.
    """
    deduped_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sample = F.broadcast(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    examples = materialize_to_scratch(
        documents.select("doc_id", "text").join(sample, "doc_id")
    )
    detector = AbuseDetector(tuple(sorted(_learn_terms(examples, seed_terms).items())))
    detector = replace(detector, innocent=_learn_allowlist(examples, detector))
    detector = replace(detector, cue_factors=_fit_cue_factors(examples, detector))
    return ToxicityModel(detector, _select_threshold(examples, detector))


def _sum_occurrences_by_class(occurrences: DataFrame) -> DataFrame:
    toxic, share = F.col("toxic"), F.col("share")
    sums = total(F.when(toxic, share)).alias("n_toxic"), total(
        F.when(~toxic, share)
    ).alias("n_clean")
    return occurrences.groupBy("word").agg(*sums)


def _hash_word_contexts(text: str) -> list[tuple[str, int]]:
    """Return each distinct word in a text with a hash of the two words around its last occurrence."""
    words = split_words(text)
    neighbours = dict(zip(words, zip(["", *words], [*words[1:], ""])))
    return [
        (word, zlib.crc32(" ".join(pair).encode())) for word, pair in neighbours.items()
    ]


def _weighted_occurrences(examples: DataFrame) -> DataFrame:
    """Return one row per word, class and context, with its occurrence weight as ``share``.

    Near-duplicates of a toxic text are downweighted to count as one occurrence in total. Their number is estimated as
    the median, over the text's words, of the number of toxic texts with that word in the same context. Otherwise every
    rare word in a heavily duplicated text would be learned as an insult.
    """
    keys, share = ["word", "context"], F.col("share")
    word_context = F.explode_outer(
        map_texts(
            "text", _hash_word_contexts, "array<struct<word: string, context: bigint>>"
        )
    )
    occurrences = (
        examples.select("doc_id", "toxic", word_context.alias("use"))
        .select("doc_id", "toxic", "use.*")
        .dropna()
    )
    toxic_occurrences = materialize_to_scratch(occurrences.filter("toxic"))
    by_doc = join_aggregate(
        toxic_occurrences, toxic_occurrences.groupBy(keys).count(), keys
    ).groupBy("doc_id")
    weighted = toxic_occurrences.join(
        by_doc.agg((1 / F.median("count")).cast("decimal(12,9)").alias("share")),
        "doc_id",
    )
    toxic_weights = weighted.groupBy("toxic", *keys).agg(
        F.least(F.sum(share).cast("double"), F.lit(1.0)).alias("share")
    )
    return toxic_weights.unionByName(
        occurrences.filter(~F.col("toxic"))
        .drop("doc_id")
        .distinct()
        .withColumn("share", F.lit(1.0))
    )


def _learn_terms(examples: DataFrame, seed_terms: Sequence[str]) -> dict[str, float]:
    """Return the words concentrated in toxic texts, weighted by the posterior probability that each is abusive.

    A word needs less evidence of its own if other words with the same stem are abusive.
    """
    counts = materialize_to_scratch(
        _sum_occurrences_by_class(_weighted_occurrences(examples))
    )
    n_toxic, n_clean = counts.agg(total("n_toxic"), total("n_clean")).first()
    if not n_toxic or not n_clean:
        return dict.fromkeys(seed_terms, 1.0)
    toxic_log_ratio = math.log1p((1 - _CLEAN_USE) * n_clean / n_toxic)
    clean_log_ratio = math.log(_CLEAN_USE)
    evidence = F.col("n_toxic") * toxic_log_ratio + F.col("n_clean") * clean_log_ratio
    words = counts.withColumn("stem", F.left("word", F.lit(_STEM_LENGTH)))
    stems = words.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean"))
    )
    stems = stems.select("stem", evidence.alias("of_stem")).filter(
        F.col("of_stem") > -_ABUSIVE_LOG_ODDS
    )
    stem_boost = F.greatest(F.col("of_stem") - evidence + _ABUSIVE_LOG_ODDS, F.lit(0.0))
    log_odds = evidence + F.least(_ABUSIVE_LOG_ODDS + stem_boost, F.lit(0.0))
    scored = join_lookup(words, stems, ["stem"], "left").select(
        "word", log_odds.alias("log_odds")
    )
    terms = scored.withColumn("weight", 1 / (1 + F.exp(-F.col("log_odds")))).filter(
        F.col("weight") >= _MIN_WEIGHT
    )
    rejected_seeds = counts.filter(
        F.col("word").isin(list(seed_terms)) & (F.col("n_clean") > F.col("n_toxic"))
    ).collect()
    seed_weights = dict.fromkeys(
        set(seed_terms) - {row.word for row in rejected_seeds}, 1.0
    )
    return {term.word: term.weight for term in terms.collect()} | seed_weights


def _learn_allowlist(examples: DataFrame, detector: AbuseDetector) -> frozenset[str]:
    """Return the near matches of lexicon terms that occur at least as often in clean texts as in toxic ones."""
    words = F.explode_outer(
        map_texts("text", detector.near_misses, "array<string>")
    ).alias("word")
    counts = _sum_occurrences_by_class(
        examples.select("toxic", words, F.lit(1).alias("share")).dropna()
    )
    return frozenset(
        row.word
        for row in counts.filter(F.col("n_clean") >= F.col("n_toxic"))
        .select("word")
        .collect()
    )


def _fit_cue_factors(examples: DataFrame, detector: AbuseDetector) -> tuple[float, ...]:
    """Jointly fit each cue's odds ratio for a matched term being in a toxic text.

    Uses logistic regression regularized towards ``CUE_FACTORS``, so a cue absent from the examples keeps its default.
    """
    matches = map_texts(
        "text", detector.contexts, "array<struct<cues: array<boolean>, weight: double>>"
    )
    by_cues = (
        examples.select("toxic", F.inline_outer(matches))
        .dropna()
        .groupBy("cues", "toxic")
    )
    totals = sorted(
        by_cues.agg(F.round(F.sum("weight"), 6)).collect()
    )  # at most two rows per cue combination
    if len({row.toxic for row in totals}) < 2:
        return detector.cue_factors
    cues, toxic, weights = (np.array(column, float) for column in zip(*totals))
    features = np.c_[cues, np.ones(len(cues))]
    prior_mean = np.log([*CUE_FACTORS.values(), 1])
    prior_precision = np.diag([*[1 / _CUE_VARIANCE] * len(CUE_FACTORS), 0])
    hessian_bound = (
        features.T * weights / 4 @ features + prior_precision
    )  # Bounds the curvature so no step overshoots.
    coefs, step = prior_mean, np.inf
    while np.abs(step).max() > _CUE_TOLERANCE:
        residuals = weights * (toxic - 1 / (1 + np.exp(-features @ coefs)))
        step = np.linalg.solve(
            hessian_bound,
            features.T @ residuals - prior_precision @ (coefs - prior_mean),
        )
        coefs = coefs + step
    return tuple(np.exp(coefs[:-1]).tolist())


def _select_threshold(examples: DataFrame, detector: AbuseDetector) -> float:
    """Return the threshold with the fewest misclassified examples, breaking ties by distance to the default."""
    evidence = map_texts("text", detector.examine, FINDING_SCHEMA).evidence
    thresholds_met = F.size(
        F.filter(
            F.lit(_CANDIDATE_THRESHOLDS.tolist()),
            lambda threshold: threshold <= F.col("evidence"),
        )
    )
    counts = (
        examples.select("toxic", evidence.alias("evidence"))
        .groupBy("toxic", thresholds_met)
        .count()
    )
    errors = np.zeros(len(_CANDIDATE_THRESHOLDS))
    for toxic, n_met, count in counts.collect():  # at most two rows per threshold
        errors[slice(n_met, None) if toxic else slice(n_met)] += count
    return float(
        min(
            _CANDIDATE_THRESHOLDS[errors == errors.min()],
            key=lambda threshold: abs(threshold - DEFAULT_THRESHOLD),
        )
    )
