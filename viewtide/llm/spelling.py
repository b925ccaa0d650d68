"""Detect garbled words with a letter bigram model fitted on the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.llm.support.tasks import (
    get_bytes_and_offsets,
    split_batches_by_bytes,
    sanitize_utf8,
)
from viewtide.tasks import Columns, map_batches

_BYTES = np.arange(256)
# Letters are processed as bytes, with A to Z lowercased. Non-letter ASCII bytes map to 0.
_BYTE_TO_LETTER = np.where(
    _BYTES >= 0x80,
    _BYTES,
    [ord(chr(byte).lower()[0]) * chr(byte).isalpha() for byte in _BYTES],
)
# Number of possible values of a byte in random text: 26 for a letter, 64 for a UTF-8 continuation byte.
_ALPHABET_SIZES = np.where(_BYTES >> 6 == 2, 64, 26)

# Smoothing: the fraction of bigrams assumed to be random, and the pseudocount of random bigrams per first letter.
_NOISE, _IMAGINED_PAIRS = 0.1, 50
_GARBLED_THRESHOLD = -0.7
_BYTES_PER_BATCH = 2**22


@dataclass(frozen=True)
class SpellingModel:
    """Letter bigram model. ``odds[a, b]`` is the log-likelihood ratio of ``b`` after ``a``, corpus versus random."""

    odds: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> SpellingModel:
        """Fit the model on the ``text`` column. Bigrams that start with an unseen letter get a neutral score."""
        partials = map_batches(
            documents.select(sanitize_utf8("text").alias("text")),
            _count_bigrams,
            "pair int, uses bigint",
        )
        bigrams, frequencies = (
            partials.groupBy("pair").sum("uses").toArrow().columns
        )  # at most one row per byte pair
        counts = np.zeros((256, 256))
        counts.flat[bigrams.to_numpy()] = frequencies.to_numpy()
        counts[0], counts[:, 0] = 0, 0
        ratios = (counts * _ALPHABET_SIZES + _IMAGINED_PAIRS) / (
            counts.sum(axis=1, keepdims=True) + _IMAGINED_PAIRS
        )
        return cls(np.log(_NOISE + (1 - _NOISE) * ratios).astype(np.float32))

    def is_garbled(self, words: pa.Array) -> np.ndarray:
        """Flag words whose bigrams are, on average, at least twice as likely in random text as in the corpus."""
        data, offsets = get_bytes_and_offsets(words)
        letters = _BYTE_TO_LETTER[data]
        word_ids = np.arange(len(words)).repeat(np.diff(offsets))
        starts = np.flatnonzero(
            (letters[:-1] > 0) & (letters[1:] > 0) & (word_ids[:-1] == word_ids[1:])
        )
        return (
            np.bincount(
                word_ids[starts],
                self.odds[letters[starts], letters[starts + 1]] - _GARBLED_THRESHOLD,
                len(words),
            )
            < 0
        )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(256 * 256, np.int64)
    for batch in split_batches_by_bytes(batches, "text", _BYTES_PER_BATCH):
        data, offsets = get_bytes_and_offsets(batch["text"])
        delimited = np.insert(data, offsets, 0).astype(np.uint16)
        counts += np.bincount(
            delimited[:-1] << 8 | delimited[1:], minlength=len(counts)
        )
    observed = np.flatnonzero(counts)
    yield {
        "pair": _BYTE_TO_LETTER[observed >> 8] << 8 | _BYTE_TO_LETTER[observed & 0xFF],
        "uses": counts[observed],
    }
