"""Word-level features for the quality labellers and the quality scorer, vectorized over batches of texts."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from viewtide.functions.columns import ColumnOrName
from viewtide.llm.spelling import SpellingModel
from viewtide.llm.support.tasks import map_arrays, sanitize_utf8, slices_by_size

N_HASH_BUCKETS = 2**18

# RE2 patterns for each word type.
WORD_TYPE_PATTERNS = {
    "plain": r"^[(\"'“„«¿¡]?\p{Lu}?[\p{Ll}\p{Lo}\p{M}'’-]*[\p{L}\p{M}][)\"'”»]?[.,;:!?。、]?$",
    "letterless": r"^[^\p{L}\p{N}]+$",
    "decorated": r"[!?#$%&*|~=_^<>]{2}",
    "symbolic": r"[#$%&*|~=^<>{}\\]",
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
}
# Additional flags: "garbled" (spelled unlike anything in the corpus), "stutter" (repeats the previous word) and "echo"
# (ends a trigram that occurred earlier in the text).
WORD_FLAGS = (*WORD_TYPE_PATTERNS, "garbled", "stutter", "echo")

# Smoothing term added to the word count in ratios, so that very short texts do not get extreme values.
_EXTRA_WORDS = 10
_MAX_BATCH_BYTES = 2**21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """The flattened words of a batch of texts, with each word's text index (``owner``) and flags (``traits``)."""

    def __init__(self, texts: pa.Array, spelling: SpellingModel) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._ids = encoded.indices.to_numpy()
        self.owner = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.traits = {
            word_type: pc.match_substring_regex(self._vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )[self._ids]
            for word_type, pattern in WORD_TYPE_PATTERNS.items()
        }
        self.traits["garbled"] = spelling.is_garbled(self._vocabulary)[self._ids]
        word_keys = _combine_hashes(self.owner, self._ids)
        self.traits["stutter"] = word_keys == self._previous(word_keys)
        self.traits["echo"] = _duplicate_mask(
            _combine_hashes(
                self._previous(_combine_hashes(self._previous(word_keys), word_keys)),
                word_keys,
            )
        )

    def shares(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text and divide by its smoothed word count."""
        return np.bincount(self.owner, values, len(self.counts)) / (
            self.counts + _EXTRA_WORDS
        )

    def measures(self) -> pa.StructArray:
        """Return each text's ``n_words`` and the smoothed fraction of its words with each flag."""
        return pa.StructArray.from_arrays(
            [self.counts, *map(self.shares, self.traits.values())],
            ["n_words", *WORD_FLAGS],
        )

    def slots(self) -> np.ndarray:
        """Return four hashed feature indices per word: the word, its suffix, its flags and its flag bigram."""
        word_bytes = self._vocabulary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(zlib.crc32, word_bytes), np.uint64, len(word_bytes)
        )
        suffix_hashes = np.fromiter(
            (zlib.crc32(word[-2:]) for word in word_bytes), np.uint64, len(word_bytes)
        )
        shape = (
            sum(
                flag.astype(np.uint32) << bit
                for bit, flag in enumerate(self.traits.values())
            )
            + 1
        )
        shape_bigram = shape << 16 | self._previous(shape)
        return np.stack(
            [
                _hash_bucket(1, word_hashes)[self._ids],
                _hash_bucket(2, suffix_hashes)[self._ids],
                _hash_bucket(3, shape),
                _hash_bucket(4, shape_bigram),
            ]
        )

    def sparse_features(self) -> pa.StructArray:
        """Return a sparse vector per text: feature indices as ``slots`` and smoothed frequencies as ``values``."""
        keys, counts = np.unique(
            self.owner * N_HASH_BUCKETS + self.slots(), return_counts=True
        )
        text_indices, feature_indices = np.divmod(keys, N_HASH_BUCKETS)
        offsets = np.searchsorted(text_indices, np.arange(len(self.counts) + 1))
        columns = feature_indices.astype(np.int32), (
            counts / (self.counts[text_indices] + _EXTRA_WORDS)
        ).astype(np.float32)
        lists = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        return pa.StructArray.from_arrays(lists, ["slots", "values"])

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one within each text, using 0 for the first word."""
        shifted = np.roll(values, 1)
        shifted[(self.counts.cumsum() - self.counts)[self.counts > 0]] = 0
        return shifted


def map_words(
    text: ColumnOrName,
    spelling: SpellingModel,
    featurize: Callable[[WordBatch], pa.Array],
    result_type: str,
) -> Column:
    """Compute one value per text by applying ``featurize`` to chunks of whole texts, a few megabytes at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(pc.binary_length(texts), _MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [featurize(WordBatch(texts[chunk], spelling)) for chunk in chunks]
        )

    return map_arrays(sanitize_utf8(text), process_batch, result_type)


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (
        (first.astype(np.uint64) + 1) * _HASH_MULTIPLIER ^ second.astype(np.uint64)
    ) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def _hash_bucket(namespace: int, values: np.ndarray) -> np.ndarray:
    return (_combine_hashes(np.array([namespace]), values) & (N_HASH_BUCKETS - 1)).view(
        np.int64
    )


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that occurred earlier. Each hash's low bits are replaced by its index, so a single sort suffices."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicate_keys = sorted_keys[1:][np.diff(sorted_keys >> index_bits) == 0]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicate_keys & (1 << index_bits) - 1] = True
    return is_duplicate
