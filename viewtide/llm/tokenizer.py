"""A byte-level BPE tokenizer built from a published vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from viewtide.functions.columns import ColumnOrName
from viewtide.llm.support.segments import SegmentedTexts
from viewtide.llm.support.tasks import map_arrays, sanitize_utf8, slices_by_size

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern that the vocabularies expect before BPE merges. Grouping the alternatives that need no
# lookahead lets the regex engine try them all in one step.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# A whitespace run, as SPLIT_PATTERN would match it, that is long enough to overflow the stack of tiktoken's regex engine.
_LONG_WHITESPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{10000,})(?![\S\x1c-\x1f])"
)
_MAX_SAFE_LENGTH = 100_000
_NO_SPLIT_PATTERN = "(?s).+"
_BYTES_AT_ONCE, _ENCODED_BYTES = 2**23, 2**17


@dataclass(frozen=True)
class Tokenizer:
    """Computes token counts and ids as columns. The vocabulary ships with the job, so executors do not need its file.

    Texts are split only at ``SPLIT_PATTERN`` boundaries, so the result matches encoding the whole text, while a word
    repeated within a batch is encoded only once. Null texts have no tokens, and there are no special tokens.
    """

    vocabulary: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Load a ``.tiktoken`` rank file, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to a folder with {DEFAULT_VOCABULARY}"
            )
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @cached_property
    def size(self) -> int:
        """The vocabulary size, which is also the first unused token id."""
        return max(map(int, self.vocabulary.split()[1::2])) + 1

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that ``packed_ids`` can use to store the token ids."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def count(self, text: ColumnOrName) -> Column:
        """Return the token count of each text."""

        def count_ids(segments: SegmentedTexts, ids: pa.Array) -> pa.Array:
            return pa.array(
                segments.totals(pc.binary_length(ids)) // self.id_type.itemsize
            )

        return self._by_segments(text, count_ids, "bigint")

    def packed_ids(self, text: ColumnOrName) -> Column:
        """Return each text's token ids as one binary value, which is much cheaper to shuffle than an array."""

        def concat_ids(segments: SegmentedTexts, ids: pa.Array) -> pa.Array:
            return pc.binary_join(
                pa.ListArray.from_arrays(segments.starts, ids.take(segments.codes)), b""
            )

        return self._by_segments(text, concat_ids, "binary")

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(self._encode_all([text])[0], np.int32)

    def _by_segments(
        self,
        text: ColumnOrName,
        combine: Callable[[SegmentedTexts, pa.Array], pa.Array],
        result_type: str,
    ) -> Column:
        """Segment the texts and apply ``combine`` to the segments and the packed ids of the distinct segments."""

        def process_chunk(texts: pa.Array) -> pa.Array:
            segments = SegmentedTexts.of(texts)
            chunks = list(
                slices_by_size(pc.binary_length(segments.distinct), _ENCODED_BYTES)
            ) or [slice(0)]
            return combine(
                segments,
                pa.concat_arrays(
                    [self._pack(segments.distinct[chunk]) for chunk in chunks]
                ),
            )

        def process_batch(texts: pa.Array) -> pa.Array:
            chunks = slices_by_size(pc.binary_length(texts), _BYTES_AT_ONCE)
            return pa.concat_arrays([process_chunk(texts[chunk]) for chunk in chunks])

        return map_arrays(sanitize_utf8(text), process_batch, result_type)

    def _pack(self, texts: pa.Array) -> pa.Array:
        ids = pa.array(
            self._encode_all(texts.to_numpy(zero_copy_only=False).tolist()),
            pa.list_(pa.uint32()),
        )
        offsets = ids.offsets.to_numpy() * self.id_type.itemsize
        data = ids.values.to_numpy().astype(self.id_type)
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        encode = _build_encoding(self.vocabulary, SPLIT_PATTERN).encode_ordinary
        return [
            encode(text) if len(text) <= _MAX_SAFE_LENGTH else self._encode_long(text)
            for text in texts
        ]

    def _encode_long(self, text: str) -> list[int]:
        parts = zip(
            _LONG_WHITESPACE_PATTERN.split(text),
            cycle([SPLIT_PATTERN, _NO_SPLIT_PATTERN]),
        )
        return [
            token
            for part, pattern in parts
            for token in _build_encoding(self.vocabulary, pattern).encode_ordinary(part)
        ]


@lru_cache(maxsize=2)
def _build_encoding(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
