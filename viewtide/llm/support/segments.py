"""Split texts at word boundaries and dictionary-encode the segments so each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtide.llm.support.tasks import get_bytes_and_offsets

# Larger batches deduplicate better, because a smaller fraction of their segments is distinct.
MAX_BATCH_BYTES = 2**25


class SegmentedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``t`` joins the ``distinct`` segments at ``codes[starts[t] : starts[t + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, prefix: str = "", split_words: bool = True
    ) -> SegmentedTexts:
        """Split ``prefix + text`` before each space after a word, if ``split_words``. Empty texts have no segments."""
        if prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
            )
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            _word_boundary_mask(data) if split_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = segments.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def of_texts(self, text_slice: slice) -> SegmentedTexts:
        """Return the segments for a contiguous slice of texts."""
        starts = self.starts[text_slice.start : text_slice.stop + 1]
        return SegmentedTexts(
            self.distinct, self.codes[starts[0] : starts[-1]], starts - starts[0]
        )

    def emptied(self, mask: np.ndarray) -> SegmentedTexts:
        """Return a copy in which the texts selected by ``mask`` have no segments."""
        sizes = np.diff(self.starts)
        return SegmentedTexts(
            self.distinct,
            self.codes[np.repeat(~mask, sizes)],
            np.r_[0, np.cumsum(sizes * ~mask)],
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per distinct segment, over the segments of each text."""
        totals = np.zeros(len(self.starts) - 1, np.int64)
        non_empty = np.diff(self.starts) > 0
        totals[non_empty] = np.add.reduceat(
            np.asarray(values, np.int64)[self.codes], self.starts[:-1][non_empty]
        )
        return totals


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the space bytes that follow a character known not to be whitespace.

    All non-ASCII whitespace starts with the byte C2, E1, E2 or E3, so no split is made after such characters.
    """
    mask = np.append(data == 0x20, False)
    mask[1:] &= data > 0x20
    mask[2:] &= data[:-1] != 0xC2
    mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return mask
