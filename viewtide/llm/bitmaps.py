"""Vectorized operations on compressed bitmaps over a block of documents.

Each bitmap is split into 16-bit words, and only nonzero words are stored, each with its index. A rare pair thus costs
four bytes per document and a common pair two bits. Both OR and popcount operate directly on the compressed form.

Counts are stored as a bit-sliced index: bit plane ``k`` holds the documents whose multiplicity has bit ``k`` set
(O'Neil and Quass, "Improved Query Performance with Variant Indexes", 1997).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewtide.llm.support.tasks import get_bytes_and_offsets

BLOCK_BITS = 15
BLOCK_SIZE = 2**BLOCK_BITS

# Serialized word layout, from high to low bits: plane (5), word index within the plane (11), document bits (16).
# In memory, the bitmap ID occupies the bits above these.
_OWNER_AT, _PLANE_AT, _NUMBER_AT = 32, 27, 16
_STORED = 2**32 - 1
_PLANE = 2**5 - 1
_NUMBER = 2**11 - 1
_WORD_BITS = 16


@dataclass(frozen=True)
class Bitmaps:
    """A batch of ``size`` compressed bitmaps, stored as one sorted array of ``words``."""

    words: np.ndarray
    size: int

    @classmethod
    def counting(
        cls,
        bitmap_ids: np.ndarray,
        doc_slots: np.ndarray,
        multiplicities: np.ndarray,
        size: int,
    ) -> Bitmaps:
        """Build bit-sliced bitmaps from parallel arrays of bitmap IDs, document slots and multiplicities."""
        words = (
            bitmap_ids.astype(np.int64) << _OWNER_AT
            | doc_slots // _WORD_BITS << _NUMBER_AT
            | 1 << doc_slots % _WORD_BITS
        )
        n_planes = int(multiplicities.max(initial=1)).bit_length()
        planes = [
            words[multiplicities >> plane & 1 == 1] | plane << _PLANE_AT
            for plane in range(n_planes)
        ]
        return cls._or_merged(np.concatenate(planes), size)

    @classmethod
    def from_arrow(cls, serialized: pa.Array) -> Bitmaps:
        """Deserialize bitmaps from an Arrow binary array."""
        data, offsets = get_bytes_and_offsets(serialized)
        bitmap_ids = np.arange(len(serialized)).repeat(np.diff(offsets) // 4)
        return cls(bitmap_ids << _OWNER_AT | data.view("<u4"), len(serialized))

    def to_arrow(self) -> pa.Array:
        """Serialize to an Arrow binary array with one value per bitmap."""
        offsets = 4 * np.searchsorted(self._owner, np.arange(self.size + 1)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.words.astype("<u4"))]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers)

    def united(self, group_ids: np.ndarray, n_groups: int) -> Bitmaps:
        """Union each group's bitmaps plane by plane. Multiplicities are additive if the bitmaps share no documents."""
        return self._or_merged(
            group_ids[self._owner] << _OWNER_AT | self.words & _STORED, n_groups
        )

    def flattened(self) -> Bitmaps:
        """Union the planes of each bitmap, so each of its documents is counted once."""
        return self._or_merged(self.words & ~(_PLANE << _PLANE_AT), self.size)

    def counts(self) -> np.ndarray:
        """Return the total multiplicity of each bitmap, computed from the popcounts of its planes."""
        counts = np.zeros(self.size, np.int64)
        np.add.at(
            counts,
            self._owner,
            np.bitwise_count(self.words.astype(np.uint16)) * self._weight,
        )
        return counts

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bitmap ID, document slot and multiplicity contribution of every set bit."""
        bits = np.unpackbits(self.words.astype("<u2").view(np.uint8), bitorder="little")
        word_indices, bit_offsets = np.divmod(
            np.flatnonzero(bits.view(bool)), _WORD_BITS
        )
        base_slots = (self.words >> _NUMBER_AT & _NUMBER) * _WORD_BITS
        return (
            self._owner[word_indices],
            base_slots[word_indices] + bit_offsets,
            self._weight[word_indices],
        )

    @property
    def _owner(self) -> np.ndarray:
        return self.words >> _OWNER_AT

    @property
    def _weight(self) -> np.ndarray:
        return 1 << (self.words >> _PLANE_AT & _PLANE)

    @classmethod
    def _or_merged(cls, words: np.ndarray, size: int) -> Bitmaps:
        words = np.sort(words)
        return cls(
            np.bitwise_or.reduceat(
                words, np.flatnonzero(np.diff(words >> _NUMBER_AT, prepend=-1))
            ),
            size,
        )
