"""Suffix array for one shard of an index level, sorted by prefixes of the minimum match length."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

_POSITION_DTYPE = np.dtype("<u4")


def prefixes_at(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the ``depth`` bytes at each start offset as sortable, fixed-width NumPy strings."""
    return np.ndarray(max(len(text) - depth + 1, 0), f"S{depth}", text, strides=(1,))[
        starts
    ]


@dataclass(frozen=True)
class SuffixArray:
    """Start offsets of ``suffixes`` in ``text``, sorted by their unique ``depth``-byte prefixes."""

    text: np.ndarray
    suffixes: np.ndarray
    depth: int

    @classmethod
    def unpack(cls, text: bytes, suffixes: bytes, depth: int) -> "SuffixArray":
        byte_planes = np.frombuffer(zstandard.decompress(suffixes), np.uint8)
        starts = (
            byte_planes.reshape(_POSITION_DTYPE.itemsize, -1)
            .T.copy()
            .view(_POSITION_DTYPE)
            .ravel()
        )
        return cls(np.frombuffer(zstandard.decompress(text), np.uint8), starts, depth)

    def pack(self) -> dict[str, bytes]:
        """Serialize and compress the text and suffixes, splitting the offsets into byte planes."""
        byte_planes = (
            self.suffixes.astype(_POSITION_DTYPE)
            .view(np.uint8)
            .reshape(-1, _POSITION_DTYPE.itemsize)
            .T
        )
        arrays = {"text": self.text, "suffixes": byte_planes}
        return {
            name: zstandard.compress(array.tobytes(), 1)
            for name, array in arrays.items()
        }

    @cached_property
    def prefixes(self) -> np.ndarray:
        return prefixes_at(self.text, self.suffixes, self.depth)

    def holds(self, prefixes: np.ndarray) -> np.ndarray:
        """Return a mask indicating which of the sorted ``prefixes`` are in this array."""
        if not len(self.suffixes):
            return np.zeros(len(prefixes), bool)
        return (
            self.prefixes.take(np.searchsorted(self.prefixes, prefixes), mode="clip")
            == prefixes
        )

    def select(self, mask: np.ndarray) -> "SuffixArray":
        """Filter the suffixes by ``mask`` and compact the text to the bytes they reference."""
        suffixes = self.suffixes[mask]
        coverage_deltas = np.zeros(len(self.text) + 1, np.int32)
        coverage_deltas[suffixes] += 1
        coverage_deltas[suffixes + self.depth] -= 1
        is_referenced = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        new_starts = np.cumsum(is_referenced, dtype=np.int32)[suffixes] - 1
        return SuffixArray(self.text[is_referenced], new_starts, self.depth)

    def merge(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two suffix arrays without re-sorting. Their prefixes must be disjoint."""
        insert_positions = np.searchsorted(self.prefixes, other.prefixes)
        suffixes = np.insert(
            self.suffixes, insert_positions, other.suffixes + len(self.text)
        )
        return SuffixArray(
            np.concatenate([self.text, other.text]), suffixes, self.depth
        )
