"""A sequence of token ids as a wavelet matrix: a plane of bits for every bit of an id.

The first plane holds each id's highest bit. For the next one the ids are reordered, those with a 0 before
those with a 1, and so on, so equal ids end up side by side. Counting the ones before a place in each plane
is enough to read any id, to count an id's occurrences in any stretch, and to find each of them, without
unpacking the sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class _Plane:
    """Bits with a count of the ones before every 64th of them."""

    def __init__(self, packed: bytes, size: int):
        self.words = np.frombuffer(packed, "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = size - int(self.before[-1])

    def bits(self, size: int) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=size, bitorder="little").view(bool)

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word, low = places >> 6, (places & 63).astype(np.uint64)
        inside = np.concatenate([self.words, [np.uint64(0)]])[word] & ((np.uint64(1) << low) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def find(self, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Where the bits of that value with these numbers, from 0, stand."""
        before = self.before if bit else 64 * np.arange(len(self.before)) - self.before
        word = np.searchsorted(before, numbers, "right") - 1
        inside = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return 64 * word + (np.cumsum(inside, axis=1) > (numbers - before[word])[:, None]).argmax(axis=1)


class WaveletMatrix:
    """Opened from what ``encode`` packed. Places count from 0."""

    def __init__(self, planes: list[bytes], size: int):
        self.size = size
        self.planes = [_Plane(p, size) for p in planes]

    @staticmethod
    def encode(ids: np.ndarray, width: int) -> list[bytes]:
        """The planes of ids below ``2 ** width``."""
        planes = []
        ids = ids.astype(np.min_scalar_type((1 << width) - 1))  # narrow ids move faster
        for shift in reversed(range(width)):
            packed = np.packbits((ids & ids.dtype.type(1 << shift)).astype(bool), bitorder="little").tobytes()
            planes.append(packed + bytes(-len(packed) % 8))
            ones, rows = pa.BooleanArray.from_buffers(pa.bool_(), len(ids), [None, pa.py_buffer(packed)]), pa.array(ids)
            ids = np.concatenate([rows.filter(pc.invert(ones)).to_numpy(), rows.filter(ones).to_numpy()])
        return planes

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = plane.bits(self.size)
            earlier = np.empty_like(ids)
            earlier[~ones] = ids[: plane.zeros]
            earlier[ones] = ids[plane.zeros :] | np.uint32(1 << shift)
            ids = earlier
        return ids

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        ids = np.zeros(len(places), np.uint32)
        for plane in self.planes:
            one, ones = plane.at(places), plane.ones_before(places)
            ids = ids << 1 | one
            places = np.where(one, plane.zeros + ones, places - ones)
        return ids

    def _sorted_places(self, token: int, places: np.ndarray) -> np.ndarray:
        """Where in the last order the token's occurrences from these places on begin."""
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.ones_before(places)
            places = plane.zeros + ones if token >> shift & 1 else places - ones
        return places

    def count_before(self, token: int, places: np.ndarray) -> np.ndarray:
        """How often a token occurs before each place."""
        if token >> len(self.planes):
            return np.zeros(len(places), np.int64)
        start, *ends = self._sorted_places(token, np.concatenate([[0], places]))
        return np.array(ends, np.int64) - start

    def find(self, token: int) -> np.ndarray:
        """Every place of a token, in order."""
        if token >> len(self.planes) or not self.size:
            return np.zeros(0, np.int64)
        places = np.arange(*self._sorted_places(token, np.array([0, self.size])))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            places = plane.find(bit, places - plane.zeros if bit else places)
        return places
