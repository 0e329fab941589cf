"""Cut a batch of texts into hashed words and lines inside a task, without a loop over words."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callmetry.llm import vectors

NEWLINE = ord("\n")

# The masks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_MASKS = np.array([2 ** (8 * kept) - 1 for kept in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE_BYTES = ~byte_class(b" \t\n\v\f\r")


@dataclass(frozen=True)
class TextRanges:
    """Ordered ranges ``[start, end)``; text ``i`` has those from ``offsets[i]`` to the next."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text of each piece."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def windows(self, size: int) -> np.ndarray:
        """The first piece of every run of ``size`` pieces that lies within one text."""
        firsts = self.offsets[:-1]
        return vectors.expand_ranges(
            firsts, np.maximum(firsts, self.offsets[1:] - size + 1)
        )


class TextBuffer:
    """The UTF-8 bytes of some texts in one array, each followed by a newline; null is empty."""

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        """With ``lower``, the letters A to Z are put in lower case."""
        ended = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = (pc.ascii_lower(ended) if lower else ended).buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.data = np.frombuffer(data or b"", np.uint8, self.offsets[-1])

    def words(self, word_bytes: np.ndarray = NON_WHITESPACE_BYTES) -> TextRanges:
        """The longest runs of ``word_bytes``, a :func:`byte_class` without the newline."""
        edges = np.flatnonzero(np.diff(self.among(word_bytes), prepend=False))
        return self._pieces(edges[0::2].copy(), edges[1::2].copy())

    def lines(self) -> TextRanges:
        """The lines without their newline, empty ones included."""
        ends = np.flatnonzero(self.data == NEWLINE)
        return self._pieces(np.append(0, ends + 1)[:-1], ends)

    def among(self, members: np.ndarray) -> np.ndarray:
        """Which bytes belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(members.tobytes()), bool)

    def characters(self, pieces: TextRanges) -> np.ndarray:
        """The number of code points in each piece."""
        return vectors.range_sums(self.data & 0xC0 != 0x80, pieces.starts, pieces.ends)

    def hashes(self, pieces: TextRanges) -> np.ndarray:
        """A 64-bit hash of all the bytes of each piece, taken eight at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight_bytes_at = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = pieces.ends - pieces.starts
        parts = (lengths + 7) >> 3
        piece, step = vectors.lengths_to_indices(parts)
        at = pieces.starts[piece] + 8 * step
        values = (
            eight_bytes_at[at] & _BYTE_MASKS[np.minimum(pieces.ends[piece] - at, 8)]
        )
        placed = vectors.splitmix64(vectors.splitmix64(values) + step.view(np.uint64))
        totals = vectors.list_sums(placed, vectors.lengths_to_offsets(parts))
        return vectors.splitmix64(totals + lengths.view(np.uint64))

    def _pieces(self, starts: np.ndarray, ends: np.ndarray) -> TextRanges:
        return TextRanges(starts, ends, np.searchsorted(starts, self.offsets))
