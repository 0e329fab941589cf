"""Word shingle sets for documents, with MinHash sketches and exact Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from callmetry.llm import vectors
from callmetry.llm.texts import TextBuffer

SKETCH_SIZE = 128

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = vectors.splitmix64(np.arange(SKETCH_SIZE)).astype(
    np.uint32
) | np.uint32(1)

# Maximum number of cells of the set-by-shingle incidence matrix to allocate at a time.
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes for a batch of texts; set ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each full text, after lowercasing ASCII letters.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        lowercased = TextBuffer(texts, lower=True)
        words = lowercased.words()
        word_counts = words.counts()
        sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        offsets = vectors.lengths_to_offsets(sizes)
        starts = vectors.expand_ranges(words.offsets[:-1], words.offsets[:-1] + sizes)
        ends = starts + np.repeat(np.minimum(word_counts, shingle_words), sizes)
        hashes = vectors.RollingHash(lowercased.hashes(words)).of(starts, ends)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = vectors.is_run_start(hashes)
        is_first[offsets[:-1][sizes > 0]] = True
        return cls(
            hashes[is_first],
            vectors.lengths_to_offsets(vectors.list_sums(is_first, offsets)),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def between(self, start: int, end: int) -> "ShingleSets":
        """Return the sets in the index range ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def sketches(self) -> np.ndarray:
        """Return one row of 16-bit MinHash values per set.

        The fraction of matching values in two rows estimates the Jaccard similarity of their sets.
        """
        non_empty = self.sizes() > 0
        starts = self.offsets[:-1][non_empty]
        values = self.hashes.astype(np.uint32)
        min_hashes = np.zeros((SKETCH_SIZE, len(non_empty)), np.uint32)
        for row, permutation in zip(min_hashes, _PERMUTATIONS, strict=True):
            row[non_empty] = np.minimum.reduceat(values * permutation, starts)
        return np.ascontiguousarray((min_hashes ^ min_hashes >> 16).astype(np.uint16).T)

    def similar_pairs(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of non-empty sets with exact Jaccard similarity >= ``threshold``."""
        sizes = self.sizes()
        order = np.argsort(self.hashes)
        is_first = vectors.is_run_start(self.hashes[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1

        intersection_sizes = np.zeros((len(sizes), len(sizes)))
        block_width = _MAX_MATRIX_CELLS // len(sizes)
        for start, end in pairwise(vectors.run_offsets(columns // block_width)):
            block_columns = columns[start:end] - columns[start]
            incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
            incidence[rows[start:end], block_columns] = 1
            intersection_sizes += incidence @ incidence.T
        union_sizes = np.maximum(sizes[:, None] + sizes - intersection_sizes, 1)
        return np.nonzero(np.tril(intersection_sizes / union_sizes >= threshold, -1))


def sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert a binary column of sketches to a matrix with one row per sketch."""
    packed = sketches.cast(pa.binary(2 * SKETCH_SIZE))
    raw_bytes = np.frombuffer(packed.buffers()[1], np.uint8)[
        2 * SKETCH_SIZE * packed.offset :
    ]
    return (
        raw_bytes[: 2 * SKETCH_SIZE * len(packed)]
        .view(np.uint16)
        .reshape(-1, SKETCH_SIZE)
    )
