"""A BM25 inverted index that uses block-max WAND to find all items above a score threshold.

Follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). The search
is vectorized across all queries in a batch, so each step takes only a few NumPy operations.
"""

import numpy as np

from callmetry.llm import vectors

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

# Impacts are rounded up to integers and scaled so that this is the threshold for every item.
_NEEDED = 2**20


class BM25Index:
    """An inverted index of items, queried with sets of terms.

    An item's score is its BM25 for the query divided by its BM25 for its own words. Its
    lowest-weighted terms, totalling at most half the threshold, are pruned from the postings and
    assumed to match during candidate generation. This removes the long posting lists of stop
    words without causing false negatives.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
        block_size: int = 8,
    ) -> None:
        """Build the index from concatenated word hashes and per-item word counts (``lengths``)."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._n_items = len(lengths)
        self._vocabulary = vectors.sorted_distinct(words)
        self._n_terms = max(1, len(self._vocabulary))

        pairs = vectors.lengths_to_indices(lengths)[0] * self._n_terms + self.terms_of(
            words
        )
        pairs, term_freqs = np.unique(pairs, return_counts=True)
        items, self._item_terms = np.divmod(pairs, self._n_terms)
        self._item_offsets = np.searchsorted(items, np.arange(self._n_items + 1))
        doc_freqs = np.bincount(self._item_terms)[self._item_terms]
        idf = np.log1p((self._n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = lengths[items] * self._n_items / max(1, len(words))
        weights = (
            idf * term_freqs / (term_freqs + _K1 * (1 - _B + _B * relative_length))
        )
        self._shares = weights / np.bincount(items, weights)[items]
        self._build_postings(items, block_size)

    def terms_of(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is out of vocabulary."""
        if not len(self._vocabulary):
            return np.full(len(words), -1)
        terms = np.minimum(np.searchsorted(self._vocabulary, words), self._n_terms - 1)
        return np.where(self._vocabulary[terms] == words, terms, -1)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given (query, term) pairs, return every (query, item, score) that meets the threshold."""
        query_keys = vectors.sorted_distinct(queries * self._n_terms + terms)
        queries, terms = np.divmod(query_keys, self._n_terms)
        has_postings = self._term_max[terms] > 0
        queries, items = self._candidates(queries[has_postings], terms[has_postings])

        starts = self._item_offsets[items]
        ends = self._item_offsets[items + 1]
        candidate_idx = vectors.lengths_to_indices(ends - starts)[0]
        entries = vectors.expand_ranges(starts, ends)
        probe_keys = queries[candidate_idx] * self._n_terms + self._item_terms[entries]
        in_query = (
            query_keys[
                np.minimum(np.searchsorted(query_keys, probe_keys), len(query_keys) - 1)
            ]
            == probe_keys
        )
        scores = np.bincount(
            candidate_idx, self._shares[entries] * in_query, len(items)
        ).round(9)
        is_hit = scores >= self._threshold
        return queries[is_hit], items[is_hit], scores[is_hit]

    def _build_postings(self, items: np.ndarray, block_size: int) -> None:
        weight_order = np.lexsort((self._shares, items))
        prefix_sums = np.append(0, np.cumsum(self._shares[weight_order]))
        cumulative_weights = prefix_sums[1:] - prefix_sums[self._item_offsets[items]]
        is_pruned = np.empty(len(items), bool)
        is_pruned[weight_order] = cumulative_weights <= self._threshold / 2
        residual_threshold = (
            self._threshold - np.bincount(items, self._shares * is_pruned)[items]
        )
        impacts = (self._shares / residual_threshold * _NEEDED).astype(np.int64)[
            ~is_pruned
        ] + 1

        # End each posting list with a sentinel past the last item to mark an exhausted cursor.
        all_terms = np.arange(self._n_terms)
        keys = np.append(
            self._key(self._item_terms, items)[~is_pruned],
            self._key(all_terms, self._n_items),
        )
        order = np.argsort(keys)
        self._keys, self._impacts = (
            keys[order],
            np.append(impacts, 0 * all_terms)[order],
        )
        posting_terms, self._items = np.divmod(self._keys, self._n_items + 1)
        list_offsets = vectors.run_offsets(posting_terms)
        self._first_item = self._items[list_offsets[:-1]]
        self._term_max = np.maximum.reduceat(self._impacts, list_offsets[:-1])

        block_starts = np.flatnonzero(
            vectors.lengths_to_indices(np.diff(list_offsets))[1] % block_size == 0
        )
        block_last_idx = np.append(block_starts[1:], len(keys)) - 1
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_keys, self._block_last_item = (
            self._keys[block_last_idx],
            self._items[block_last_idx],
        )

    def _candidates(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate (query, item) pairs by advancing one postings cursor per query term."""
        candidates = [np.empty((2, 0), np.int64)]
        cursor_items = self._first_item[terms]
        while len(cursor_items):
            order = np.argsort(self._key(queries, cursor_items))
            terms = terms[order]
            cursor_items = cursor_items[order]
            pivots = self._pivots(queries, terms, cursor_items)
            active = pivots < self._n_items
            queries = queries[active]
            terms = terms[active]
            cursor_items = cursor_items[active]
            pivots = pivots[active]

            # For each query, find the cursors at or before the pivot and the next cursor's item.
            prefix = np.flatnonzero(cursor_items <= pivots)
            query_offsets = vectors.run_offsets(queries[prefix])
            starts = prefix[query_offsets[:-1]]
            ends = prefix[query_offsets[1:] - 1] + 1
            has_next = np.append(queries, -1)[ends] == queries[starts]
            next_item = np.where(
                has_next, np.append(cursor_items, 0)[ends], self._n_items
            )

            is_hit, targets = self._evaluate(
                terms[prefix], pivots[prefix], query_offsets, next_item
            )
            candidates.append(np.stack([queries[starts], pivots[starts]])[:, is_hit])
            seek_keys = self._key(
                terms[prefix], np.repeat(targets, np.diff(query_offsets))
            )
            cursor_items[prefix] = self._items[np.searchsorted(self._keys, seek_keys)]
            active = cursor_items < self._n_items
            queries = queries[active]
            terms = terms[active]
            cursor_items = cursor_items[active]
        return tuple(np.concatenate(candidates, axis=1))

    def _pivots(
        self, queries: np.ndarray, terms: np.ndarray, cursor_items: np.ndarray
    ) -> np.ndarray:
        """Return the query's pivot item for each sorted cursor.

        The pivot is the first item at which the cumulative upper bound reaches the threshold.
        """
        query_offsets = vectors.run_offsets(queries)
        bounds = vectors.lengths_to_offsets(self._term_max[terms])
        pivot_idx = np.searchsorted(bounds, bounds[query_offsets[:-1]] + _NEEDED) - 1
        pivots = np.where(
            pivot_idx < query_offsets[1:],
            np.append(cursor_items, 0)[pivot_idx],
            self._n_items,
        )
        return np.repeat(pivots, np.diff(query_offsets))

    def _evaluate(
        self,
        terms: np.ndarray,
        pivots: np.ndarray,
        query_offsets: np.ndarray,
        next_item: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each query, whether its pivot is a hit and the next candidate item.

        Postings are read only if the sum of their block maxima reaches the threshold. Otherwise
        the query skips to the nearest block boundary or to ``next_item``, whichever comes first.
        """
        keys = self._key(terms, pivots)
        blocks = np.searchsorted(self._block_keys, keys)
        may_match = vectors.list_sums(self._block_max[blocks], query_offsets) >= _NEEDED
        read_mask = np.repeat(may_match, np.diff(query_offsets))
        postings = np.searchsorted(self._keys, keys[read_mask])
        impacts = np.zeros(len(keys), np.int64)
        impacts[read_mask] = self._impacts[postings] * (
            self._keys[postings] == keys[read_mask]
        )
        block_end = (
            np.minimum.reduceat(self._block_last_item[blocks], query_offsets[:-1]) + 1
        )
        targets = np.where(
            may_match, pivots[query_offsets[:-1]] + 1, np.minimum(block_end, next_item)
        )
        return vectors.list_sums(impacts, query_offsets) >= _NEEDED, targets

    def _key(self, major: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return major * (self._n_items + 1) + items
