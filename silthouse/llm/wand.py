"""Block-max WAND (Ding and Suel, 2011) over one shard of an inverted index.

A document is a *pivot* if its upper bound from the query's posting list maxima exceeds the top-k
score threshold. A pivot is scored only if its block-max upper bound also exceeds the threshold,
which rises as better documents are found. Document-at-a-time cursors are too slow in Python, so
each check is vectorized over the whole shard: short lists are scanned in full, while long lists,
which hold most postings, are only probed for candidate documents.
"""

from dataclasses import dataclass

import numpy as np

from silthouse.llm.texts import sizes_to_offsets, concat_ranges

BLOCK_DOCS = 8
# A posting list is long if it contains at least 1 / LONG_LIST_RATIO of the shard's documents.
LONG_LIST_RATIO = 12
# Scores are rounded so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 6

_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS
_FIRST_ROUND_DOCS = 128


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring: ``k1`` controls term frequency saturation and ``b`` length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


class TopK:
    """A query's current top-k documents, ordered by descending score, then ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.doc_ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.floor = 0.0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        if not (above_threshold := scores > self.floor).any():
            return
        doc_ids = np.concatenate([self.doc_ids, doc_ids[above_threshold]])
        scores = np.concatenate(
            [self.scores, scores[above_threshold].round(SCORE_DECIMALS)]
        )
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.floor = max(self.scores[-1] - _SCORE_TOLERANCE, 0.0)


class PostingLists:
    """A searchable shard. List ``t`` spans the next ``sizes[t]`` of ``docs`` and ``impacts``."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self.doc_ids = doc_ids
        self.sizes = sizes
        self.starts = sizes_to_offsets(sizes)
        self.docs, self.impacts = docs, impacts
        long_terms = np.flatnonzero(
            sizes >= max(len(doc_ids) / LONG_LIST_RATIO, BLOCK_DOCS)
        )
        self.long_row = np.full(len(sizes), -1)
        self.long_row[long_terms] = np.arange(len(long_terms))
        # Store long lists as dense rows indexed by document for constant-time lookups.
        num_blocks = -(-len(doc_ids) // BLOCK_DOCS)
        postings = concat_ranges(self.starts[long_terms], sizes[long_terms])
        self.long_impacts = np.zeros((len(long_terms), num_blocks * BLOCK_DOCS))
        rows = np.repeat(np.arange(len(long_terms)), sizes[long_terms])
        self.long_impacts[rows, docs[postings]] = impacts[postings]
        self.block_max = self.long_impacts.reshape(
            len(long_terms), num_blocks, BLOCK_DOCS
        ).max(axis=2)
        self.list_max = self.block_max.max(axis=1, initial=0)

    def search(self, terms: np.ndarray, weights: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with this shard's candidates and return the number scored."""
        rows = self.long_row[terms]
        is_long = rows >= 0
        partial_scores = self._short_scores(terms[~is_long], weights[~is_long])
        rows, weights = rows[is_long], weights[is_long]
        pivots = np.flatnonzero(
            partial_scores > top_k.floor - weights @ self.list_max[rows]
        )
        if not len(pivots):
            return 0
        upper_bounds = (
            partial_scores[pivots]
            + (weights @ self.block_max[rows])[pivots // BLOCK_DOCS]
        )
        num_scored = 0
        while len(candidates := np.flatnonzero(upper_bounds > top_k.floor)):
            # Score the highest-bound pivots first to raise the threshold and prune the rest.
            if len(candidates) > (batch_size := max(_FIRST_ROUND_DOCS, 3 * num_scored)):
                candidates = candidates[
                    np.argpartition(-upper_bounds[candidates], batch_size)[:batch_size]
                ]
            docs, upper_bounds[candidates] = pivots[candidates], 0
            flat_indices = rows[:, None] * self.long_impacts.shape[1] + docs
            top_k.offer(
                self.doc_ids[docs],
                partial_scores[docs] + weights @ self.long_impacts.take(flat_indices),
            )
            num_scored += len(docs)
        return num_scored

    def _short_scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.sizes[terms]
        postings = concat_ranges(self.starts[terms], sizes)
        weighted_impacts = self.impacts[postings] * np.repeat(weights, sizes)
        return np.bincount(self.docs[postings], weighted_impacts, len(self.doc_ids))
