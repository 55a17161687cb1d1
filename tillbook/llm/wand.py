"""Exact top-k retrieval over one shard's posting lists using block-max WAND.

Follows Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011), with
blocks aligned to the same document ranges in every list. This lets a query's weighted AND be
vectorized across all blocks instead of advancing cursors one pivot at a time.
"""

from dataclasses import dataclass, field

import numpy as np

from tillbook.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 8

_INITIAL_PIVOTS = 16


@dataclass
class TopK:
    """Running top-k documents, ordered by score descending, then id ascending."""

    k: int
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def threshold(self) -> int:
        """Minimum score to enter the top k. Inclusive, because a document may win a tie on id."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = scores >= self.threshold
        if is_candidate.any():
            doc_ids = np.append(self.doc_ids, doc_ids[is_candidate])
            scores = np.append(self.scores, scores[is_candidate])
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class BlockMaxIndex:
    """Posting lists with integer impacts, so scores do not depend on summation order.

    The lists are concatenated in ``docs`` (indices into ``doc_ids``) and ``impacts``. Lists with
    more postings than there are blocks are stored densely, with a maximum per block. Sparse lists
    rarely have two postings in a block, so each posting serves as its own upper bound.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self._doc_ids = np.pad(doc_ids, (0, -len(doc_ids) % BLOCK_SIZE)).reshape(
            -1, BLOCK_SIZE
        )
        self._starts = lengths_to_offsets(sizes)[:-1]
        self._sizes = sizes
        self._docs, self._impacts = docs, impacts
        self._list_max = np.maximum.reduceat(impacts, self._starts)

        dense_lists = np.flatnonzero(sizes > len(self._doc_ids))
        self._row = np.full(len(sizes), -1)
        self._row[dense_lists] = np.arange(len(dense_lists))
        dense_impacts = np.zeros((len(dense_lists), self._doc_ids.size), impacts.dtype)
        for row, start, size in zip(
            dense_impacts, self._starts[dense_lists], sizes[dense_lists]
        ):
            row[docs[start : start + size]] = impacts[start : start + size]
        self._blocks = dense_impacts.reshape(-1, BLOCK_SIZE)
        self._block_max = self._blocks.max(axis=1).reshape(
            len(dense_lists), len(self._doc_ids)
        )

    def search(self, list_ids: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` from the given posting lists and return the number of blocks scored."""
        if self._list_max[list_ids].sum() < top_k.threshold:
            return 0
        rows = self._row[list_ids]
        sparse_lists = list_ids[rows < 0]
        rows = rows[rows >= 0]
        postings = concat_ranges(self._starts[sparse_lists], self._sizes[sparse_lists])
        sparse_scores = np.bincount(
            self._docs.take(postings), self._impacts.take(postings), self._doc_ids.size
        )
        sparse_scores = sparse_scores.astype(np.int64).reshape(-1, BLOCK_SIZE)
        upper_bounds = sparse_scores.max(axis=1) + self._block_max[rows].sum(
            axis=0, dtype=np.int64
        )

        # A pivot is a block whose upper bound meets the threshold. Scoring the highest bounds first
        # raises the threshold fastest, and blocks that fall below it are pruned without being read.
        pivots = np.argsort(-upper_bounds)
        batch_size = _INITIAL_PIVOTS
        num_scored = 0
        while len(pivots := pivots[upper_bounds[pivots] >= top_k.threshold]):
            batch = np.sort(pivots[:batch_size])
            pivots = pivots[batch_size:]
            impacts = self._blocks.take(
                rows[:, None] * len(upper_bounds) + batch, axis=0
            )
            top_k.offer(
                self._doc_ids[batch],
                sparse_scores[batch] + impacts.sum(axis=0, dtype=np.int64),
            )
            batch_size = min(4 * batch_size, 256)
            num_scored = num_scored + len(batch)
        return num_scored
