"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array, each with the rank of the pair it starts.
Each iteration merges the lowest-ranked pair in every word, then looks up only the new pairs by
binary search in the sorted pair keys. A word is removed from the array once no merges apply to it.
"""

from typing import NamedTuple, Self

import numpy as np

from panewright.llm.batches import lengths_to_offsets, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """BPE lookup table: sorted pair `keys`, their `ranks`, and the `merged` symbol for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Self:
        """Build a table from (left, right, merged) ids, given in rank order."""
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(merges), dtype=np.int32)
        creation_rank = np.full(np.max(merges, initial=0).astype(int) + 1, -1)
        creation_rank[merged] = ranks
        # Merging all occurrences of a pair at once matches sequential BPE only with this ordering.
        if np.any(np.maximum(creation_rank[left], creation_rank[right]) >= ranks):
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        keys = np.append(_pack_pair_keys(left, right), np.iinfo(np.int64).max)
        order = np.argsort(keys)
        return cls(
            keys[order], np.append(ranks, np.int32(_NO_MERGE))[order], merged.copy()
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to non-empty words of the given `lengths`; return tokens and per-word counts."""
        output_starts = lengths_to_offsets(lengths)[:-1]
        counts = np.zeros_like(lengths)
        tokens = np.empty_like(symbols)
        word_ids = np.arange(len(lengths))
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        while len(word_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            drop_mask = np.repeat(done, lengths)
            tokens[concat_ranges(output_starts[word_ids[done]], lengths[done])] = (
                symbols[drop_mask]
            )
            counts[word_ids[done]] = lengths[done]

            is_min_rank = (ranks == np.repeat(min_ranks, lengths)) & ~drop_mask
            merge_idx = _drop_overlapping_pairs(np.flatnonzero(is_min_rank))
            merged = self.merged[ranks[merge_idx]]
            drop_mask[merge_idx + 1] = True
            new_idx = lengths_to_offsets(~drop_mask)
            symbols = symbols[~drop_mask]
            ranks = ranks[~drop_mask]
            merge_idx = new_idx[merge_idx]
            word_ids = word_ids[~done]
            lengths = np.diff(new_idx[offsets])[~done]
            symbols[merge_idx] = merged
            changed_idx = np.concatenate([merge_idx, merge_idx[merge_idx > 0] - 1])
            ranks[changed_idx] = self._ranks_at(symbols, changed_idx)
        return tokens[concat_ranges(output_starts, counts)], counts

    def _ranks_at(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(symbols[indices], symbols.take(indices + 1, mode="clip"))
        key_idx = np.searchsorted(self.keys, keys)
        return np.where(self.keys[key_idx] == keys, self.ranks[key_idx], _NO_MERGE)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in "aaaa"), starting with the first."""
    run_starts = np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    return indices[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]
