"""Executor-side near-duplicate detection: MinHash signatures, posting list merges, verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panewright.llm.batches import (
    lengths_to_offsets,
    iter_slices_by_cost,
    concat_ranges,
    split_words,
    iter_text_chunks,
)

SIGNATURE_SCHEMA = "n_shingles long, digest binary, signature array<int>, sketch binary"
PROBE_SCHEMA = "doc_id long, cell long, collisions long"
LINK_SCHEMA = "one long, other long"

_SHINGLES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings: the Jaccard threshold for near duplicates and the signature accuracy.

    The false negative rate is at most `miss_rate` for a pair at exactly `similarity`, and much
    lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity above 0, up to 1"
            )
        if self.coordinates < 64 or self.coordinates % 64:
            raise ValueError("coordinates must be a positive multiple of 64")

    @property
    def min_collisions(self) -> int:
        """The minimum number of coordinates in which two signatures must agree to match."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def sign(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Compute each text's shingle count, shingle set digest, signature and sketch.

        The sketch holds two bits of each coordinate. Sketches agree wherever signatures do.
        """
        odd_hashes = [
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        ]
        multipliers = np.array(odd_hashes, np.uint32)[:, None]
        for texts in iter_text_chunks(batches):
            shingle_sets = self._hashed_sets(texts)
            signatures = np.array(
                [_compute_signature(shingles, multipliers) for shingles in shingle_sets]
            )
            sketches = np.packbits(
                np.hstack([signatures & 1, signatures & 2]) > 0, axis=1
            )
            offsets = (
                np.arange(len(shingle_sets) + 1, dtype=np.int32) * self.coordinates
            )
            fields = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
                "sketch": pa.array(map(bytes, sketches), pa.binary()),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def merge_lists(
        self, batches: Iterator[pa.RecordBatch], best_only: bool
    ) -> Iterator[pa.RecordBatch]:
        """Find the cells in which each posting list entry matches another group.

        Entries must be sorted by `term` and `tile`, with target rows (`hosts`) first and ordered by
        size. Only one tile's targets are buffered between batches.
        """
        buffered = []
        for batch in batches:
            entries = pa.concat_batches([*buffered, batch])
            tiles = _tile_numbers(entries)
            is_deferred = (tiles == tiles[-1]) & _column_to_numpy(entries, "hosts")
            buffered = [entries.filter(is_deferred)]
            yield from self._probe(
                entries, _column_to_numpy(entries, "probes") & ~is_deferred, best_only
            )
        for entries in buffered:
            yield from self._probe(
                entries, _column_to_numpy(entries, "probes"), best_only
            )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each probe's group to the groups of its cell's targets by exact Jaccard similarity.

        Rows must be sorted by cell, with target rows (`hosts`) first.
        """
        for edges in batched(self._confirmed(batches), _PAIRS_PER_BATCH):
            yield pa.record_batch(list(np.array(edges, np.int64).T), ["one", "other"])

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct n-grams of `shingle_words` words; a shorter text is one shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        # Short texts are padded with zeros to the length of one shingle.
        padded_lengths = np.maximum(lengths, self.shingle_words)
        starts = lengths_to_offsets(padded_lengths)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = (hashes ^ padded[shift : shift + len(hashes)]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        counts = np.where(lengths > 0, padded_lengths - self.shingle_words + 1, 0)
        return [
            _distinct(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def _probe(
        self, entries: pa.RecordBatch, probe_mask: np.ndarray, best_only: bool
    ) -> Iterator[pa.RecordBatch]:
        """Count collisions between the entries in `probe_mask` and the targets in their tiles."""
        probes = np.flatnonzero(probe_mask)
        targets = np.flatnonzero(_column_to_numpy(entries, "hosts"))
        if not len(probes) or not len(targets):
            return
        columns = ("doc_id", "group", "cell", "weight", "n_shingles", "probes")
        ids, groups, cells, weights, sizes, is_probe = (
            _column_to_numpy(entries, name) for name in columns
        )
        sketches = np.frombuffer(
            b"".join(_column_to_numpy(entries, "sketch")), np.uint64
        )
        sketches = sketches.reshape(len(entries), 2, -1)
        threshold = self.min_collisions

        # Length filter: binary search skips targets whose sets are too small or too large to match.
        tiles = _tile_numbers(entries) << 40
        target_keys = (tiles + sizes)[targets]
        min_keys = tiles + np.floor(sizes * self.similarity).astype(np.int64)
        max_keys = tiles + np.ceil(sizes / self.similarity).astype(np.int64)
        starts = np.searchsorted(target_keys, min_keys[probes], "left")
        counts = np.searchsorted(target_keys, max_keys[probes], "right") - starts

        for chunk in iter_slices_by_cost(counts, _PAIRS_PER_BATCH):
            probe = np.repeat(probes[chunk], counts[chunk])
            target = targets[concat_ranges(starts[chunk], counts[chunk])]
            # If both entries are probes, only the one in the lower-weight group probes the other.
            weight_diff = weights[target] - weights[probe]
            should_probe = (
                (weight_diff > 0)
                | ((weight_diff == 0) & (groups[target] < groups[probe]))
                | ~is_probe[target]
            )
            probe = probe[should_probe]
            target = target[should_probe]
            diff_bits = sketches[probe] ^ sketches[target]
            mismatches = np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(
                1, np.int64
            )
            matches = np.flatnonzero(self.coordinates - mismatches >= threshold)
            matches = matches[np.argsort(mismatches[matches], kind="stable")]
            probe, target = probe[matches], target[matches]
            output_cols = [
                ids[probe],
                cells[target],
                self.coordinates - mismatches[matches],
            ]
            best_idx = _first_index_per_key(
                output_cols[:1] if best_only else output_cols[:2]
            )
            yield pa.record_batch(
                [col[best_idx] for col in output_cols], ["doc_id", "cell", "collisions"]
            )

    def _confirmed(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int]]:
        threshold = self.min_collisions
        numerator, denominator = Fraction(str(self.similarity)).as_integer_ratio()

        def is_similar(left: set[bytes], right: set[bytes]) -> bool:
            overlap = len(left & right)
            return denominator * overlap >= numerator * (
                len(left) + len(right) - overlap
            )

        for _, rows in groupby(_iter_cell_rows(batches), itemgetter(0)):
            targets = []
            signatures = []
            cached_shingles = cache(self.shingles)
            for _, is_target, group, text, signature in rows:
                if is_target:
                    targets.append((group, text))
                    signatures.append(signature)
                    continue
                signatures = np.asarray(signatures)
                collisions = (signatures == signature).sum(1)
                candidates = np.argsort(-collisions)[
                    : np.count_nonzero(collisions >= threshold)
                ]
                probe_shingles = self.shingles(text)
                linked_groups = {group}
                for target_group, target_text in map(targets.__getitem__, candidates):
                    if target_group not in linked_groups and is_similar(
                        probe_shingles, cached_shingles(target_text)
                    ):
                        linked_groups.add(target_group)
                        yield group, target_group


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each permutation of the low 32 bits, return the high 32 bits of the minimizing hash."""
    min_values = np.full(len(multipliers), 2**32)
    min_shingles = np.zeros(len(multipliers), np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        chunk = shingles[start : start + _SHINGLES_PER_BATCH]
        candidates = chunk[(multipliers * chunk.astype(np.uint32)).argmin(1)]
        permuted = multipliers[:, 0] * candidates.astype(np.uint32)
        min_shingles = np.where(permuted < min_values, candidates, min_shingles)
        min_values = np.minimum(permuted, min_values)
    return (min_shingles >> np.uint64(32)).astype(np.int32)


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _changes(keys: list[np.ndarray]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any of `keys`."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return changed


def _tile_numbers(entries: pa.RecordBatch) -> np.ndarray:
    return np.cumsum(
        _changes([_column_to_numpy(entries, "term"), _column_to_numpy(entries, "tile")])
    )


def _first_index_per_key(keys: list[np.ndarray]) -> np.ndarray:
    order = np.lexsort(keys)
    return order[_changes([key[order] for key in keys])]


def _iter_cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
        texts = (text.as_py() for text in batch["text"].cast(pa.binary()))
        keys = (batch[name].to_pylist() for name in ("cell", "hosts", "group"))
        yield from zip(*keys, texts, signatures)
