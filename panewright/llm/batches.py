"""Array helpers for processing Arrow batches in Python tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch. Text i is `codes[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit word hash for each entry in `codes`."""
        encoded = self.distinct.cast(pa.binary()).to_pylist()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)[
            self.codes
        ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most `limit`. An oversized item gets its own slice."""
    cum_costs, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        end = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(
    batches: Iterator[pa.Array], chunk_size_mb: int = 1
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about `chunk_size_mb`, replacing nulls with empty strings."""
    for texts in batches:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for chunk in iter_slices_by_cost(sizes, chunk_size_mb * 2**20):
            yield texts[chunk].fill_null("")
        # Workers are reused across tasks and would otherwise retain this memory in later stages.
        pa.default_memory_pool().release_unused()


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)
