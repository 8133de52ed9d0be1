"""Vectorized tokenization and word hashing for a batch of texts, without creating a Python object per word.

Words are delimited by ASCII whitespace. Words and n-grams are compared by 64-bit hashes, so a collision occurs
about once in 2^64 comparisons.
"""

import numpy as np
import pyarrow as pa

from orderloom.llm import ragged

LINE_FEED = ord("\n")

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash each 64-bit value with its salt using SplitMix64."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * np.uint64(_HASH_BASE)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def load_block(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[offset] & _LOW_BYTE_MASKS[np.minimum(end - offset, 8)]

    lengths = ends - starts
    hashes = splitmix64(load_block(starts, ends), ~lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_idx = ragged.concat_ranges(1, n_extra_blocks)
    block_hashes = splitmix64(
        load_block(starts[span_idx] + 8 * block_idx, ends[span_idx]), block_idx
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, ragged.lengths_to_bounds(n_extra_blocks)[:-1]
    )
    return hashes


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    if not len(duplicates):
        return np.zeros(len(keys), bool)
    return duplicates.take(np.searchsorted(duplicates, keys), mode="clip") == keys


class RollingHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


class Words:
    """A batch of texts tokenized into words. A null text has no words.

    `data` holds the UTF-8 bytes of all texts, each followed by a line feed, and `text_bounds` holds their offsets.
    Words are indexed across the whole batch: `starts` and `ends` are their byte offsets in `data`, and `bounds`
    gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array, *, fold_case: bool = False):
        data, bounds = ragged.from_binary(texts, np.uint8)
        self.data = np.insert(data, bounds[1:], LINE_FEED)
        self.text_bounds = bounds + np.arange(len(bounds))
        if fold_case:
            self.data |= (self.data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
        self.is_space = (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)
        transitions = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = transitions[::2]
        self.ends = transitions[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every n-gram of `width` words within a text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return ragged.concat_ranges(
            self.bounds[:-1], ngram_counts
        ), ragged.parent_indices(ragged.lengths_to_bounds(ngram_counts))
