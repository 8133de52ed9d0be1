"""Test the array helpers used by the text operators."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import ragged
from orderloom.llm.batches import split_batches_by_size
from orderloom.llm.counting import tally
from orderloom.llm.words import RollingHasher, Words, is_duplicated
from tests.llm.corpus import ascii_lower, split_words

texts = st.lists(
    st.none() | st.text("aAbZz@[é\0\xa0 \t\n\x0b\r\x0e", max_size=40),
    min_size=1,
    max_size=6,
)


@given(texts, st.booleans())
def test_word_splitting_matches_reference_and_hashes_are_consistent(batch, fold_case):
    words = Words(
        pa.array(["sliced off", *batch], pa.string())[1:], fold_case=fold_case
    )
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    expected = [split_words(ascii_lower(text) if fold_case else text) for text in batch]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes(), strict=True)))
    )


@given(st.lists(st.sampled_from("ab"), min_size=1, max_size=24))
def test_rolling_hashes_match_iff_ngrams_are_equal(letters):
    spans = [
        (start, length)
        for start in range(len(letters))
        for length in range(1, len(letters) - start + 1)
    ]
    hashes = RollingHasher(Words(pa.array([" ".join(letters)])).hashes())(
        *np.array(spans).T
    )
    ngrams = ["".join(letters[start : start + length]) for start, length in spans]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6))
def test_ragged_sums_deduplication_and_binary_round_trip(rows):
    values, bounds = np.array(sum(rows, []), np.int64), ragged.lengths_to_bounds(
        list(map(len, rows))
    )
    assert ragged.sums(values, bounds).tolist() == list(map(sum, rows))
    values, bounds = ragged.from_binary(
        ragged.to_binary(*ragged.sort_and_deduplicate(values, bounds)), np.int64
    )
    assert [values[start:end].tolist() for start, end in pairwise(bounds)] == [
        sorted(set(row)) for row in rows
    ]


@given(st.lists(st.tuples(st.integers(0, 6), st.booleans())))
def test_masked_key_counts_and_duplicate_detection(items):
    keys = np.array([key for key, _ in items], np.uint64)
    mask = np.array([flag for _, flag in items], bool)
    counts = Counter(key for key, flag in items if flag)
    assert list(zip(*tally(keys, mask), strict=True)) == [
        (key, counts[key]) for key in sorted(set(keys))
    ]
    assert is_duplicated(keys).tolist() == [list(keys).count(key) > 1 for key in keys]


def test_batch_splitting_limits_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 9] * 50 + ["y" * 500, None]})
    chunks = list(split_batches_by_size([batch.slice(0, 0), batch], max_bytes=100))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert max(map(len, chunks)) <= 10
