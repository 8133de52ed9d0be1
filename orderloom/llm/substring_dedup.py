"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. For any
two identical passages, some shift smaller than the period aligns both with the cover. They therefore share an
*anchor*: a shorter word n-gram that starts at a cover position in both. The first pass hashes and counts only
anchors, about a quarter of all positions for 35-word windows. The second pass counts only the full windows that
contain a repeated anchor. Occurrences are never compared pairwise, regardless of how often a passage repeats.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm import ragged
from orderloom.llm.batches import ResultLayout
from orderloom.llm.counting import TextBlocks, tally, totals_by_occurrence
from orderloom.llm.words import RollingHasher, Words

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"


def choose_cover_period(window: int) -> int:
    """Return the largest period whose anchors span at least 40% of the window, to limit chance matches."""
    return max(
        period
        for period in DIFFERENCE_COVERS
        if 5 * (window - period + 1) >= 2 * window
    )


class _BlockWindows:
    """Computes anchor and window hashes for a block of texts."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = Words(texts)
        self._window = window
        self._period = choose_cover_period(window)
        self._hash = RollingHasher(self.words.hashes())
        anchor_length = window - self._period + 1
        starts, text_indices = self.words.windows(anchor_length)
        cover_mask = np.isin(np.arange(self._period), DIFFERENCE_COVERS[self._period])
        self._anchors = starts[
            cover_mask[(starts - self.words.bounds[text_indices]) % self._period]
        ]
        self.anchor_keys = self._hash(self._anchors, anchor_length)

    def extend(self, anchor_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash keys and starting word indices of windows that contain a repeated anchor."""
        repeated_anchors = self._anchors[
            totals_by_occurrence(self.anchor_keys, anchor_totals) > 1
        ]
        is_candidate = ragged.coverage_mask(
            np.maximum(repeated_anchors - self._period + 1, 0),
            repeated_anchors + 1,
            len(self.words),
        )
        starts, _ = self.words.windows(self._window)
        starts = starts[is_candidate[starts]]
        return self._hash(starts, self._window), starts


def _find_removed_spans(
    words: Words, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word indices of each contiguous span of removed words within a text."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
    continues_span[words.bounds] = False
    return np.flatnonzero(is_removed & ~continues_span[:-1]), np.flatnonzero(
        is_removed & ~continues_span[1:]
    )


def _remove_words(texts: pa.Array, words: Words, is_removed: np.ndarray) -> list:
    first_words, last_words = _find_removed_spans(words, is_removed)
    text_indices = np.searchsorted(words.bounds, first_words, side="right") - 1
    text_ends = words.text_bounds[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_words + 1],
        text_ends[text_indices],
    )

    segment_lengths = np.diff(
        np.concatenate(
            [
                [0],
                np.stack([words.starts[first_words], span_byte_ends], 1).ravel(),
                [len(words.data)],
            ]
        )
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[text_ends] = False
    span_bounds = np.searchsorted(first_words, words.bounds)
    lengths = (
        np.diff(words.text_bounds)
        - 1
        - ragged.sums(span_byte_ends - words.starts[first_words], span_bounds)
    )
    cleaned_texts = ragged.to_binary(
        words.data[keep_mask], ragged.lengths_to_bounds(lengths)
    ).view(pa.string())

    spans = pa.StructArray.from_arrays(
        [first_words - words.bounds[text_indices], last_words - first_words + 1],
        ["first_word", "n_words"],
    )
    return [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        ragged.sums(is_removed, words.bounds),
        pa.ListArray.from_arrays(span_bounds, spans),
    ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Returns one row per input row with the cleaned `text`, the
    original `n_words`, `n_removed`, and `removed_spans` as zero-based word offsets and lengths. Each span is removed
    with its trailing whitespace; all other bytes are preserved. Null text stays null and has zero words. Duplicate
    rows count as repeats of each other, and texts shorter than the window are unchanged.
    Long texts are processed in full, other columns are dropped unless listed in `carry`, and empty input returns
    an empty DataFrame.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    layout = ResultLayout(docs, _RESULT_SCHEMA, carry)

    def deduplicate_batch(
        batch: pa.RecordBatch, anchor_totals: np.ndarray, window_totals: np.ndarray
    ) -> pa.RecordBatch:
        block = _BlockWindows(batch["text"], window)
        keys, starts = block.extend(anchor_totals)
        repeated_starts = starts[totals_by_occurrence(keys, window_totals) > 1]
        is_removed = ragged.coverage_mask(
            repeated_starts, repeated_starts + window, len(block.words)
        )
        return layout.batch(
            batch, _remove_words(batch["text"], block.words, is_removed)
        )

    blocks = TextBlocks(docs.select(layout.inputs))
    anchor_counts = blocks.count(
        lambda batch: tally(_BlockWindows(batch["text"], window).anchor_keys)
    )
    window_counts = blocks.count(
        lambda batch, totals: tally(
            _BlockWindows(batch["text"], window).extend(totals)[0]
        ),
        [anchor_counts],
    )
    return blocks.map(deduplicate_batch, layout.schema, [anchor_counts, window_counts])
