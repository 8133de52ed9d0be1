"""Score documents with an n-gram language model represented as a weighted backoff automaton.

Every history seen in training is a state. An n-gram is an arc from its history, weighted by its smoothed
log-probability, and each state has one failure arc to the next shorter history (Allauzen, Mohri and Roark, 2003).

The model contains every training n-gram, so it is as large as the corpus and is never collected on one node.
A block of documents can only reach the states and arcs of its own n-grams, so each block fetches their global
counts, then builds and traverses that subgraph. The scores are identical to those of the full automaton.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from orderloom.llm import ragged
from orderloom.llm.batches import ResultLayout
from orderloom.llm.counting import KeyCounts, TextBlocks, tally
from orderloom.llm.words import RollingHasher, Words

_RESULT_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
_BOUNDARY_TOKEN = np.uint64(0x5BD1E9955BD1E995)
_ROOT_STATE = 0
_TOKENS_PER_LANE = 64


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolated smoothing, with `added_count` as the unigram pseudocount.

    For a history seen c times, the lower-order distribution is weighted as `strength * c ** growth` observations.
    This approximates the growth in the number of distinct words that follow the history.
    """

    added_count: float = 0.1
    strength: float = 8.0
    growth: float = 0.75

    def backoff_weight(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength / (self.strength + history_counts ** (1 - self.growth))


class _Tokens:
    """The lowercased word tokens of a block, with a boundary token before and after each text.

    The start token is only used as history. The end token is predicted like any other word.
    """

    def __init__(self, batch: pa.RecordBatch):
        words = Words(batch["text"], fold_case=True)
        lengths = words.counts + 2
        self.bounds = ragged.lengths_to_bounds(lengths)
        self.positions = ragged.concat_ranges(0, lengths)
        hashes = np.full(self.bounds[-1], _BOUNDARY_TOKEN)
        hashes[ragged.concat_ranges(self.bounds[:-1] + 1, words.counts)] = (
            words.hashes()
        )
        self._hash = RollingHasher(hashes)
        self._trains = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
        ) & (self.positions > 0)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and last token index of every n-gram."""
        end_idx = np.flatnonzero(self.positions >= order - 1)
        return self._hash(end_idx - order + 1, order), end_idx

    def tally(self, order: int) -> KeyCounts:
        keys, end_idx = self.ngrams(order)
        return tally(keys, self._trains[end_idx])


class BackoffAutomaton:
    """The subgraph of the model reachable from one block's tokens.

    The root and the block's distinct n-grams are assigned ids, lowest order first. An id identifies the n-gram
    both as an arc and as a state, and a unigram's id is also the label of its word.
    """

    def __init__(
        self,
        tokens: _Tokens,
        totals: Sequence[np.ndarray],
        train_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        self._tokens, self._order = tokens, len(totals)
        self.counts = np.concatenate([[0], *totals])
        order_offsets = ragged.lengths_to_bounds([len(counts) for counts in totals]) + 1
        history, self._shorter, arc_labels = np.zeros((3, len(self.counts)), np.int64)
        backoff = smoothing.backoff_weight(self.counts[: order_offsets[-2]])
        smoothed_total = train_tokens + smoothing.added_count * (vocab_size + 1)
        probs = (self.counts + smoothing.added_count) / smoothed_total

        ngram_ending_at = np.full(len(tokens.positions), _ROOT_STATE)
        for order in range(1, self._order + 1):
            keys, end_idx = tokens.ngrams(order)
            ngram_ids = (
                order_offsets[order - 1] + np.unique(keys, return_inverse=True)[1]
            )
            if order == 1:
                self.labels = ngram_ids
            history[ngram_ids], self._shorter[ngram_ids] = (
                ngram_ending_at[end_idx - 1],
                ngram_ending_at[end_idx],
            )
            arc_labels[ngram_ids], ngram_ending_at[end_idx] = (
                self.labels[end_idx],
                ngram_ids,
            )
            if order > 1:
                order_slice = slice(*order_offsets[order - 1 : order + 1])
                frequency = self.counts[order_slice] / np.maximum(
                    self.counts[history[order_slice]], 1
                )
                interp_weight = backoff[history[order_slice]]
                probs[order_slice] = (
                    1 - interp_weight
                ) * frequency + interp_weight * probs[self._shorter[order_slice]]

        # The root id also serves as the out-of-vocabulary arc, which leads back to the root.
        self._arcs = np.append(np.flatnonzero(self.counts), _ROOT_STATE)
        self._arc_index = pd.Index(self._arc_key(history, arc_labels)[self._arcs[:-1]])
        self._target = np.concatenate(
            [np.arange(order_offsets[-2]), self._shorter[order_offsets[-2] :]]
        )
        self.arc_weights = np.log10(probs)
        self._failure_weights = np.log10(backoff)

    def _arc_key(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states * len(self.counts) + labels

    def _step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs from each state until an arc matches the label. Return the next states and weights."""
        arcs = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs[pending] = self._arcs[
                self._arc_index.get_indexer(self._arc_key(states, labels[pending]))
            ]
            needs_backoff = (arcs[pending] == _ROOT_STATE) & (states != _ROOT_STATE)
            pending = pending[needs_backoff]
            states = states[needs_backoff]
            weights[pending] += self._failure_weights[states]
            states = self._shorter[states]
        return self._target[arcs], weights + self.arc_weights[arcs]

    def traverse(self) -> np.ndarray:
        """Return the log-probability of each token from a stateful left-to-right traversal.

        Tokens are split into lanes for vectorised processing. A state depends on at most `order - 1` tokens,
        so each lane starts that many tokens early to recover the final state of the previous lane.
        """
        is_text_start = self._tokens.positions == 0
        (start_state,), _ = self._step(np.array([_ROOT_STATE]), self.labels[:1])
        lane_offsets = np.arange(0, len(self.labels), _TOKENS_PER_LANE)
        states = np.full(len(lane_offsets), _ROOT_STATE)
        weights = np.empty((len(lane_offsets), _TOKENS_PER_LANE))
        for step in range(1 - self._order, _TOKENS_PER_LANE):
            states, weights[:, max(step, 0)] = self._step(
                states, self.labels.take(lane_offsets + step, mode="clip")
            )
            states[is_text_start.take(lane_offsets + step, mode="clip")] = start_state
        return weights.ravel()[: len(self.labels)]


def score_with_backoff_model(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Train on documents where `held_out` is false or null, then score every document.

    Texts are tokenised into words with A-Z lowercased, plus an end token. Returns one row per input row with
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), the corpus-wide `train_tokens`, and the text's log10
    probability under the unigram model (`base_score`) and the automaton (`score`).

    A null or empty text yields only the end token. Duplicate rows are counted each time they occur. With no
    training documents, every token is out of vocabulary and has probability 1.
    Texts are never truncated, `carry` lists extra passthrough columns, and empty input produces empty output.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1.")
    flagged_df = docs.withColumn("held_out", coalesce(held_out, lit(False)))
    layout = ResultLayout(flagged_df, _RESULT_SCHEMA, ["held_out", *carry])
    blocks = TextBlocks(flagged_df.select(layout.inputs))
    # Count one n-gram order at a time, highest first, to minimise the shuffle files on disk at once.
    counts = [
        blocks.count(lambda batch, n=n: _Tokens(batch).tally(n))
        for n in range(order, 0, -1)
    ][::-1]
    train_tokens, vocab_size = counts[0].overall()

    def score_batch(batch: pa.RecordBatch, *totals: np.ndarray) -> pa.RecordBatch:
        tokens = _Tokens(batch)
        model = BackoffAutomaton(tokens, totals, train_tokens, vocab_size, smoothing)
        n_known, base_scores, scores = (
            ragged.sums(values * (tokens.positions > 0), tokens.bounds)
            for values in (
                model.counts[model.labels] > 0,
                model.arc_weights[model.labels],
                model.traverse(),
            )
        )
        n_tokens = np.diff(tokens.bounds) - 1
        return layout.batch(
            batch,
            [n_tokens, n_known, np.full(len(batch), train_tokens), base_scores, scores],
        )

    return blocks.map(score_batch, layout.schema, counts)
