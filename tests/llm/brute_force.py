"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from orderloom.llm.backoff_model import Smoothing
from tests.llm.corpus import ascii_lower, split_words


def _ngrams(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(_ngrams(words, min(width, len(words)))) if words else frozenset()


def links(
    rows: list[tuple], percent: int = 75, width: int = 5
) -> dict[tuple[int, int], float]:
    shingle_sets = sorted((doc_id, shingles(text, width)) for doc_id, text in set(rows))
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= percent * len(left | right)
    }


def find_connected_components(
    rows: list[tuple], percent: int = 75, width: int = 5
) -> list[dict]:
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for pair in links(rows, percent, width):
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles(text, width)),
            "component_id": labels[doc_id],
        }
        for doc_id, text in rows
    ]


def find_repeated_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    """Return, for each text, the word positions covered by a window that occurs at least twice in the corpus."""
    windows_by_doc = [_ngrams(split_words(text), window_size) for text in texts]
    counts = Counter(ngram for windows in windows_by_doc for ngram in windows)
    return [
        {
            i + k
            for i, ngram in enumerate(windows)
            if counts[ngram] > 1
            for k in range(window_size)
        }
        for windows in windows_by_doc
    ]


def compute_text_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_repeated_positions([text], 8)[0])
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


class InterpolatedNgramModel:
    """Recursive reference implementation of the smoothed n-gram model. None marks the start and end of each text."""

    def __init__(
        self, texts: list[str | None], order: int, smoothing: Smoothing = Smoothing()
    ):
        self.order, self.smoothing = order, smoothing
        self.counts = Counter(
            ngram
            for text in texts
            for n in range(order)
            for ngram in _ngrams(self.tokens(text), n + 1)
        )
        self.counts[(None,)] -= len(texts)
        self.vocabulary = [
            ngram[0]
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and count
        ]
        self.n_tokens = sum(self.counts[(word,)] for word in self.vocabulary)

    @staticmethod
    def tokens(text: str | None) -> list[str | None]:
        return [None, *split_words(ascii_lower(text)), None]

    def probability(self, history: tuple, word: str | None) -> float:
        if not history:
            return (self.counts[(word,)] + 0.1) / (
                self.n_tokens + 0.1 * (len(self.vocabulary) + 1)
            )
        history_count = self.counts[history]
        backoff_prob = self.probability(history[1:], word)
        pseudocount = self.smoothing.strength * history_count**self.smoothing.growth
        return (
            (self.counts[(*history, word)] + pseudocount * backoff_prob)
            / (history_count + pseudocount)
            if history_count
            else backoff_prob
        )

    def scores(self, text: str | None) -> dict:
        tokens = self.tokens(text)
        transitions = [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        return {
            "n_tokens": len(transitions),
            "n_known": sum(self.counts[(word,)] > 0 for _, word in transitions),
            "train_tokens": self.n_tokens,
            "base_score": sum(
                math.log10(self.probability((), word)) for _, word in transitions
            ),
            "score": sum(
                math.log10(self.probability(*transition)) for transition in transitions
            ),
        }


def find_nearest_neighbours(
    rows: list[tuple], query_ids: list[int], k: int
) -> dict[int, list[tuple[int, float]]]:
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector in rows
    }
    return {
        query_id: sorted(
            (
                (vec_id, math.fsum(vector * vectors[query_id]))
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            ),
            key=lambda hit: (-hit[1], hit[0]),
        )[:k]
        for query_id in query_ids
    }


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )
