"""Quality filtering based on text statistics and a likelihood ratio between trusted text and the full corpus.

Byte n-grams are hashed into a fixed number of buckets and counted separately for the trusted documents and the full
corpus. A document's score is the mean log-likelihood ratio of its n-grams under these two multinomials (following Xie
et al., "Data Selection for Language Models via Importance Resampling", 2023). Byte n-grams work for any script and
are frequent enough that rare topics and heavily duplicated texts have little effect on the score.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from orderloom.llm import ragged
from orderloom.llm.batches import split_batches_by_size, map_texts
from orderloom.llm.frames import sample_by_hash
from orderloom.llm.words import (
    LINE_FEED,
    RollingHasher,
    Words,
    hash_spans,
    is_duplicated,
    splitmix64,
)

SYMBOLS = b"#*$%&|<>"

_RESULT_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the parameters for estimating the two multinomials.

    `min_log_ratio` is in nats per n-gram. `prior_count` is a smoothing pseudocount added to each trusted bucket, and
    proportionally to each corpus bucket, so sparse buckets have log ratios near 0. `max_trusted` limits the broadcast
    sample of trusted ids; the corpus is always counted in full.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.5
    ngram_bytes: int = 3
    bucket_bits: int = 18
    prior_count: float = 2.0
    max_trusted: int = 200_000


def _hash_ngrams_to_buckets(
    texts: pa.Array, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the n-gram starting at each byte, and the text boundaries. N-grams never span texts."""
    data, bounds = ragged.from_binary(texts, np.uint8)
    hashes = np.zeros(len(data), np.uint32)
    shifted_bytes = data.copy()
    for _ in range(rules.ngram_bytes):
        hashes += shifted_bytes
        hashes *= 0x9E3779B1
        shifted_bytes = np.roll(shifted_bytes, -1)
        shifted_bytes[bounds[bounds > 0] - 1] = 0
    return hashes >> 32 - rules.bucket_bits, bounds


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the trusted documents to its probability in the corpus."""
    n_buckets = 1 << rules.bucket_bits

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus_counts, trusted_counts = np.zeros((2, n_buckets), np.int64)
        for batch in split_batches_by_size(batches):
            buckets, bounds = _hash_ngrams_to_buckets(batch["text"], rules)
            is_trusted = np.repeat(
                batch["trusted"].is_valid().to_numpy(zero_copy_only=False),
                np.diff(bounds),
            )
            corpus_counts += np.bincount(buckets, minlength=n_buckets)
            trusted_counts += np.bincount(buckets[is_trusted], minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(corpus_counts)
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "raw": corpus_counts[nonempty_buckets],
                "target": trusted_counts[nonempty_buckets],
            }
        )

    trusted_sample = sample_by_hash(
        trusted_ids.select("doc_id").distinct(), rules.max_trusted
    ).withColumn("trusted", lit(True))
    flagged_docs = docs.select("doc_id", "text").join(
        broadcast(trusted_sample), "doc_id", "left"
    )
    partial_counts = flagged_docs.mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    counts = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )

    corpus_counts = counts["raw"].to_numpy()
    trusted_counts = counts["target"].to_numpy()
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    log_ratios = np.zeros(n_buckets)
    log_ratios[counts["bucket"].to_numpy()] = np.log(
        (trusted_counts + rules.prior_count) / (expected_counts + rules.prior_count)
    )
    return log_ratios


def _count_per_text(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_bounds))


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == LINE_FEED)
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    bounds = np.searchsorted(starts, words.text_bounds)
    _, distinct_bounds = ragged.sort_and_deduplicate(
        hash_spans(words.data, starts, ends), bounds
    )
    return np.diff(bounds) - np.diff(distinct_bounds)


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    starts, text_indices = words.windows(window_size)
    repeat_starts = starts[
        is_duplicated(
            splitmix64(RollingHasher(words.hashes())(starts, window_size), text_indices)
        )
    ]
    return ragged.sums(
        ragged.coverage_mask(repeat_starts, repeat_starts + window_size, len(words)),
        words.bounds,
    )


def _compute_text_statistics(texts: pa.Array, repeat_window: int) -> list[np.ndarray]:
    words = Words(texts)
    continuation_bytes = _count_per_text(words, words.data >> 6 == 0b10)
    is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    return [
        words.counts,
        ragged.sums(words.ends - words.starts, words.bounds) - continuation_bytes,
        _count_per_text(words, is_symbol),
        _count_duplicate_lines(words),
        _count_repeated_words(words, repeat_window),
    ]


def apply_quality_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Evaluate document quality in two scans without shuffling text. `trusted_ids` holds known-good `doc_id`s.

    Returns one row per input row with `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (lines that contain a word and duplicate an earlier line), `n_repeat_words` (words in windows that occur more than
    once in the text) and the mean `log_ratio`. `base_failed` flags texts that are too short or too repetitive;
    the rest are flagged as `kept` if their log ratio meets the threshold.

    Null text is treated as empty: all its metrics are 0 and it fails. Duplicate rows are each counted and get the
    same result. Without any trusted text, every log ratio is 0 and only the text statistics affect the outcome.
    Long texts are not truncated. List extra columns in `carry` to keep them. Empty input produces an empty result.
    """
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        fit_log_ratios(docs, trusted_ids, rules)
    )

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        buckets, bounds = _hash_ngrams_to_buckets(texts, rules)
        mean_log_ratio = ragged.sums(log_ratios.value[buckets], bounds) / np.maximum(
            np.diff(bounds), 1
        )
        return [*_compute_text_statistics(texts, rules.repeat_window), mean_log_ratio]

    n_words = col("n_words")
    fails_base_rules = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_all_rules = ~fails_base_rules & (col("log_ratio") >= rules.min_log_ratio)
    return map_texts(docs, compute_metrics, _RESULT_SCHEMA, carry).withColumns(
        {"base_failed": fails_base_rules, "kept": passes_all_rules}
    )
