"""Document shingle sets, ordered by ascending document frequency for prefix filtering."""

from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm import ragged
from orderloom.llm.batches import ResultLayout
from orderloom.llm.counting import TextBlocks, tally, totals_by_occurrence
from orderloom.llm.words import RollingHasher, Words

_RESULT_SCHEMA = (
    "size long, fingerprint binary, shared binary, n_shared long, prefix array<long>"
)
_HASH_BITS = 56


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, fold_case=True)
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    lengths = np.repeat(np.minimum(words.counts, width), shingle_counts)
    hashes = RollingHasher(words.hashes())(
        ragged.concat_ranges(words.bounds[:-1], shingle_counts), lengths
    )
    return ragged.sort_and_deduplicate(hashes, ragged.lengths_to_bounds(shingle_counts))


def _encode_frequency_ordered_tokens(
    hashes: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Encode hashes as tokens that sort by log-scaled document frequency, which is stored in the high bits."""
    frequency_buckets = np.minimum(3 * np.log2(frequencies + 0.5), 127).astype(np.int64)
    return frequency_buckets << _HASH_BITS | (hashes >> 64 - _HASH_BITS).astype(
        np.int64
    )


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shingle set `size` and the columns needed for a similarity join.

    Shingles unique to one document sort first and cannot match, so only the `shared` shingles are stored, as
    sorted tokens. Any set that meets the similarity `threshold` must contain at least one token from `prefix`.
    Sets with too few shared shingles to meet the threshold have empty `shared` and `prefix` values and a null
    `fingerprint`. Identical sets have the same fingerprint.
    """
    layout = ResultLayout(docs, _RESULT_SCHEMA)

    def build_shingle_batch(
        batch: pa.RecordBatch, totals: np.ndarray
    ) -> pa.RecordBatch:
        hashes, bounds = _build_shingle_sets(batch["text"], width)
        frequencies = totals_by_occurrence(hashes, totals)
        sizes = np.diff(bounds)
        min_overlap = np.maximum(
            -(-sizes * threshold.numerator // threshold.denominator), 1
        )
        n_shared = ragged.sums(frequencies > 1, bounds)
        n_shared[n_shared < min_overlap] = 0
        keep_mask = (frequencies > 1) & np.repeat(n_shared > 0, sizes)
        tokens, bounds = ragged.sort_and_deduplicate(
            _encode_frequency_ordered_tokens(hashes[keep_mask], frequencies[keep_mask]),
            ragged.lengths_to_bounds(n_shared),
        )

        # Sets with unique shingles differ even if their shared tokens match, so salt their fingerprints with doc_id.
        salts = [
            b"" if all_shared else str(doc_id).encode()
            for all_shared, doc_id in zip(n_shared == sizes, batch["doc_id"])
        ]
        fingerprints = [
            (
                blake2b(tokens[start:end].tobytes() + salt, digest_size=16).digest()
                if end > start
                else None
            )
            for (start, end), salt in zip(pairwise(bounds.tolist()), salts, strict=True)
        ]
        prefix_lengths = np.maximum(np.diff(bounds) - min_overlap + 1, 0)
        prefixes = pa.ListArray.from_arrays(
            ragged.lengths_to_bounds(prefix_lengths),
            tokens[ragged.concat_ranges(bounds[:-1], prefix_lengths)],
        )
        return layout.batch(
            batch,
            [sizes, fingerprints, ragged.to_binary(tokens, bounds), n_shared, prefixes],
        )

    blocks = TextBlocks(docs.select(layout.inputs))
    frequencies = blocks.count(
        lambda batch: tally(_build_shingle_sets(batch["text"], width)[0])
    )
    return blocks.map(build_shingle_batch, layout.schema, [frequencies])
