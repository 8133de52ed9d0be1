"""A k-nearest-neighbours classifier for document quality.

Texts are converted to TF-IDF vectors over hashed terms, then projected into a latent semantic space fitted by
truncated SVD on the labelled documents. The training vectors are broadcast. Documents are compared with all of them
in blocks, and each is scored by a vote of its nearest neighbours, weighted by cosine similarity.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from orderloom.llm import ragged
from orderloom.llm.batches import map_texts
from orderloom.llm.frames import sample_by_hash
from orderloom.llm.words import RollingHasher, Words, is_duplicated, splitmix64

_WORD_TERMS, _STYLE_TERMS = 768, 256
_N_TERMS = _WORD_TERMS + _STYLE_TERMS
_WORDS_PER_PHRASE = 4
_BLOCK_ROWS = 256

# Quantising unit vectors at this scale makes their products and sums exact in double precision. Cosine similarity
# is therefore independent of the block it is computed in, and identical texts tie exactly.
_QUANTISATION_SCALE = 2.0**24


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from each byte to its character class. Punctuation maps to itself."""
    char_classes = np.arange(256, dtype=np.uint64)
    for (first, last), char_class in {
        "az": "a",
        "AZ": "A",
        "09": "0",
        "\x80\xff": "a",
    }.items():
        char_classes[ord(first) : ord(last) + 1] = ord(char_class)
    return char_classes


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term counts.

    Each word contributes two terms: the word itself and a style feature. The style feature encodes the classes of
    its first and last characters and whether it starts a phrase that is repeated in the text.
    """
    words = Words(texts)
    hashes = words.hashes()
    char_classes = _build_character_class_table()
    starts, text_indices = words.windows(_WORDS_PER_PHRASE)
    repeat_flags = np.zeros(len(words), np.int64)
    repeat_flags[starts] = is_duplicated(
        splitmix64(RollingHasher(hashes)(starts, _WORDS_PER_PHRASE), text_indices)
    )
    style_hashes = splitmix64(
        char_classes[words.data[words.starts]] << 8
        | char_classes[words.data[words.ends - 1]],
        repeat_flags,
    )

    terms = np.stack(
        [hashes % _WORD_TERMS, _WORD_TERMS + style_hashes % _STYLE_TERMS]
    ).astype(np.int64)
    counts = np.bincount(
        (terms + ragged.parent_indices(words.bounds) * _N_TERMS).ravel(),
        minlength=len(texts) * _N_TERMS,
    )
    return np.sqrt(counts, dtype=np.float32).reshape(-1, _N_TERMS)


def _l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        np.round(vectors * (_QUANTISATION_SCALE / np.where(norms > 0, norms, 1)))
        / _QUANTISATION_SCALE
    )


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN model: the `projection` from terms to the latent space, plus training `vectors` and binary `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_samples: int = 8_192,
        dimensions: int = 48,
    ) -> "NeighbourClassifier":
        """Fit on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`), ignoring other label values.

        At most `max_samples` examples are sampled by id hash, which limits the data collected to the driver (4 KB
        each) and the broadcast size. A document with both labels is included once per label.
        """
        valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
            col("label").isin(0, 1)
        )
        sampled_labels = sample_by_hash(
            valid_labels.join(docs.select("doc_id"), "doc_id", "semi").distinct(),
            max_samples,
        )
        training_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        features = map_texts(
            training_docs,
            lambda texts: [map(bytes, compute_term_weights(texts))],
            "terms binary",
            ["label"],
        )
        deduplicated_features = features.groupBy("doc_id", "label").agg(
            F.max("terms").alias("terms")
        )
        sample = deduplicated_features.toArrow().sort_by(
            [("doc_id", "ascending"), ("label", "ascending")]
        )

        weights = ragged.from_binary(sample["terms"], np.float32)[0].reshape(
            -1, _N_TERMS
        )
        idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
        gram = np.zeros((_N_TERMS, _N_TERMS))
        for start in range(0, len(weights), _BLOCK_ROWS):
            block = _l2_normalise_rows(weights[start : start + _BLOCK_ROWS] * idf)
            gram += block.T @ block
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
        return cls(
            projection,
            _l2_normalise_rows(weights @ projection),
            sample["label"].to_numpy(),
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalise_rows(compute_term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest neighbours, including ties at the cutoff."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        cutoff_idx = max(len(self.labels) - n_neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, cutoff_idx, axis=1)[:, cutoff_idx],
            np.finfo(float).tiny,
        )
        query_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= min_similarity[:, None]), len(self.labels)
        )
        positive_weight = np.bincount(
            query_idx,
            similarities[query_idx, neighbour_idx] * self.labels[neighbour_idx],
            len(vectors),
        )
        total_weight = np.bincount(
            query_idx, similarities[query_idx, neighbour_idx], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        )

    def score(
        self, docs: DataFrame, n_neighbours: int = 7, *, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return a `score` from 0 to 1 for each input row, based only on its text.

        Texts with no similar training example, including null or empty texts, get the mean training label, or 0.5 if
        the training set is empty. Neighbours tied at the cutoff are all included, and duplicate rows score the same.
        Long texts are not truncated. List extra columns in `carry` to keep them. Empty input produces an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            model = NeighbourClassifier(*broadcast_model.value)
            blocks = (
                texts.slice(start, _BLOCK_ROWS)
                for start in range(0, len(texts), _BLOCK_ROWS)
            )
            return [
                np.concatenate(
                    [model.vote(model.embed(block), n_neighbours) for block in blocks]
                )
            ]

        return map_texts(docs, score_batch, "score double", carry)
