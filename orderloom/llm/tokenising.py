"""Tokenise documents and split the token IDs into pieces that fit a training sequence."""

import json
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from orderloom.llm import ragged
from orderloom.llm.batches import ResultLayout, split_batches_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maps a batch of texts to a flat array of token IDs and the bounds of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Pre-tokenisation pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for plain byte-level BPE: the default split pattern, no extra processing, and merges in token ID order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config[step] for step in ("normalizer", "truncation", "padding")
    ]
    unsupported_options += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        any(unsupported_options)
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    n_merged_tokens = (
        len(
            model["vocab"].keys()
            - {token["content"] for token in config["added_tokens"]}
        )
        - 256
    )
    merges_in_order = merged_ids == list(range(256, 256 + n_merged_tokens))
    return (
        merges_in_order
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _concat_token_ids(ids: list) -> tuple[np.ndarray, np.ndarray]:
    arrays = [np.asarray(part, TOKEN_ID_DTYPE) for part in ids]
    return np.concatenate(arrays), ragged.lengths_to_bounds(
        [len(part) for part in arrays]
    )


def _ends_in_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in `ends` whose preceding character is guaranteed not to be whitespace."""
    last_bytes = data[ends - 1]
    return (last_bytes > ord(" ")) & (
        (last_bytes < 0x80)
        | ~np.isin(data.take(ends - 2, mode="clip"), _UNICODE_SPACE_BYTES)
    )


class _ByteLevelEncoder:
    """Plain byte-level BPE encoder that encodes each distinct word once, giving the same IDs about 10x faster.

    Tokens never span a non-whitespace character and the space after it. Text can therefore be split at those
    boundaries, and the chunks concatenated in any order without changing their token IDs.
    """

    def __init__(self, config: dict):
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
        )
        added_tokens = {token["content"] for token in config["added_tokens"]}
        vocabulary = config["model"]["vocab"]
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
            if token not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.array(
            [len(token) for token in sorted(ranks, key=ranks.get)]
        )

    def _encode(self, data: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.zeros(0, TOKEN_ID_DTYPE)
        return self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )

    def _encode_distinct(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token IDs of all chunks, with each chunk's start offset and token count."""
        data, bounds = ragged.from_binary(chunks, np.uint8)
        lengths = np.diff(bounds)
        can_concat = (data[bounds[:-1]] == ord(" ")) & _ends_in_non_whitespace(
            data, bounds[1:]
        )
        standalone_indices = np.flatnonzero(~can_concat)
        parts = [
            data[np.repeat(can_concat, lengths)],
            *(data[bounds[i] : bounds[i + 1]] for i in standalone_indices),
        ]
        ids = np.concatenate([self._encode(part) for part in parts])

        order = np.concatenate([np.flatnonzero(can_concat), standalone_indices])
        id_bounds = np.searchsorted(
            ragged.lengths_to_bounds(self._token_bytes[ids]),
            ragged.lengths_to_bounds(lengths[order]),
        )
        starts, counts = np.empty((2, len(order)), np.int64)
        starts[order], counts[order] = id_bounds[:-1], np.diff(id_bounds)
        return ids, starts, counts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = ragged.from_binary(texts, np.uint8)
        space_offsets = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets[_ends_in_non_whitespace(data, space_offsets)]] = (
            is_boundary[text_bounds]
        ) = True
        chunk_bounds = np.flatnonzero(is_boundary)

        chunks = ragged.to_binary(data, chunk_bounds).dictionary_encode()
        ids, starts, counts = self._encode_distinct(chunks.dictionary)
        chunk_indices = chunks.indices.to_numpy()
        bounds = ragged.lengths_to_bounds(counts[chunk_indices])[
            np.searchsorted(chunk_bounds, text_bounds)
        ]
        return (
            ids[ragged.concat_ranges(starts[chunk_indices], counts[chunk_indices])],
            bounds,
        )


def load_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from a `tokenizers` JSON config. It adds no special tokens and treats null text as empty."""
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fast_encoder = _ByteLevelEncoder(config) if _is_plain_byte_level(config) else None
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content = ragged.from_binary(texts, np.uint8)[0].tobytes()
        if fast_encoder and not any(token in content for token in added_tokens):
            return fast_encoder(texts)
        text_list = texts.fill_null("").to_pylist()
        return _concat_token_ids(
            [tokenizer.encode(text, add_special_tokens=False).ids for text in text_list]
        )

    return encode


def tokenise_and_split(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split into pieces of `max_tokens`. The first piece may be shorter.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset in the document, its `length`, and its
    `ids` packed as little-endian uint32. Null or empty text yields only `end_id`, and duplicate rows yield
    duplicate pieces. The tokenizer file is read on the driver and sent to executors in the task closure.
    Long texts are processed in full, other columns are dropped, and empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    layout = ResultLayout(docs, "piece int, start long, length long, ids binary")

    def tokenise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in split_batches_by_size(batches):
            encode = encode or load_encoder(tokenizer_json)
            ids, bounds = encode(batch["text"])
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // max_tokens)
            text_indices = ragged.parent_indices(ragged.lengths_to_bounds(n_pieces))
            piece_indices = ragged.concat_ranges(0, n_pieces)
            ends = (
                n_tokens[text_indices]
                - (n_pieces[text_indices] - 1 - piece_indices) * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            packed_ids = ragged.to_binary(
                np.insert(ids, bounds[1:], end_id).astype(TOKEN_ID_DTYPE),
                ragged.lengths_to_bounds(lengths),
            )
            yield layout.batch(
                batch.select(["doc_id"]).take(text_indices),
                [piece_indices, ends - lengths, lengths, packed_ids],
            )

    return docs.select("doc_id", make_valid_utf8("text").alias("text")).mapInArrow(
        tokenise_partition, layout.schema
    )
