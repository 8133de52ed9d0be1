"""Test tokenisation against the tokenizers library, and packing against lower bounds and exhaustive search."""

import os
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from orderloom.llm.queries import TOKENIZER_FILE, packed_sequences, build_token_pieces
from orderloom.llm.tokenising import TOKEN_ID_DTYPE, load_encoder
from tests.brute_force.terms import group_by
from tests.llm.brute_force import min_bin_count
from tests.llm.corpus import create_documents_df
from tests.support.compare import collect_rows
from tests.support.tables import read_rows

FRAGMENTS = [*"aZ9.é'文😀\0\x1c\x7f\x85\xa0\u1680\u2003\u2028\u205f\u3000\n\t\r"]
FRAGMENTS += [" ", " ", "  ", "'s", "'ll", " the", "<|"]


def read_tokenizer_definition(filename: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(read_tokenizer_definition())


def assert_same_encoding(
    encoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    ids, bounds = encoder(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def count_valid_sequences(packed_pieces: list[dict], capacity: int) -> int:
    sequences = group_by(
        sorted(packed_pieces, key=lambda piece: piece["offset"]), "sequence_id"
    )
    for pieces in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in pieces), initial=0)
        assert offsets == [piece["offset"] for piece in pieces] and total <= capacity
    return len(sequences)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_same_encoding(encoder, tokenizer, texts)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_handles_special_tokens_and_other_tokenizer_types(name):
    texts = ["One  <|endoftext|> Two", None, "Héllo " * 3]
    assert_same_encoding(
        load_encoder(read_tokenizer_definition(name)),
        Tokenizer.from_str(read_tokenizer_definition(name)),
        texts,
    )


@settings(deadline=None)
@given(
    st.integers(1, 24).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=7)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    bin_ids, _ = pack_best_fit(sorted(lengths, reverse=True), capacity)
    lower_bound = bin_count_lower_bound(np.array(lengths, np.int64), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= min_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [35] * 2), 100) == 5


def test_best_fit_picks_fullest_bin_with_enough_space():
    assert pack_best_fit([8, 6, 3, 1, 1], 10) == ([0, 1, 1, 1, 0], [0, 0, 6, 9, 8])


def test_exchanges_reduce_sequence_count_and_keep_partition_stats_correct(spark):
    rng = Random(0)
    # Best fit exceeds the lower bound when most pieces are about a third of the sequence length.
    rows = [
        (doc_id, 0, rng.randint(20, 50) if doc_id % 50 else 100, "surplus")
        for doc_id in range(600)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, row string"
    )
    before, after = (
        collect_rows(pack_pieces(pieces_df, 100, partition_pieces=40, exchanges=n))
        for n in (0, 3)
    )
    assert sorted(tuple(piece.values())[:4] for piece in after) == rows
    assert count_valid_sequences(after, 100) < count_valid_sequences(before, 100)
    for partition in group_by(
        [piece for piece in after if piece["length"] < 100], "partition"
    ).values():
        expected_stats = count_valid_sequences(partition, 100), bin_count_lower_bound(
            np.array([piece["length"] for piece in partition]), 100
        )
        assert {
            (piece["partition_sequences"], piece["partition_bound"])
            for piece in partition
        } == {expected_stats}


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(Exception, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_assembled_sequences_preserve_all_document_tokens(spark, corpus, tokenizer):
    rows = [*corpus, (None, "no id")]
    actual = []
    for sequence in assemble_sequences(
        pack_pieces(build_token_pieces(create_documents_df(spark, rows)))
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == sequence.length <= 1024
        actual += [
            (seg.doc_id, seg.piece, ids[seg.offset : seg.offset + seg.length])
            for seg in sequence.segments
        ]

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -1024))
        expected += [
            (doc_id, piece, ids[max(end - 1024, 0) : end])
            for piece, end in enumerate(ends)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_job_packs_sample_data_within_one_percent_of_lower_bound(
    spark, sample_dir, tokenizer
):
    packed_pieces = collect_rows(packed_sequences(spark, sample_dir))
    pieces_by_doc = group_by(
        sorted(packed_pieces, key=lambda piece: piece["piece"]), "doc_id"
    )
    for doc in read_rows(sample_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        boundaries = [0, *sorted(range(len(ids), 0, -1024))]
        expected = [
            (start, end - start, crc32(ids[start:end]))
            for start, end in pairwise(boundaries)
        ]
        assert [
            (piece["start"], piece["length"], piece["ids_crc32"])
            for piece in pieces_by_doc[doc["doc_id"]]
        ] == expected
    lower_bound = bin_count_lower_bound(
        np.array([piece["length"] for piece in packed_pieces]), 1024
    )
    assert (
        lower_bound <= count_valid_sequences(packed_pieces, 1024) <= 1.01 * lower_bound
    )
