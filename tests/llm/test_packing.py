import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careroll.llm.packing import (
    PackedSequence,
    Piece,
    balance_steps,
    pack_documents,
    pack_lengths,
)
from careroll.llm.queries import packed_pieces
from careroll.llm.tokenizer import DEFAULT_FILE, Encoder
from careroll.sources.tables import read_table
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, collect_tuples


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


def group_rows(rows, key_col, offset_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == sum(
            previous.length for previous in groups[row[key_col]]
        )
        groups[row[key_col]].append(row)
    return list(groups.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n\n", "'ll", "'S", "\x85", "<|endoftext|>"])
    )
)
def test_fast_encoder_matches_reference_tokenizer(encoder, plain_ids, parts):
    assert encoder("".join(parts)).tolist() == plain_ids("".join(parts))


def test_encoder_handles_very_long_whitespace_run(encoder, plain_ids):
    text = f"a{' ' * 1_100_000}b"
    assert encoder(text).tolist() == plain_ids(text)


def test_encoder_supports_other_tokenizers_and_escaped_special_tokens(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert Encoder(spark, path)("Some  Words").tolist() == expected
    assert len(Encoder(spark, escape_special=True)("<|endoftext|>")) > 1


@given(st.lists(st.integers(1, 200), max_size=40), st.integers(0, 3))
def test_tokens_are_packed_once_and_at_most_one_sequence_exceeds_max_padding(
    lengths, max_padding
):
    sequences = list(pack_lengths(lengths, (16, 32, 64), max_padding))
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    packed_positions = sorted(
        (row, start + n) for length, row, start in pieces for n in range(length)
    )
    assert packed_positions == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    paddings = [
        (tier, tier - sum(piece.length for piece in seq_pieces))
        for tier, seq_pieces in sequences
    ]
    assert all(
        padding == 0 or (padding > 0 and tier == 64) for tier, padding in paddings
    )
    assert sum(padding > max_padding for _, padding in paddings) <= 1


def test_long_sequences_are_filled_from_shorter_tiers_before_splitting():
    assert list(pack_lengths([104, 24, 20, 12, 9, 7], (16, 32, 64), 0)) == [
        PackedSequence(64, [Piece(64, 0, 0)]),
        PackedSequence(64, [Piece(40, 0, 64), Piece(24, 1, 0)]),
        PackedSequence(32, [Piece(20, 2, 0), Piece(12, 3, 0)]),
        PackedSequence(16, [Piece(9, 4, 0), Piece(7, 5, 0)]),
    ]


def test_balance_steps_groups_sequences_by_tier_and_similar_cost():
    low_cost = PackedSequence(4, [Piece(1, 0, 0)] * 4)
    high_cost = PackedSequence(4, [Piece(4, 0, 0)])
    short = PackedSequence(2, [Piece(2, 0, 0)])
    steps = balance_steps(
        [high_cost, short, low_cost, short, high_cost, short, low_cost, short],
        step_tokens=8,
    )
    assert list(steps) == [[short] * 4, [low_cost] * 2, [high_cost] * 2]


def test_edge_case_rows_can_be_reconstructed_from_pieces(spark, plain_ids):
    rows = make_edge_case_rows() + [(30, "a row that is most of the table", "a")] * 300
    pieces = pack_documents(
        documents(spark, rows, clashing=True), pool_bytes=60_000
    ).collect()
    reconstructed = Counter(
        (
            doc_pieces[0].doc_id,
            doc_pieces[0].doc_tokens,
            b"".join(piece.ids for piece in doc_pieces),
        )
        for doc_pieces in group_rows(pieces, "row_id", "start")
    )
    encoded = [(row[0], np.array([*plain_ids(row[1]), 0], "<u4")) for row in rows]
    assert reconstructed == Counter(
        (doc_id, len(ids), ids.tobytes()) for doc_id, ids in encoded
    )
    assert len({piece.row_id >> 32 for piece in pieces if piece.doc_id == 30}) > 3


def test_at_most_one_partial_step_per_tier_and_duplicates_rarely_share_a_step(spark):
    rows = [(n, generate_text(n, n * 7 % 60)) for n in range(600)] * 2
    options = {"tiers": (32, 64, 128), "step_tokens": 1024, "pool_bytes": 15_000}
    pieces = pack_documents(documents(spark, rows), **options).collect()
    sequences = {(piece.sequence_id, piece.tier, piece.step_id) for piece in pieces}
    assert len(sequences) == len(group_rows(pieces, "sequence_id", "offset"))
    step_sizes = Counter((tier, step_id) for _, tier, step_id in sequences)
    assert len(step_sizes) == len({step_id for _, step_id in step_sizes})
    assert all(tier * size <= 1024 for (tier, _), size in step_sizes.items())
    partial_step_tiers = [
        tier for (tier, _), size in step_sizes.items() if tier * size < 1024
    ]
    assert len(partial_step_tiers) == len(set(partial_step_tiers))
    doc_start_steps = {
        (piece.doc_id, piece.step_id) for piece in pieces if piece.start == 0
    }
    assert len(doc_start_steps) > 0.9 * len(rows)


def test_packing_is_independent_of_partitioning(spark):
    df = documents(spark, [(n, generate_text(n, n * 7 % 300)) for n in range(200)])
    expected = collect_tuples(pack_documents(df, pool_bytes=50_000))
    assert_rows(pack_documents(df.repartition(5), pool_bytes=50_000), expected)


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_packed_pieces(spark, sample_dir, plain_ids):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    token_ids = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in rows
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    last_pieces = [
        doc_pieces[-1] for doc_pieces in group_rows(pieces, "doc_id", "start")
    ]
    assert sum(piece.start + piece.length for piece in last_pieces) == total_tokens
    sequences = group_rows(pieces, "sequence_id", "offset")
    assert all(
        sequence[-1].offset + sequence[-1].length <= sequence[0].tier
        for sequence in sequences
    )
    assert sum(sequence[0].tier for sequence in sequences) < 1.005 * total_tokens
