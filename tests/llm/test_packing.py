"""Tests for tokenization, sequence planning and sequence packing."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from notchwork.llm import packing, token_ids
from notchwork.llm.token_ids import Encoder, resolve_tokenizer_path
from tests.llm.corpus import documents, random_text
from tests.support import collect_dicts

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"ab Z.,'s1\n\t\r\x1c\x85\xa0\u2003\u3000é\u0301Σ€",
    "  ",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer, texts, end_id):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def encode_to_lists(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


def sequence_lengths(pieces, capacity):
    """Return the token count of each sequence, asserting that its pieces are contiguous and within capacity."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_BYTES", 3000)
    word_encoder = Encoder(resolve_tokenizer_path(name), end_id=2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    @example(["\n\n<|endoftext|>", "ends in space\n\n", "next"])
    def assert_encodings_match(texts):
        assert encode_to_lists(word_encoder, texts) == reference_token_ids(
            tokenizer, texts, 2
        )

    assert_encodings_match()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prefixing.json"))
    texts = ["a few words, twice.", ""]
    assert encode_to_lists(
        Encoder(str(tmp_path / "prefixing.json"), 0), texts
    ) == reference_token_ids(tokenizer, texts, 0)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    choices = product(
        *(range(0, length * count + 1, length) for length, count in available.items())
    )
    solution = packing.solve_subset_sum(available, capacity)
    assert solution <= Counter(available)
    assert sum(solution.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_plan_for_huge_histogram_is_compact_and_covers_all_pieces():
    histogram = {
        length: 10**9 + length * length * 7919 % 10**9 for length in range(1, 257)
    }
    patterns = packing.plan_sequences(histogram, 256)
    used = Counter()
    for pattern in patterns:
        assert pattern.n_tokens <= 256
        used.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert used == histogram and len(patterns) < 2000


def test_packing_preserves_all_tokens_of_edge_case_rows(odd, encoder):
    pieces = collect_dicts(packing.pack_documents(odd, encoder, capacity=200))
    assert min(sequence_lengths(pieces, 200)[:-1]) >= 198
    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"]
        actual.update(
            (piece["doc_id"], piece["doc_tokens"], *pair)
            for pair in enumerate(ids, piece["start"])
        )
    rows = collect_dicts(odd)
    expected_ids = reference_token_ids(
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE)),
        [row["text"] for row in rows],
        0,
    )
    assert actual == Counter(
        (row["doc_id"], len(ids), *pair)
        for row, ids in zip(rows, expected_ids, strict=True)
        for pair in enumerate(ids)
    )


def test_exact_fit_avoids_splitting_regardless_of_partitioning(spark, encoder):
    input_df = documents(
        spark, [" a" * (length - 1) for length in [5, 3, 2, 4, 4, 2, 7, 3] * 5]
    )
    pieces = packing.pack_documents(input_df, encoder, capacity=10).collect()
    assert len(pieces) == 40 and sequence_lengths(pieces, 10) == [10] * 15
    assert sorted(
        packing.pack_documents(input_df.repartition(3), encoder, capacity=10).collect()
    ) == sorted(pieces)


@pytest.mark.parametrize(("n_copies", "last_length"), [(4, 4), (5, 12)])
def test_splits_documents_and_pads_sequences_unless_length_is_power_of_two(
    spark, encoder, n_copies, last_length
):
    pieces_df = packing.pack_documents(
        documents(spark, [" a" * 6] * n_copies), encoder, capacity=12
    )
    ids_by_sequence = defaultdict(list)
    for sequence in packing.assemble_sequences(
        pieces_df, pad_id=9, capacity=12
    ).collect():
        ids_by_sequence[sequence.sequence_id] = np.frombuffer(
            sequence.ids, "<u4"
        ).tolist()
    token_stream = encode_to_lists(encoder, [" a" * 6])[0] * n_copies
    assert [*ids_by_sequence[0], *ids_by_sequence[1], *ids_by_sequence[2]] == (
        token_stream + [9]
    )[: 24 + last_length]


def test_empty_input_returns_no_pieces_and_zero_capacity_is_rejected(
    spark, nothing, encoder
):
    assert packing.pack_documents(nothing, encoder).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        packing.pack_documents(
            documents(spark, [random_text(0, 5)]), encoder, capacity=0
        )
