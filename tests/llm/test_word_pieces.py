"""Tests comparing the WordPiece automaton with brute-force greedy matching and a reference tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from notchwork.llm.token_ids import resolve_tokenizer_path
from notchwork.llm.word_pieces import (
    PieceAutomaton,
    count_tokens,
    load_sentencepiece_vocabulary,
)
from tests.llm import brute_force
from tests.llm.corpus import collect_checked_rows, with_internal_column_names

PIECE_SETS = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


@pytest.fixture(scope="module")
def vocabulary():
    return load_sentencepiece_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))


@settings(deadline=None, database=None, max_examples=500)
@given(
    PIECE_SETS,
    PIECE_SETS,
    st.sets(st.sampled_from("abc")),
    st.text("abc", min_size=1, max_size=12),
)
def test_automaton_count_agrees_with_greedy_matching(
    initial_pieces, continuation_pieces, letters, word
):
    initial_pieces = initial_pieces | letters
    continuation_pieces = continuation_pieces | letters
    assert PieceAutomaton(initial_pieces, continuation_pieces).count(
        word
    ) == brute_force.count_greedy_pieces(word, initial_pieces, continuation_pieces)


def test_failure_link_can_pop_multiple_pieces():
    automaton = PieceAutomaton.from_vocabulary(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert [automaton.count(word) for word in ("abcdz", "abcdx", "abcd", "b")] == [
        4,
        1,
        0,
        0,
    ]


def test_very_long_word_is_fully_tokenized():
    assert (
        PieceAutomaton(["a"], ["a", "a" * 1000 + "b"]).count("a" * 500_000) == 500_000
    )


def test_edge_case_counts_match_wordpiece_tokenizer(odd, vocabulary):
    token_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_to_id, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    input_df = with_internal_column_names(odd, "n_tokens")
    for row in collect_checked_rows(
        count_tokens(input_df, PieceAutomaton.from_vocabulary(vocabulary)), input_df
    ):
        encoded = tokenizer.encode(row["text"] or "")
        expected = len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)
        if row["text"] == "x" * 70_000:
            # The reference tokenizer maps overlong words to [UNK], so use brute-force matching instead.
            x_pieces = [
                piece for piece in vocabulary if set(piece.removeprefix("##")) == {"x"}
            ]
            continuation_pieces = {piece[2:] for piece in x_pieces if piece[0] == "#"}
            expected = (
                1,
                brute_force.count_greedy_pieces(
                    row["text"], set(x_pieces), continuation_pieces
                ),
                0,
            )
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == expected


def test_empty_input_returns_no_rows(nothing):
    assert (
        count_tokens(nothing, PieceAutomaton([], [])).select("n_tokens").collect() == []
    )
