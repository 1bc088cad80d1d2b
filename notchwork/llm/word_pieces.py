"""Measure corpus size in tokens, using greedy longest-match WordPiece tokenization in linear time.

The automaton is the trie with failure links from Song et al. (2021), "Fast WordPiece Tokenization". The paper
stores the pieces popped by each failure link; this implementation stores only their count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from notchwork.llm.arrays import borders, chunks, split_words
from notchwork.llm.columns import text_or_empty, with_struct_fields
from notchwork.session import broadcast_with_code

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Unicode punctuation and ASCII symbols.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1


class PieceAutomaton:
    """Trie with failure links, built from word-initial pieces and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._failure = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link_failures(terminal_nodes)

    @classmethod
    def from_vocabulary(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> PieceAutomaton:
        """Build the automaton from a WordPiece vocabulary whose continuation pieces start with ``prefix``."""
        pieces = list(pieces)
        continuation_pieces = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)],
            continuation_pieces,
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in the word's greedy longest-match tokenization, or 0 if matching fails."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _INSIDE_WORD:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
            if node == _NOWHERE:
                return 0
        return n_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pop counts in breadth-first order.

        A failure link pops the longest matching pieces off the consumed input until the remainder is a path in the trie.
        """
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                fallback = self._failure[parent]
                n_popped = self._popped[parent]
                while fallback != _NOWHERE and character not in self._edges[fallback]:
                    fallback, n_popped = (
                        self._failure[fallback],
                        n_popped + self._popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self._failure[node], self._popped[node] = (
                        self._edges[fallback][character],
                        n_popped,
                    )


def load_sentencepiece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece model as a WordPiece vocabulary. Single characters are allowed anywhere in a word."""
    model = SentencePieceProcessor(model_file=model_file)
    vocabulary = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        subword = piece.lstrip("\N{LOWER ONE EIGHTH BLOCK}")
        if len(subword) == 1:
            vocabulary |= {subword, f"##{subword}"}
        elif subword and not subword.startswith("##"):
            vocabulary.add(f"##{subword}" if subword == piece else subword)
    return sorted(vocabulary)


def count_tokens(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``; all are 0 for a null or blank text.

    Words are split on whitespace, and each punctuation mark is a separate word. A word that cannot be
    tokenized with the vocabulary counts as one unknown token. There is no maximum word length.
    """
    broadcast_automaton = broadcast_with_code(documents.sparkSession, automaton)

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = np.hstack(
            [
                _count_tokens_in_texts(texts[chunk], broadcast_automaton.value)
                for chunk in chunks(texts)
            ]
        )
        return pa.StructArray.from_arrays(list(counts), COUNT_COLUMNS)

    return with_struct_fields(documents, count_tokens_udf(text_or_empty()))


def _count_tokens_in_texts(texts: pa.Array, automaton: PieceAutomaton) -> np.ndarray:
    """Return a matrix with one row per entry in ``COUNT_COLUMNS`` and one column per text.

    Each distinct whitespace-delimited segment is tokenized only once.
    """
    segments = split_words(texts)

    def count_segment_tokens(segment: str) -> tuple[int, int, int]:
        piece_counts = [
            automaton.count(word)
            for word in (
                [segment] if segment.isalnum() else _WORD_PATTERN.findall(segment)
            )
        ]
        return (
            len(piece_counts),
            sum(piece_counts) + piece_counts.count(0),
            piece_counts.count(0),
        )

    distinct_segments = segments.distinct.to_numpy(zero_copy_only=False)
    segment_counts = np.fromiter(
        map(count_segment_tokens, distinct_segments),
        (np.int64, len(COUNT_COLUMNS)),
        len(distinct_segments),
    )
    text_offsets = borders(segments.per_text)
    return np.array(
        [
            np.diff(borders(column[segments.codes])[text_offsets])
            for column in segment_counts.T.copy()
        ]
    )
